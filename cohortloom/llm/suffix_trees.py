"""Subtrees of a corpus's word-level suffix tree, truncated at the minimum repeat length.

A subtree is stored as its leaves in lexicographic order. The common prefix of two adjacent leaves
gives the depth of their lowest common ancestor, and a full-depth node is a run of adjacent leaves.

To make a leaf small enough to shuffle, each word on its path is hashed to one of 16 symbols. The
last edge also carries a 44-bit fingerprint of the original words. Two different 13-word passages
therefore collide with a probability of about 2^-94, or 2^-48 if they differ in a single word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.functions.runs import offsets_to_parent_indices, run_offsets
from cohortloom.llm.documents import Words, window_hashes
from cohortloom.llm.parcels import pack_parcels, unpack_parcels

SYMBOL_BITS = 4
PATH_WORDS = 13

_SPARE_BITS = 64 - SYMBOL_BITS * PATH_WORDS


class Leaves(NamedTuple):
    """Suffixes long enough to start a repeat, each with its document id and word position.

    ``path`` stores the symbols starting at the most significant bit. Its spare bits and ``label``
    together form the fingerprint.
    """

    path: np.ndarray
    label: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, words: Words, depth: int) -> "Leaves":
        starts, counts = words.windows(depth)
        hashes = words.hashes()
        fingerprints = window_hashes(hashes, depth)
        symbols = hashes >> (64 - SYMBOL_BITS)
        path = fingerprints >> (64 - _SPARE_BITS)
        for level in range(min(depth, PATH_WORDS)):
            path |= symbols[level : level + len(path)] << (
                64 - SYMBOL_BITS * (level + 1)
            )
        positions = (starts - np.repeat(words.offsets[:-1], counts)).astype(np.int32)
        labels = fingerprints[starts].astype(np.uint32)
        return cls(path[starts], labels, np.repeat(doc_ids, counts), positions)

    @classmethod
    def joined(cls, parts: "list[Leaves]") -> "Leaves":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, indexer: np.ndarray | slice) -> "Leaves":
        return Leaves(*(column[indexer] for column in self))

    def prune(self) -> "tuple[Leaves, Leaves]":
        """Build the subtree and keep only the leaves with each full-depth node's minimum doc_id.

        Returns the retained leaves in sorted order, and the removed leaves, which each start a
        repeat. Concatenating pruned subtrees and pruning again is equivalent to pruning once.
        """
        order = np.argsort(self.path)
        path, label = self.path[order], self.label[order]
        if len(
            collisions := path[1:][(path[1:] == path[:-1]) & (label[1:] != label[:-1])]
        ):
            tied = np.flatnonzero(np.isin(path, collisions))
            order[tied] = order[tied][np.lexsort((label[tied], path[tied]))]
        leaves = self.take(order)
        node_offsets = run_offsets(leaves.path, leaves.label)
        min_doc_ids = np.minimum.reduceat(leaves.doc_id, node_offsets[:-1])
        is_repeat = leaves.doc_id > min_doc_ids[offsets_to_parent_indices(node_offsets)]
        return leaves.take(~is_repeat), leaves.take(is_repeat)

    def pack(self, offsets: np.ndarray) -> pa.Array:
        """Serialize the leaves. Sorted leaves have similar paths and take about 14 bytes each."""
        return pack_parcels(offsets, *self)

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Leaves":
        path, label, doc_id, position = unpack_parcels(packed, len(cls._fields))
        return cls(
            path.view(np.uint64),
            label.astype(np.uint32),
            doc_id,
            position.astype(np.int32),
        )
