"""Shingle sets, their MinHash signatures, and the sequential test that prunes candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.errors import SettingsError
from cohortloom.functions.runs import (
    lengths_to_offsets,
    iter_bounded_slices,
    concat_ranges,
    run_starts,
    segment_sums,
)
from cohortloom.llm.documents import GOLDEN_GAMMA, Words, mix64, window_hashes

SIGNATURE_TYPE = np.dtype("<u2")

_HASHES_PER_BATCH = 32
_MIN_SIGNATURE_LENGTH = 192
_MAX_BANDS = 40
_SHINGLES_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their Jaccard similarity is at least ``percent``.

    Similarity is computed over sets of ``shingle_words``-word shingles. ``miss_probability`` bounds
    both the probability that a pair at the threshold shares no LSH band, and the posterior
    probability that a pruned pair met the threshold. More similar pairs are missed far less often.
    False positives are impossible.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent < 100:
            raise SettingsError(
                "shingle_words must be positive, and percent from 1 to 99"
            )
        if not 0 < self.miss_probability < 1:
            raise SettingsError("miss_probability must lie between 0 and 1")

    @cached_property
    def band_hashes(self) -> int:
        """The largest band size that meets the miss probability within ``_MAX_BANDS`` bands."""
        return max(
            (n for n in range(1, 17) if self._bands_for(n) <= _MAX_BANDS), default=1
        )

    @cached_property
    def n_bands(self) -> int:
        return self._bands_for(self.band_hashes)

    @cached_property
    def n_hashes(self) -> int:
        n_banded_hashes = (
            math.ceil(self.n_bands * self.band_hashes / _HASHES_PER_BATCH)
            * _HASHES_PER_BATCH
        )
        return max(n_banded_hashes, _MIN_SIGNATURE_LENGTH)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count for a pair to remain a candidate after each batch of hashes.

        With a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
        The miss probability is divided equally among the batches.
        """
        t = self.percent / 100
        sample_sizes = range(_HASHES_PER_BATCH, self.n_hashes + 1, _HASHES_PER_BATCH)

        def binomial_pmf(m: int, n: int) -> float:
            return math.exp(
                math.log(math.comb(n, m)) + m * math.log(t) + (n - m) * math.log1p(-t)
            )

        posteriors = (
            accumulate(binomial_pmf(m, n + 1) for m in range(n)) for n in sample_sizes
        )
        batch_miss_prob = self.miss_probability / len(sample_sizes)
        return [
            sum(prob < batch_miss_prob for prob in tail_probs)
            for tail_probs in posteriors
        ]

    def _bands_for(self, band_size: int) -> int:
        log_mismatch_prob = math.log1p(-((self.percent / 100) ** band_size))
        return math.ceil(math.log(self.miss_probability) / log_mismatch_prob)

    def links(
        self,
        intersection_sizes: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of shingle sets meets the Jaccard similarity threshold."""
        return 100 * intersection_sizes >= self.percent * (
            left_sizes + right_sizes - intersection_sizes
        )

    def survivors(
        self, signatures: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that are not pruned by any batch of hashes."""
        candidates = np.arange(len(left_rows))
        matches = np.zeros(len(left_rows), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            batch = signatures[:, i * _HASHES_PER_BATCH : (i + 1) * _HASHES_PER_BATCH]
            match_bits = np.packbits(
                batch[left_rows[candidates]] == batch[right_rows[candidates]]
            ).view(np.uint32)
            matches += np.bitwise_count(match_bits)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each row and band; identical bands share a key."""
        banded_hashes = signatures[:, : self.n_bands * self.band_hashes]
        keys = np.arange(self.n_bands, dtype=np.uint64) * GOLDEN_GAMMA
        for offset in range(self.band_hashes):
            keys = mix64(keys + banded_hashes[:, offset :: self.band_hashes])
        return keys.view(np.int64)


class ShingleSets(NamedTuple):
    """Each text's distinct shingles in ascending order, after ASCII lower-casing.

    A text shorter than the shingle size forms a single shingle. A text with no words has none.
    """

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words.of(pc.ascii_lower(texts))
        padded, starts, counts = _pad_short_texts(
            words.hashes(), words.offsets, shingle_size
        )
        return cls._distinct(window_hashes(padded, shingle_size)[starts], counts)

    @classmethod
    def numbered(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Dictionary-encode shingles as collision-free IDs, comparable only within this call."""
        words = Words.of(pc.ascii_lower(texts))
        padded, starts, counts = _pad_short_texts(
            words.ids + 1, words.offsets, shingle_size
        )
        shingle_ids = padded[starts]
        for offset in range(1, shingle_size):
            packed_ids = shingle_ids.astype(np.int64) << 32 | padded[starts + offset]
            shingle_ids = pa.array(packed_ids).dictionary_encode().indices.to_numpy()
        return cls._distinct(shingle_ids.copy(), counts)

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(shingles[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each hashed set, used to detect identical sets."""
        return segment_sums(
            np.stack([self.shingles, mix64(self.shingles)]), self.offsets
        ).T

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return each hashed set's MinHash signature: ``n_hashes`` minima, truncated to 16 bits."""
        seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        masks = (seeds >> 32).astype(np.uint32)
        multipliers = seeds.astype(np.uint32) | 1
        non_empty_rows = np.flatnonzero(self.sizes)
        min_hashes = np.zeros((n_hashes, len(self.sizes)), np.uint32)
        for chunk in iter_bounded_slices(
            self.sizes[non_empty_rows], _SHINGLES_IN_CACHE
        ):
            rows = non_empty_rows[chunk]
            starts = self.offsets[rows]
            values = self.shingles[starts[0] : self.offsets[rows[-1] + 1]].astype(
                np.uint32
            )
            permuted = np.empty_like(values)
            chunk_minima = np.empty((n_hashes, len(rows)), np.uint32)
            starts = starts - starts[0]
            for mask, multiplier, out_row in zip(
                masks, multipliers, chunk_minima, strict=True
            ):
                np.multiply(
                    np.bitwise_xor(values, mask, out=permuted), multiplier, out=permuted
                )
                np.minimum.reduceat(permuted, starts, out=out_row)
            min_hashes[:, rows] = chunk_minima
        return min_hashes.T.astype(SIGNATURE_TYPE, order="C")


def _pad_short_texts(
    values: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts and return the words, shingle start offsets and shingles per text."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    padded = np.insert(values, np.repeat(offsets[1:], pad_lengths), 0)
    counts = np.maximum(lengths + pad_lengths - shingle_size + 1, 0)
    return (
        padded,
        concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts),
        counts,
    )
