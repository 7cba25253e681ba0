"""Tokenization using a ``tokenizers`` file, with a cache of the token ids of recent words."""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortloom.errors import SettingsError
from cohortloom.functions.runs import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from cohortloom.llm.documents import iter_text_slices
from cohortloom.session import broadcast_object

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Operators exchange token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_SLOTS, _CACHE_IDS = 1 << 21, 1 << 23
_CACHE_SLOT_TYPE = np.dtype([("key", "<u8"), ("start", "<i4"), ("length", "<i4")])
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_LINE = 100

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a whitespace run. Texts are split there,
    and only uncached words are sent to the tokenizer. Other tokenizers receive whole texts.
    """

    def __init__(
        self, definition: str, end_id: int, specials_as_text: bool = False
    ) -> None:
        if not 0 <= end_id < 1 << 32:
            raise SettingsError(
                f"end_id must be an unsigned 32-bit integer, not {end_id}"
            )
        self.definition = definition
        self.end_id = end_id
        self.specials_as_text = specials_as_text
        self.by_word = _respects_word_boundaries(json.loads(definition))
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        content, text_offsets = from_binary(texts.fill_null(""))
        is_boundary = (
            _word_starts(content) if self.by_word else np.zeros(len(content) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(content, boundaries).dictionary_encode()
        encoded_words = self._look_up(words.dictionary)
        ids, word_offsets = from_binary(encoded_words.take(words.indices), ID_TYPE)
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words)), "<u8"
        ).reshape(-1, 2)
        is_cached, ids, lengths = self._cache.find(digests)
        new_ids, new_lengths = self._encode_words(distinct_words.filter(~is_cached))
        self._cache.add(digests[~is_cached], new_ids, new_lengths)
        encoded = to_binary(
            np.append(ids, new_ids), lengths_to_offsets(np.append(lengths, new_lengths))
        )
        return encoded.take(
            np.where(
                is_cached, np.cumsum(is_cached), len(lengths) + np.cumsum(~is_cached)
            )
            - 1
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating them into lines where tokens cannot merge across words.

        The tokenizer is twice as fast on lines as on single words. The known byte length of each
        token is used to split the ids back into words.
        """
        if not self.by_word:
            return self._encode_each(words)
        content, offsets = from_binary(words)
        is_line_boundary = ~_word_starts(content)[offsets]
        is_line_boundary[::_WORDS_PER_LINE] = True
        ids, _ = self._encode_each(to_binary(content, offsets[is_line_boundary]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), array("q")
        for text_slice in iter_text_slices(texts, _BYTES_PER_CALL):
            batch = texts[text_slice].cast(pa.large_string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, ID_TYPE), np.array(lengths)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.greatest_id + 1, np.int64)
        vocabulary = self._tokenizer.get_vocab()
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the tokenizer must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer


class _WordCache:
    """Direct-mapped 64 MB cache of token ids by 128-bit word digest. Collisions evict the entry."""

    def __init__(self) -> None:
        self._slots = np.zeros(_CACHE_SLOTS, _CACHE_SLOT_TYPE)
        self._ids = np.empty(_CACHE_IDS, ID_TYPE)
        self._n_ids = 0

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a cache hit mask, and the token ids and token counts of the hits."""
        slots = self._slots.take(self._places(digests))
        is_cached = slots["key"] == digests[:, 1]
        starts = slots["start"][is_cached]
        lengths = slots["length"][is_cached]
        return is_cached, self._ids[concat_ranges(starts, lengths)], lengths

    def add(self, digests: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        if self._n_ids + len(ids) > len(self._ids):
            self._slots["key"], self._n_ids = 0, 0
        if len(ids) <= len(self._ids):
            offsets = self._n_ids + lengths_to_offsets(lengths)
            entries = np.rec.fromarrays(
                [digests[:, 1], offsets[:-1], lengths], _CACHE_SLOT_TYPE
            )
            self._slots[self._places(digests)] = entries
            self._ids[offsets[0] : offsets[-1]], self._n_ids = ids, offsets[-1]

    def _places(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 0] % np.uint64(len(self._slots))).view(np.int64)


def broadcast_encoder(
    spark: SparkSession,
    end_id: int,
    path: str | None = None,
    specials_as_text: bool = False,
) -> Broadcast:
    """Broadcast an ``Encoder`` to the executors, where each Python worker reuses it across tasks.

    ``path`` is a tokenizer file on the driver and defaults to ``DEFAULT_TOKENIZER`` under
    TOKENIZER_DIR. With ``specials_as_text``, special token strings in the input are encoded as
    ordinary text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    return broadcast_object(spark, Encoder(definition, end_id, specials_as_text))


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow non-whitespace."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((content[1:] == 0x20) | (content[1:] == 0x0A)) & (
        content[:-1] > 0x20
    )
    multibyte_indices = np.flatnonzero(is_boundary[2:-1] & (content[1:-1] >= 0x80))
    is_boundary[multibyte_indices + 2] = ~_IS_UNICODE_SPACE_BYTE[
        content[multibyte_indices]
    ]
    return is_boundary
