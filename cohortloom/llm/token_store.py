"""Token ids as raw binary shards, with a minimal perfect hash index from document id to location.

    manifest.json         the token id dtype, the ordered shards and each index partition's size
    shard-<n>.ids         raw little-endian token ids, ordered by ascending doc_id
    shard-<n>.docs        each document's doc_id and token count, as 64-bit integers
    index-<n>.mph         the pilots of one index partition, followed by one slot per key

A slot holds a fingerprint of its key and the document's shard, offset and length. The fingerprint
is a bijection of the document id, so lookups have no false positives. Fetching a document takes
three small reads regardless of store size: pilot, slot and token ids.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InputError, NotPublishedError
from cohortloom.functions.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    iter_rows,
)
from cohortloom.functions.runs import lengths_to_offsets, iter_bounded_slices, to_binary
from cohortloom.llm import perfect_hash
from cohortloom.llm.documents import (
    GOLDEN_GAMMA,
    chunks,
    select_document_texts,
    mix64,
    limit_batch_size,
)
from cohortloom.llm.tokens import ID_TYPE
from cohortloom.session import broadcast_object, get_cpu_bound_partitions
from cohortloom.sources import files

# A task holds one shard's document locations, or one index partition's slots, in memory.
DOCUMENTS_PER_SHARD = 1 << 18
KEYS_PER_PART = 1 << 20

_DOCUMENT_TYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_SLOT_TYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
_LOCATIONS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class Shard:
    """Shard metadata. ``start`` is the total token count of all preceding shards."""

    name: str
    start: int
    n_documents: int
    n_tokens: int


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_type: str
    shards: tuple[Shard, ...]
    part_sizes: tuple[int, ...]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a token store from its manifest.

        Given a URI, this and ``get`` work without a Spark session, e.g. in a training data loader.
        """
        if not files.exists(path := f"{folder}/manifest.json"):
            raise NotPublishedError(f"{folder} holds no finished token store")
        manifest = files.read_json(path)
        shards = tuple(Shard(**shard) for shard in manifest["shards"])
        part_sizes = tuple(manifest["part_sizes"])
        return cls(files.qualified(folder), manifest["id_type"], shards, part_sizes)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        fingerprint = _fingerprints(np.array([doc_id], np.int64))
        part = int(_assign_index_parts(fingerprint, len(self.part_sizes))[0])
        if not (n_keys := self.part_sizes[part]):
            return None
        with files.open_input(_index_path(self.folder, part)) as index_file:
            pilot = _read(
                index_file,
                perfect_hash.PILOT_TYPE,
                *perfect_hash.assign_buckets(fingerprint, n_keys),
                1,
            )
            slot_index = perfect_hash.assign_slots(fingerprint, pilot, n_keys)[0]
            slot = _read(
                index_file, _SLOT_TYPE, slot_index, 1, skip=_pilot_bytes(n_keys)
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with files.open_input(
            f"{self.folder}/{self.shards[slot['shard']].name}.ids"
        ) as shard_file:
            return _read(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return _read_document_locations(spark, self.folder, self.shards).select(
            "doc_id"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each distinct stored ``doc_id`` in ``keys``.

        ``start`` is the document's global token offset. Keys are shuffled by index partition to
        look up their locations, then by shard to read the token ids.
        """
        broadcast_store = broadcast_object(keys.sparkSession, self)

        def lookup_locations(part: tuple[int], batches: Batches) -> Iterator[Columns]:
            return broadcast_store.value._locate(*part, batches)

        def read_documents(shard: tuple[int], batches: Batches) -> Iterator[Columns]:
            return broadcast_store.value._read_documents(*shard, batches)

        distinct_keys = keys.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        locations = map_groups(
            _with_index_part(distinct_keys, len(self.part_sizes)),
            ["part"],
            lookup_locations,
            _LOCATIONS_SCHEMA,
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_groups(
            _repartition_by_key(locations, "shard"), ["shard"], read_documents, schema
        )

    def _locate(self, part: int, batches: Batches) -> Iterator[Columns]:
        if not (n_keys := self.part_sizes[part]):
            return
        with files.open_input(_index_path(self.folder, part)) as index_file:
            pilots = _read(
                index_file, perfect_hash.PILOT_TYPE, 0, perfect_hash.n_buckets(n_keys)
            )
            slots = _read(index_file, _SLOT_TYPE, 0, n_keys, skip=_pilot_bytes(n_keys))
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            fingerprints = _fingerprints(doc_ids)
            key_pilots = pilots[perfect_hash.assign_buckets(fingerprints, n_keys)]
            candidate_slots = slots[
                perfect_hash.assign_slots(fingerprints, key_pilots, n_keys)
            ]
            is_match = candidate_slots["fingerprint"] == fingerprints
            locations = {
                name: candidate_slots[name][is_match]
                for name in ("shard", "offset", "n_tokens")
            }
            yield locations | {"doc_id": doc_ids[is_match]}

    def _read_documents(self, shard_index: int, batches: Batches) -> Iterator[Columns]:
        """Read the requested documents from a shard, coalescing adjacent ones into a single read."""
        shard = self.shards[shard_index]
        id_type = np.dtype(self.id_type)
        locations = pa.Table.from_batches(batches).sort_by("offset")
        with files.open_input(f"{self.folder}/{shard.name}.ids") as stream:
            for row_slice in iter_bounded_slices(
                locations["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                doc_ids, _, offsets, lengths = (
                    column.to_numpy() for column in locations[row_slice]
                )
                stops = offsets + lengths
                has_gap = offsets[1:] != stops[:-1]
                spans = zip(
                    offsets[np.r_[True, has_gap]],
                    stops[np.r_[has_gap, True]],
                    strict=True,
                )
                ids = [
                    _read(stream, id_type, start, stop - start) for start, stop in spans
                ]
                yield {
                    "doc_id": doc_ids,
                    "start": shard.start + offsets,
                    "n_tokens": lengths,
                    "ids": to_binary(
                        np.concatenate(ids, dtype=ID_TYPE), lengths_to_offsets(lengths)
                    ),
                }


def write_token_store(
    documents: DataFrame,
    folder: str,
    encoder: Broadcast,
    n_shards: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each document in full and write a new token store to ``folder``.

    Token ids are 16-bit if the vocabulary allows. Shards are range-partitioned by ``doc_id``. By
    default each holds about ``DOCUMENTS_PER_SHARD`` documents, or fewer if tasks would otherwise be
    idle. Every file is published atomically under the same name on each task attempt, and the
    manifest is written last.

    Null or empty text is encoded as just the end token. Rows with a null ``doc_id`` are dropped,
    rows sharing one are deduplicated by keeping the minimum text, and other columns are ignored.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    folder = files.require_empty_dir(folder)
    id_type = "<u2" if encoder.value.greatest_id < 1 << 16 else "<u4"
    texts = select_document_texts(documents).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    n_shards = n_shards or max(
        texts.count() // DOCUMENTS_PER_SHARD + 1, get_cpu_bound_partitions(spark)
    )
    partitioned_texts = texts.repartitionByRange(n_shards, "doc_id")
    with limit_batch_size(spark):
        shards = _write_shards(
            partitioned_texts.sortWithinPartitions("doc_id"), folder, encoder, id_type
        )
    n_keys = sum(shard.n_documents for shard in shards)
    n_parts = max(n_keys // keys_per_part + 1, len(shards))
    part_sizes = _write_index(
        _with_index_part(_read_document_locations(spark, folder, shards), n_parts),
        folder,
    )
    manifest = {
        "id_type": id_type,
        "end_id": encoder.value.end_id,
        "shards": [asdict(shard) for shard in shards],
        "part_sizes": [part_sizes.get(part, 0) for part in range(n_parts)],
    }
    files.write_json(f"{folder}/manifest.json", manifest)
    return TokenStore.open(folder)


def _write_shards(
    sorted_texts: DataFrame, folder: str, encoder: Broadcast, id_type: str
) -> tuple[Shard, ...]:
    def write_shard(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"shard-{TaskContext.get().partitionId():08}"
        n_documents = 0
        n_tokens = 0
        with (
            files.publishing(f"{folder}/{name}.ids") as ids_file,
            files.publishing(f"{folder}/{name}.docs") as docs_file,
        ):
            for chunk in chunks(chain([first_batch], batches)):
                ids, offsets = encoder.value.encode(chunk["text"])
                ids_file.write(ids.astype(id_type))
                doc_columns = [chunk["doc_id"].to_numpy(), np.diff(offsets)]
                docs_file.write(
                    np.rec.fromarrays(doc_columns, _DOCUMENT_TYPE).tobytes()
                )
                n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
        yield {"name": name, "n_documents": n_documents, "n_tokens": n_tokens}

    schema = "name string, n_documents bigint, n_tokens bigint"
    shard_stats = sorted(map_partitions(sorted_texts, write_shard, schema).collect())
    starts = accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    return tuple(Shard(start=next(starts), **shard.asDict()) for shard in shard_stats)


def _write_index(places: DataFrame, folder: str) -> dict[int, int]:
    def write_index_part(part: tuple[int], batches: Batches) -> Iterator[Columns]:
        locations = pa.Table.from_batches(batches)
        fingerprints = _fingerprints(locations["doc_id"].to_numpy())
        n_keys = len(locations)
        pilots = perfect_hash.find_pilots(fingerprints)
        columns = [
            fingerprints,
            *(locations[name].to_numpy() for name in _SLOT_TYPE.names[1:]),
        ]
        slots = np.empty(n_keys, _SLOT_TYPE)
        key_pilots = pilots[perfect_hash.assign_buckets(fingerprints, n_keys)]
        slots[perfect_hash.assign_slots(fingerprints, key_pilots, n_keys)] = (
            np.rec.fromarrays(columns, _SLOT_TYPE)
        )
        with files.publishing(_index_path(folder, *part)) as stream:
            stream.write(pilots.tobytes() + slots.tobytes())
        yield {"part": part[0], "n_keys": n_keys}

    part_sizes = map_groups(
        _repartition_by_key(places, "part"),
        ["part"],
        write_index_part,
        "part bigint, n_keys bigint",
    )
    return dict(part_sizes.collect())


def _read_document_locations(
    spark: SparkSession, folder: str, shards: tuple[Shard, ...]
) -> DataFrame:
    """Read every document's location from the shards' ``.docs`` sidecar files."""

    def read_locations(batches: Batches) -> Iterator[Columns]:
        for row in iter_rows(batches):
            with files.open_input(f"{folder}/{row['name']}.docs") as stream:
                doc_records = _read(stream, _DOCUMENT_TYPE, 0, row["n_documents"])
            yield {
                "doc_id": doc_records["doc_id"],
                "shard": row["shard"],
                "offset": lengths_to_offsets(doc_records["n_tokens"])[:-1],
                "n_tokens": doc_records["n_tokens"],
            }

    shard_columns = {
        "shard": pa.array(range(len(shards)), pa.int64()),
        "name": pa.array([shard.name for shard in shards], pa.string()),
        "n_documents": pa.array([shard.n_documents for shard in shards], pa.int64()),
    }
    return map_partitions(
        spark.createDataFrame(pa.table(shard_columns)),
        read_locations,
        _LOCATIONS_SCHEMA,
    )


def _with_index_part(df: DataFrame, n_parts: int) -> DataFrame:
    def add_part_column(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            parts = _assign_index_parts(
                _fingerprints(batch["doc_id"].to_numpy()), n_parts
            )
            yield dict(zip(batch.column_names, batch.columns, strict=True), part=parts)

    return map_partitions(df, add_part_column, f"{df.schema.toDDL()}, part bigint")


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count.

    The rows are small but trigger heavy I/O, so Spark must not coalesce the partitions.
    """
    return df.repartition(get_cpu_bound_partitions(df.sparkSession), key)


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.uint64) + GOLDEN_GAMMA)


def _assign_index_parts(fingerprints: np.ndarray, n_parts: int) -> np.ndarray:
    return (fingerprints % np.uint64(n_parts)).astype(np.int64)


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index-{part:08}.mph"


def _pilot_bytes(n_keys: int) -> int:
    return perfect_hash.n_buckets(n_keys) * perfect_hash.PILOT_TYPE.itemsize


def _read(
    stream: pa.NativeFile, kind: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` values from index ``start`` of an array stored at byte offset ``skip``."""
    content = stream.read_at(
        int(count) * kind.itemsize, skip + int(start) * kind.itemsize
    )
    if len(content) != int(count) * kind.itemsize:
        raise InputError("a file of the token store is cut short")
    return np.frombuffer(content, kind)
