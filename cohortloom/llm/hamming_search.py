"""Exact k-nearest-neighbour search over binary codes, by multi-index hashing with increasing radii.

Each code is split into m segments, each indexed in its own hash table. Two codes that differ in
fewer than m * (r + 1) bits differ in at most r bits of some segment. So once every table has been
probed up to radius r, a query whose kth verified distance is below m * (r + 1) is complete,
including ties.

Each table is partitioned into cells by the leading bits of its segment. Each pass routes pending
queries only to the cells within their radius, and returns only candidates for their top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.errors import InputError, SettingsError
from cohortloom.functions.batches import (
    Batches,
    Columns,
    iter_sorted_groups,
    map_partitions,
    slice_batches,
)
from cohortloom.functions.expressions import named
from cohortloom.functions.runs import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
)
from cohortloom.llm.documents import deduplicate_by_key
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.operators.salting import build_salt_column
from cohortloom.session import (
    Materializer,
    get_cpu_bound_partitions,
    materialize_to_parquet,
    workspace,
)

CELL_CODES = 1 << 14

_NARROWEST_SEGMENT, _WIDEST_SEGMENT = 8, 32
_VALUES_PER_BATCH = 1 << 21
_NEIGHBOURS_TYPE = "array<struct<distance: int, neighbour_id: bigint>>"


def sign_code(vector: str, dimensions: int) -> Column:
    """Quantise a vector to a binary code with one bit per component, set if it is positive.

    Null and NaN components map to 0. Returns null if the vector is null or its length is not
    ``dimensions``.
    """
    bits = (
        f"concat_ws('', transform({vector}, x -> IF(x > 0 AND NOT isnan(x), '1', '0')))"
    )
    octets = (
        f"regexp_extract_all(rpad({bits}, {-(-dimensions // 8) * 8}, '0'), '.{{8}}', 0)"
    )
    code = f"unhex(concat_ws('', transform({octets}, bits -> lpad(conv(bits, 2, 16), 2, '0'))))"
    return F.expr(f"IF(size({vector}) = {dimensions}, {code}, NULL)")


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, cell_codes: int = CELL_CODES
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as (query_id, rank, neighbour_id, distance).

    Both DataFrames need ``id`` and binary ``code`` columns, and all codes must have the same length.
    Ranks start at 1 and are ordered by Hamming distance, with ties broken by id. A query that is in
    the corpus matches itself, and a corpus with fewer than ``k`` rows is returned in full. Rows
    missing an id or code are dropped, duplicate ids keep the code that sorts first, and other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or cell_codes < 2:
        raise SettingsError("k must be at least 1, and cell_codes at least 2")
    with workspace(corpus.sparkSession, "hamming") as materialize:
        # Among rows with the same code, only the k lowest ids can appear in a result.
        row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
        corpus = materialize(
            _prepare_codes(corpus)
            .withColumn("place", row_number)
            .where(f"place <= {k}")
        )
        queries = materialize(
            _prepare_codes(queries).withColumn(
                "slice", build_salt_column(queries, "id")
            )
        )
        lengths = corpus.selectExpr("length(code) AS n", "1 AS indexed").union(
            queries.selectExpr("length(code)", "0")
        )
        min_bytes, n_bytes, n_codes = lengths.selectExpr(
            "min(n)", "max(n)", "sum(indexed)"
        ).first()
        if min_bytes != n_bytes:
            raise InputError(
                f"codes have from {min_bytes} to {n_bytes} bytes, not one length"
            )

        searches = queries.select("code").distinct()
        searches = searches.withColumn("best", F.array().cast(_NEIGHBOURS_TYPE))
        if n_codes:
            layout = _Layout.for_corpus(n_bytes, n_codes, cell_codes)
            searches = _search_by_radius(
                corpus, searches, layout, min(k, n_codes), cell_codes, materialize
            )
        salted_results = (
            queries.select("code", "slice").distinct().join(searches, "code")
        )
        neighbours = queries.join(salted_results, ["code", "slice"]).select(
            "id", F.posexplode("best")
        )
        columns = (
            "id AS query_id",
            "pos + 1 AS rank",
            "col.neighbour_id",
            "col.distance",
        )
        return materialize_to_parquet(neighbours.selectExpr(*columns), "neighbours")


def _prepare_codes(rows: DataFrame) -> DataFrame:
    valid_codes = rows.selectExpr("bigint(id) AS id", "code").where("length(code) > 0")
    return deduplicate_by_key(valid_codes, "id", "code")


@dataclass(frozen=True)
class _Segment:
    """A bit range of a code: ``cell_bits`` select the cell, then ``slot_bits`` select the slot."""

    start: int
    cell_bits: int
    slot_bits: int

    def split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = self.cell_bits + self.slot_bits
        bits = np.unpackbits(codes, axis=1)[:, self.start : self.start + width]
        return np.divmod(bits @ (1 << np.arange(width)[::-1]), 1 << self.slot_bits)


@dataclass(frozen=True)
class _Layout:
    n_bytes: int
    segments: tuple[_Segment, ...]

    @classmethod
    def for_corpus(cls, n_bytes: int, n_codes: int, cell_codes: int) -> "_Layout":
        """Choose segments of about log2(n_codes) bits, giving roughly one code per slot."""
        n_bits = 8 * n_bytes
        width = max(math.log2(n_codes), _NARROWEST_SEGMENT)
        n_segments = max(round(n_bits / width), math.ceil(n_bits / _WIDEST_SEGMENT))
        boundaries = [i * n_bits // n_segments for i in range(n_segments + 1)]
        slot_bits = min(cell_codes.bit_length() - 1, n_bits // n_segments)
        segments = (
            _Segment(a, b - a - slot_bits, slot_bits) for a, b in pairwise(boundaries)
        )
        return cls(n_bytes, tuple(segments))

    def codes(self, column: pa.Array) -> np.ndarray:
        return from_binary(column)[0].reshape(-1, self.n_bytes)


def _route(rows: DataFrame, layout: _Layout, radius: int) -> DataFrame:
    """Replicate each row to every ``cell`` covering segment values exactly ``radius`` bits away.

    ``flips`` is the remaining number of bits to flip in the slot.
    """

    def assign_cells(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for segment_index, segment in enumerate(layout.segments):
                base_cells = segment.split(layout.codes(batch["code"]))[0]
                for flips in range(min(radius, segment.slot_bits) + 1):
                    for mask in _bit_masks(segment.cell_bits, radius - flips):
                        cells = (base_cells ^ mask) * len(
                            layout.segments
                        ) + segment_index
                        columns = zip(batch.column_names, batch.columns, strict=True)
                        yield dict(columns, cell=cells, flips=flips)

    return map_partitions(
        rows, assign_cells, f"{rows.schema.toDDL()}, cell bigint, flips int"
    )


def _search_by_radius(
    corpus: DataFrame,
    searches: DataFrame,
    layout: _Layout,
    k: int,
    cell_codes: int,
    materialize: Materializer,
) -> DataFrame:
    """Populate ``best`` with the top ``k`` neighbours of each ``code``, one radius per pass.

    Skewed cells are salted by id into parts, and a cell's queries are replicated to every part.
    """
    entries = materialize(_route(corpus.select("id", "code"), layout, 0).drop("flips"))
    part_counts = entries.groupBy("cell").agg(
        *named(n_parts=f"ceil(count(*) / {2 * cell_codes})")
    )
    part_counts = with_join_hint(materialize(part_counts))
    entries = entries.join(part_counts, "cell").withColumn(
        "part", F.expr("pmod(xxhash64(id), n_parts)")
    )
    kth_distance = F.coalesce(
        F.get("best", k - 1)["distance"], F.lit(8 * layout.n_bytes)
    )
    part_ids = F.expr("sequence(0, n_parts - 1)")
    candidates_sql = "collect_set(struct(distance, neighbour_id)) FILTER (WHERE distance IS NOT NULL)"

    def probe_cells(batches: Batches) -> Iterator[Columns]:
        for cell, cell_batches in iter_sorted_groups(batches, "cell"):
            for _, part_batches in iter_sorted_groups(cell_batches, "part"):
                segment = layout.segments[cell % len(layout.segments)]
                yield from _probe_part(part_batches, layout, segment, k)

    completed = []
    for radius in count():
        probes = _route(
            searches.select("code", kth_distance.alias("bound")), layout, radius
        )
        probes = probes.join(part_counts, "cell").withColumn(
            "part", F.explode(part_ids)
        )
        probe_input = (
            entries.unionByName(probes, allowMissingColumns=True)
            .drop("n_parts")
            .repartition(get_cpu_bound_partitions(corpus.sparkSession), "cell", "part")
            .sortWithinPartitions("cell", "part", "flips")
            .fillna(-1, "flips")
        )
        matches = map_partitions(
            probe_input, probe_cells, "code binary, distance int, neighbour_id bigint"
        )
        candidates = searches.select("code", F.inline_outer("best")).union(matches)
        top_k = named(best=f"slice(sort_array({candidates_sql}), 1, {k})")
        searches = materialize(candidates.groupBy("code").agg(*top_k))
        is_complete = kth_distance < len(layout.segments) * (radius + 1)
        completed.append(searches.where(is_complete))
        if (searches := searches.where(~is_complete)).isEmpty():
            return reduce(DataFrame.union, completed)


def _bit_masks(n_bits: int, n_set: int) -> np.ndarray:
    """Return all ``n_bits``-bit masks with exactly ``n_set`` bits set."""
    powers = [1 << bit for bit in range(n_bits)]
    return np.array([sum(subset) for subset in combinations(powers, n_set)], np.int64)


class _SlotTable:
    """Direct-address table of the codes in one part of a cell, indexed by slot."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, segment: _Segment) -> None:
        slots = segment.split(codes)[1]
        order = np.argsort(slots)
        self.segment = segment
        self.ids = ids[order]
        self.words = _to_uint64_words(codes[order])
        self.sizes = np.bincount(slots, minlength=1 << segment.slot_bits)
        self.starts = lengths_to_offsets(self.sizes)

    def nearest(
        self, codes: np.ndarray, max_distances: np.ndarray, masks: np.ndarray, k: int
    ) -> Columns:
        """Return each query's top ``k`` candidates within its maximum distance.

        Probes the slots obtained by XORing the query's slot with each of ``masks``.
        """
        slots = self.segment.split(codes)[1][:, None] ^ masks
        sizes = self.sizes[slots]
        rows = concat_ranges(self.starts[slots.ravel()], sizes.ravel())
        query_indices = np.repeat(np.arange(len(codes)), sizes.sum(axis=1))
        word_distances = np.bitwise_count(
            self.words[rows] ^ _to_uint64_words(codes)[query_indices]
        )
        distances = word_distances.sum(axis=1, dtype=np.int32)
        matches = np.flatnonzero(distances <= max_distances[query_indices])
        matches = matches[
            np.lexsort(
                (self.ids[rows[matches]], distances[matches], query_indices[matches])
            )
        ]
        offsets = run_offsets(query_indices[matches])
        top_k = matches[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return {
            "code": to_binary(codes[query_indices[top_k]]),
            "distance": distances[top_k],
            "neighbour_id": self.ids[rows[top_k]],
        }


def _probe_part(
    rows: Batches, layout: _Layout, segment: _Segment, k: int
) -> Iterator[Columns]:
    """Build an in-memory table of one part's corpus codes and probe it with streamed queries.

    The corpus rows must precede the query rows.
    """
    groups = iter_sorted_groups(rows, "flips")
    entries = pa.concat_batches(list(next(groups)[1]))
    table = _SlotTable(entries["id"].to_numpy(), layout.codes(entries["code"]), segment)
    for flips, batches in groups:
        masks = _bit_masks(segment.slot_bits, flips)
        for batch in slice_batches(
            batches, max(_VALUES_PER_BATCH // max(len(entries), len(masks)), 1)
        ):
            yield table.nearest(
                layout.codes(batch["code"]), batch["bound"].to_numpy(), masks, k
            )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
