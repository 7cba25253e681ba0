"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Documents whose signatures match in a band share an LSH bucket and become candidates. Each pair's
signatures are compared in batches until the posterior shows that the pair is unlikely to meet the
threshold, or all hashes are used. The remaining pairs are verified on their full shingle sets.

Candidate pairs are never materialized as rows, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's leader (its minimum id). This connects most of
   each near-duplicate cluster in linear time.
3. Buckets that still span multiple connected components are split into tiles of bounded size. Each
   task compares a tile's cross-component pairs and emits only the edges that merge components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.functions.expressions import named
from cohortloom.functions.runs import (
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_bounded_slices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary,
)
from cohortloom.llm.documents import (
    chunks,
    select_document_texts,
    release_memory,
    limit_batch_size,
    exclude_documents,
)
from cohortloom.llm.minhash import SIGNATURE_TYPE, ShingleSets, SimilarityConfig
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.operators.graphs import connected_components
from cohortloom.operators.salting import SkewAwareLookup, with_group_aggregates
from cohortloom.session import (
    Materializer,
    get_cpu_bound_partitions,
    materialize_to_parquet,
    workspace,
)

# Approximate number of shingles on one side of a tile. Each document adds a fixed overhead to its
# shingle count, which also bounds the number of documents, and therefore pairs, per tile.
BLOCK_SHINGLES = 1 << 18
_WEIGHT = "sum(n_shingles + 512)"

_PAIRS_PER_BATCH = 1 << 14

# Row roles within a tile: a _PEER row is paired with each later _PEER row (self-join), and a _HOST
# row is paired with every _GUEST row (cross join).
_PEER, _HOST, _GUEST = range(3)
_TILE_SCHEMA = "tile bigint, role int, band int, doc_id bigint, component bigint"
_ANY_BAND = -1


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the minimum id in the connected component, and only that document is kept.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    dropped, duplicate ids are deduplicated by keeping the minimum text, and other columns are
    ignored. Empty input returns no rows. ``block`` bounds task memory without affecting results.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    with limit_batch_size(spark), workspace(spark, "near-dedup") as store:
        sketches = store(_compute_sketches(texts, similarity))
        non_empty = sketches.where("n_shingles > 0")
        exact_edges = store(_link_identical_sets(non_empty))
        duplicate_ids = with_join_hint(exact_edges.selectExpr("a AS doc_id"))
        members = store(
            _bucket_members(non_empty.join(duplicate_ids, "doc_id", "left_anti"))
        )
        find_edges = partial(
            _confirmed_links, sketches, texts, similarity, block, store
        )

        star_edges = store(
            connected_components(find_edges(_build_star_tiles(members, block)))
        )
        cross_edges = find_edges(_build_remaining_tiles(members, star_edges, block))
        roots = connected_components(
            cross_edges.union(star_edges).union(exact_edges)
        ).toDF("doc_id", "root")
        components = with_group_aggregates(
            roots, ["root"], "doc_id", least="min(doc_id)"
        )
        result = sketches.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least, doc_id) AS component_id",
            "component_id = doc_id AS kept",
        )
        return materialize_to_parquet(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    return exclude_documents(
        documents, find_near_duplicates(documents, similarity).where("NOT kept")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            shingle_sets = ShingleSets.hashed(chunk["text"], similarity.shingle_words)
            signatures = shingle_sets.signatures(similarity.n_hashes)
            band_keys = similarity.band_keys(signatures)
            yield {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": to_binary(shingle_sets.digests()),
                "signature": to_binary(signatures),
                "buckets": pa.FixedSizeListArray.from_arrays(
                    band_keys.ravel(), similarity.n_bands
                ),
            }

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return map_partitions(texts, sketch_partition, f"{schema}, buckets array<bigint>")


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return edges from each duplicate ``a`` to the minimum id ``b`` with the same shingle set."""
    digests = sketches.select("doc_id", "digest")
    aggregates = {"n": "count(*)", "b": "min(doc_id)"}
    grouped = with_group_aggregates(
        digests, ["digest"], "doc_id", "n > 1", **aggregates
    )
    return grouped.where("doc_id > b").selectExpr("doc_id AS a", "b")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return a row per document and shared bucket, with the bucket's ``leader`` and ``weight``."""
    exploded = sketches.selectExpr(
        "doc_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    aggregates = {"n": "count(*)", "leader": "min(doc_id)", "weight": _WEIGHT}
    return with_group_aggregates(
        exploded, ["bucket"], "doc_id", "n > 1", **aggregates
    ).drop("n")


def _build_star_tiles(members: DataFrame, block: int) -> DataFrame:
    """Build tiles that pair each leader with the members of all its buckets, usually once each.

    Blocks are kept small because many buckets contribute to one tile. The block count is a power of
    two so that buckets of similar size assign a member to the same tile.
    """
    n_blocks = f"bigint(pow(2, greatest(ceil(log2(weight * 8 / {block})), 0)))"
    non_leaders = members.where("doc_id > leader").selectExpr(
        "leader",
        "doc_id",
        f"xxhash64(leader, pmod(xxhash64(doc_id), {n_blocks})) AS tile",
    )
    unpivot_expr = f"stack(2, {_HOST}, leader, {_GUEST}, doc_id) AS (role, doc_id)"
    tiles = non_leaders.selectExpr("tile", unpivot_expr).distinct()
    return tiles.selectExpr(
        "tile", "role", f"{_ANY_BAND} AS band", "doc_id", "doc_id AS component"
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, block: int
) -> DataFrame:
    """Build tiles covering every pair in a bucket whose documents are in different components.

    Members of a bucket's largest component need no comparison with each other, so they only appear
    as ``_GUEST`` rows against each block of the remaining members. Those blocks are also compared
    with themselves and with one another.
    """
    labelled = members.join(
        components.toDF("doc_id", "root").hint("merge"), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "bucket", "band", "doc_id", "n_shingles", "coalesce(root, doc_id) AS component"
    )
    component_weights = labelled.groupBy("bucket", "component").agg(
        *named(weight=_WEIGHT)
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        *named(
            main="max(struct(weight, component)).component",
            n_inside=f"ceil(max(weight) / {block})",
            n_outside=f"ceil((sum(weight) - max(weight)) / {block})",
        )
    )
    with_stats = SkewAwareLookup(bucket_stats.where("n_outside > 0"), "bucket").join(
        labelled
    )
    with_stats = with_stats.selectExpr("*", "component = main AS inside")
    row_hash = "xxhash64(doc_id, bucket)"
    own_block = f"IF(inside, n_outside + pmod({row_hash}, n_inside), pmod({row_hash}, n_outside)) AS own"
    other_blocks = (
        "explode(sequence(0, n_outside - 1 + IF(inside, 0, n_inside))) AS other"
    )
    return with_stats.selectExpr("*", own_block, other_blocks).selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        f"CASE WHEN own = other THEN {_PEER} WHEN own < other THEN {_HOST} ELSE {_GUEST} END role",
        "band",
        "doc_id",
        "component",
    )


def _confirmed_links(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block: int,
    store: Materializer,
    tiles: DataFrame,
) -> DataFrame:
    """Return enough edges (a, b) to connect all verified near-duplicate pairs in ``tiles``.

    Pairs are pruned by signature first, so texts are joined only for the remaining candidates.
    """

    def prune_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches, 16 * block):
            is_candidate = np.zeros(len(batch), bool)
            for a, b in _iter_candidate_pairs(batch, similarity):
                is_candidate[a] = is_candidate[b] = True
            yield dict(
                zip(batch.column_names, batch.filter(is_candidate).columns, strict=True)
            )

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        return (
            _find_spanning_links(batch, similarity)
            for batch in _rebatch_by_tile(batches, block)
        )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(get_cpu_bound_partitions(df.sparkSession), "tile")
        return partitioned.sortWithinPartitions("tile", "role", "doc_id")

    signatures = sketches.select("doc_id", "n_shingles", "signature")
    with_signatures = tiles.join(signatures.hint("merge"), "doc_id")
    schema = f"{_TILE_SCHEMA}, n_shingles bigint, signature binary"
    candidates = store(
        map_partitions(partition_by_tile(with_signatures), prune_candidates, schema)
    )
    candidate_texts = texts.join(
        with_join_hint(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    with_texts = candidates.join(candidate_texts.hint("merge"), "doc_id")
    return map_partitions(
        partition_by_tile(with_texts), verify_candidates, "a bigint, b bigint"
    )


def _rebatch_by_tile(batches: Batches, n_shingles: int) -> Batches:
    """Rebatch rows on tile boundaries, combining small tiles and never splitting a tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["tile"].to_numpy())
        for tile_slice in iter_bounded_slices(
            segment_sums(rows["n_shingles"].to_numpy(), offsets)[:-1], n_shingles
        ):
            yield rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
        pending = [rows[offsets[-2] :]]
    yield from pending
    release_memory()


def _iter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as row indices. Each pair is assigned to its first matching band."""
    role, band, component, size = (
        batch[name].to_numpy() for name in ("role", "band", "component", "n_shingles")
    )
    signatures = from_binary(batch["signature"], SIGNATURE_TYPE)[0].reshape(
        len(batch), -1
    )
    band_keys = similarity.band_keys(signatures)
    offsets = run_offsets(batch["tile"].to_numpy())
    tile_idx = offsets_to_parent_indices(offsets)
    stop = offsets[1:][tile_idx]
    n_guests = np.bincount(tile_idx[role == _GUEST], minlength=len(offsets))[tile_idx]
    start = np.choose(role, [np.arange(len(batch)) + 1, stop - n_guests, stop])
    for row_slice in iter_bounded_slices(stop - start, _PAIRS_PER_BATCH):
        n_pairs = (stop - start)[row_slice]
        a = np.repeat(np.arange(row_slice.start, row_slice.stop), n_pairs)
        b = concat_ranges(start[row_slice], n_pairs)
        passes_size_filter = similarity.links(
            np.minimum(size[a], size[b]), size[a], size[b]
        )
        should_compare = passes_size_filter & (component[a] != component[b])
        a, b = a[should_compare], b[should_compare]
        unpruned = similarity.survivors(signatures, a, b)
        a, b = a[unpruned], b[unpruned]
        in_band = (band[a] == _ANY_BAND) | (
            band[a] == (band_keys[a] == band_keys[b]).argmax(axis=1)
        )
        yield a[in_band], b[in_band]


def _find_spanning_links(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Verify candidate pairs on their shingle sets, skipping pairs that are already connected."""
    sets = ShingleSets.numbered(batch["text"], similarity.shingle_words)
    sizes = sets.sizes
    shingle_mask = np.zeros(sets.shingles.max() + 1, np.int32)
    labels = batch["component"].to_numpy().copy()
    edges: list[tuple[int, int]] = []
    for a, b in _iter_candidate_pairs(batch, similarity):
        offsets = run_offsets(a)
        for row, candidates in zip(
            a[offsets[:-1]], np.split(b, offsets[1:])[:-1], strict=True
        ):
            if not len(candidates := candidates[labels[candidates] != labels[row]]):
                continue
            shingles_a = sets.shingles[sets.offsets[row] : sets.offsets[row + 1]]
            shingle_mask[shingles_a] = 1
            shingles_b = sets.shingles[
                concat_ranges(sets.offsets[candidates], sizes[candidates])
            ]
            overlap = segment_sums(
                shingle_mask[shingles_b], lengths_to_offsets(sizes[candidates])
            ).astype(np.int64)
            shingle_mask[shingles_a] = 0
            matches = candidates[
                similarity.links(overlap, sizes[row], sizes[candidates])
            ]
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[row]
            edges += [(row, neighbour) for neighbour in matches[first_indices]]
    a, b = batch["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return {"a": a, "b": b}
