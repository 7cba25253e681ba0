"""Connected components and greedy vertex cover over an edge table.

Both algorithms are iterative. Each task resolves as much as it can within its partition, leaving
only cross-partition work for the next iteration. Results do not depend on the partitioning.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.functions.expressions import named
from cohortloom.session import checkpoint

LINKS_PER_TASK = 1 << 19

_DROPPED, _OPEN, _KEPT = range(3)


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return (node, degree), given distinct edges between ``a`` and ``b``."""
    endpoints = links.selectExpr("explode(array(a, b)) AS node")
    return endpoints.groupBy("node").agg(*named(degree="count(*)"))


def connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return (node, root) for the edges ``a``-``b``; connected nodes share an arbitrary root.

    Each task contracts its edges to stars around randomly chosen roots. Roots assigned to the same
    node are then connected, which gives a much smaller graph to solve recursively. The edges are
    counted first so that each task gets about ``LINKS_PER_TASK`` of them.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        nodes = roots = np.empty(0, np.int64)
        for batch in batches:
            a = batch["a"].to_numpy()
            b = batch["b"].to_numpy()
            nodes, roots = _contract_to_stars(
                np.append(nodes, a), np.append(roots, b), seed=depth
            )
        yield {"node": nodes, "root": roots}

    links = checkpoint(links.select("a", "b"))
    n_partitions = links.count() // LINKS_PER_TASK + 1
    partitioned = links.repartition(n_partitions)
    local_roots = checkpoint(
        map_partitions(partitioned, contract_partition, "node bigint, root bigint")
    )
    if n_partitions == 1:
        return local_roots
    min_roots = local_roots.groupBy("node").agg(*named(root="min(root)"))
    conflicts = (
        local_roots.toDF("node", "a")
        .join(min_roots.toDF("node", "b"), "node")
        .where("a != b")
    )
    root_edges = conflicts.select("a", "b").distinct()
    merged = connected_components(root_edges, depth + 1).toDF("root", "merged")
    return min_roots.join(merged, "root", "left").selectExpr(
        "node", "coalesce(merged, root) AS root"
    )


def _contract_to_stars(
    a: np.ndarray, b: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct endpoints of the edges and the component root of each."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    permutation = np.random.default_rng(seed).permutation(len(nodes))
    nodes = nodes[permutation]
    endpoints = np.argsort(permutation)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def find_greedy_vertex_cover(links: DataFrame) -> DataFrame:
    """Greedily select the ``node`` values to drop so that no two remaining nodes are adjacent.

    ``links`` has the endpoints ``a`` and ``b`` with ``rank_a`` and ``rank_b``, and is read more
    than once. The result is equivalent to visiting nodes by ascending rank, breaking ties by node,
    and keeping each one that has no kept neighbour. Nodes are range-partitioned by value, so
    neighbouring variants mostly share a partition and few iterations are needed.
    """
    a_first = "rank_a < rank_b OR (rank_a = rank_b AND a < b)"
    pending = links.selectExpr(
        f"IF({a_first}, b, a) AS node",
        "greatest(rank_a, rank_b) AS rank",
        f"IF({a_first}, a, b) AS earlier",
        "least(rank_a, rank_b) AS earlier_rank",
    )
    dropped_dfs = []
    while True:
        # A self-loop ensures a node appears in its partition even if it has no earlier neighbour.
        self_loops = (
            pending.select("earlier", "earlier_rank")
            .distinct()
            .selectExpr("*", "earlier")
        )
        sorted_edges = (
            pending.select("node", "rank", "earlier")
            .union(self_loops)
            .repartitionByRange("node")
            .sortWithinPartitions("rank", "node")
            .drop("rank")
        )
        states = checkpoint(
            map_partitions(
                sorted_edges, _resolve_partition_nodes, "node bigint, verdict int"
            )
        )
        if states.where(f"verdict = {_OPEN}").isEmpty():
            last_dropped = states.where(f"verdict = {_DROPPED}").select("node")
            return reduce(DataFrame.union, dropped_dfs, last_dropped)
        kept = states.where(f"verdict = {_KEPT}").selectExpr("node AS earlier")
        dropped = checkpoint(
            pending.join(kept, "earlier", "left_semi").select("node").distinct()
        )
        dropped_dfs.append(dropped)
        remaining = pending.join(dropped, "node", "left_anti")
        pending = checkpoint(
            remaining.join(dropped.toDF("earlier"), "earlier", "left_anti")
        )


def _resolve_partition_nodes(batches: Batches) -> Iterator[Columns]:
    """Resolve a partition's nodes in order; those that depend on another partition stay ``_OPEN``.

    A node's state is the inverse of the highest state among its earlier neighbours.
    """
    states: dict[int, int] = {}
    for batch in batches:
        endpoints = np.stack([batch["node"].to_numpy(), batch["earlier"].to_numpy()])
        node_ids, (node, earlier) = np.unique(endpoints, return_inverse=True)
        batch_states = np.array(
            [states.get(node_id, _OPEN) for node_id in node_ids.tolist()]
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(node, prepend=-1)), len(node)]
        ):
            idx, node_id = node[start], int(node_ids[node[start]])
            batch_states[idx] = _DROPPED
            new_state = _KEPT - int(batch_states[earlier[start:stop]].max())
            batch_states[idx] = states[node_id] = min(
                new_state, states.get(node_id, _KEPT)
            )
    yield {"node": list(states), "verdict": list(states.values())}
