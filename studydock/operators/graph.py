"""Connected components and PageRank on undirected graphs, using joins and aggregations."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.operators import skew
from studydock.sources.scratch import Scratch, materialize

# Approximate number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000

STEPS_PER_CHECK = 10


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (a, b, ...) into two rows (node, neighbour, ...), one per direction."""
    pairs = "array(named_struct('node', a, 'neighbour', b), named_struct('node', b, 'neighbour', a))"
    return edges.select(F.inline(F.expr(pairs)), *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame, output: Scratch | None = None) -> DataFrame:
    """Return the `component` (smallest node ID) and its `size` for each node in `edges` (a, b).

    Each iteration contracts the graph by merging every node into the lowest-ranked of itself and
    its neighbours, then relabelling the edges. Ranks are rehashed each time, so the graph shrinks
    by a constant factor regardless of topology, and even a long chain takes a logarithmic number
    of iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    All joins read materialized tables, which lets Spark broadcast the small ones and split skewed
    partitions. The result is written to `output` if given, otherwise to a new directory that
    outlives the call.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        edges = scratch.materialize(_contract_local_edges(edges, seed=0))
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.materialize(_find_merge_targets(edges, seed=len(mappings)))
            )
            edges = scratch.materialize(
                _contract_local_edges(
                    _relabel_edges(edges, mappings[-1]), seed=len(mappings)
                )
            )

        roots = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(roots.toDF("target", "root"), "target", "left")
            roots = scratch.materialize(
                joined.selectExpr("node", "coalesce(root, target) target")
            )
        components = roots.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        node_components = skew.salted_join(roots, components, ["target"]).drop("target")
        return (
            output.materialize(node_components)
            if output
            else materialize(node_components)
        )


def page_rank(
    edges: DataFrame,
    relays: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 240,
) -> DataFrame:
    """Return the total edge `weight` and PageRank `score` (mean 1) of each non-isolated node.

    The graph consists of `edges` (a, b, weight) and `relays` (relay, node, sends, receives). A
    relay is a virtual node representing an edge set too large to materialize: it connects each
    sender to each receiver with weight 1, excluding self-loops. Every such edge must have a
    reverse edge, and relay IDs must not collide with node IDs.

    The scores solve score(v) = 1 - damping + damping * sum of score(u) * w(u, v) / weight(u), each
    to within the relative tolerance. On an undirected graph that system has real eigenvalues, so
    each step can be over-relaxed by a fixed factor (Golub and Varga's second-order Richardson
    method, 1961), which converges in about a third as many steps as power iteration.
    """
    arcs = to_bidirectional_edges(edges.select("a", "b", F.col("weight").alias("arc")))
    if relays is not None:
        arcs = arcs.unionByName(_build_relay_arcs(relays))
    weights = arcs.groupBy(F.col("neighbour").alias("node")).agg(
        F.sum("arc").alias("weight")
    )
    with Scratch(edges.sparkSession) as scratch:
        state = scratch.materialize(
            weights.selectExpr("*", "1D AS score", "1D AS previous")
        )
        # Null-weight self-loops carry each node's state forward, so each step reads the previous
        # state only once and several steps can run as one job.
        self_loops = state.selectExpr("node", "node AS neighbour", "NULL AS arc")
        send_to_neighbours = _make_state_joiner(arcs.unionByName(self_loops), scratch)
        if relays is not None:
            sender_arcs = relays.filter("sends").selectExpr(
                "node", "relay AS neighbour", "1 AS arc"
            )
            send_to_relays = _make_state_joiner(
                sender_arcs.unionByName(self_loops), scratch
            )

        for _ in range(0, max_steps, STEPS_PER_CHECK):
            for _ in range(STEPS_PER_CHECK):
                senders = (
                    state if relays is None else _relay_step(send_to_relays(state))
                )
                state = _rank_step(send_to_neighbours(senders), damping)
            state = scratch.materialize(state)
            if state.filter(F.col("residual") > tolerance).isEmpty():
                return materialize(state.select("node", "weight", "score"))
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps."
    )


def _node_hash(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _contract_local_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Connect each node directly to the lowest-ranked node reachable within its chunk of edges.

    Like a map-side combiner, this needs no shuffle. It preserves components and saves iterations.
    """
    chunk_size = EDGES_PER_CHUNK

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        ranks = np.empty(len(nodes.dictionary), dtype=np.int64)
        ranks[endpoints] = [chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()]
        rank_order = np.argsort(ranks)
        endpoints = np.argsort(rank_order)[endpoints]
        root = np.arange(len(ranks))
        while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
            np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        node_ids = nodes.dictionary.take(rank_order)
        return pa.record_batch({"a": node_ids, "b": node_ids.take(root)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first in batches:
            rest = islice(batches, chunk_size // first.num_rows)
            yield contract_chunk(pa.Table.from_batches([first, *rest]))

    pairs = edges.select("a", "b")
    ranked = pairs.withColumns(
        {"rank_a": _node_hash("a", seed), "rank_b": _node_hash("b", seed)}
    )
    return ranked.mapInArrow(contract_partition, pairs.schema.toNullable())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        return F.struct(
            _node_hash(node_col, seed).alias("rank"), F.col(node_col).alias("node")
        )

    min_rank_key = F.min(F.least(build_rank_key("node"), build_rank_key("neighbour")))
    return (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(min_rank_key["node"].alias("target"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    non_loop_edges = relabelled.filter("new_a != new_b")
    return non_loop_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _build_relay_arcs(relays: DataFrame) -> DataFrame:
    """Build relay-to-receiver arcs weighted by the relay's sender count.

    Nodes that both send and receive get a negative self-loop to cancel their own contribution.
    """
    sender_counts = (
        relays.filter("sends").groupBy("relay").agg(F.count("*").alias("arc"))
    )
    outgoing = skew.salted_join(relays.filter("receives"), sender_counts, ["relay"])
    self_loops = relays.filter("sends AND receives").selectExpr(
        "node", "node AS neighbour", "-1 AS arc"
    )
    return outgoing.selectExpr("relay AS node", "node AS neighbour", "arc").unionByName(
        self_loops
    )


def _make_state_joiner(
    arcs: DataFrame, scratch: Scratch
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins node state to outgoing arcs, salting any hot keys."""
    arcs = scratch.materialize(arcs)
    hot_keys = skew.find_hot_keys(arcs, ["node"])
    if hot_keys.isEmpty():
        return lambda state: arcs.join(state, "node")
    hot_keys = scratch.materialize(hot_keys)
    salted = skew.with_salt(arcs, hot_keys, ["node"])
    return lambda state: salted.join(
        skew.replicate_for_salts(state, hot_keys, ["node"]), ["node", "salt"]
    )


def _relay_step(messages: DataFrame) -> DataFrame:
    """Average the sender contributions for each relay, passing node states through unchanged."""
    return messages.groupBy(F.col("neighbour").alias("node")).agg(
        F.expr("avg(if(arc IS NULL, score, score / weight)) AS score"),
        F.expr("max(if(arc IS NULL, weight, 1)) AS weight"),
        F.max("previous").alias("previous"),
    )


def _rank_step(messages: DataFrame, damping: float) -> DataFrame:
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    state_exprs = (
        f"max(if(arc IS NULL, {name}, NULL)) AS {name}"
        for name in ("weight", "score", "previous")
    )
    update_expr = f"{1 - damping}D + {damping}D * sum(score * arc / weight) AS plain"
    aggregated = messages.groupBy(F.col("neighbour").alias("node")).agg(
        *map(F.expr, (update_expr, *state_exprs))
    )
    return aggregated.selectExpr(
        "node",
        "weight",
        f"previous + {relaxation_factor}D * (plain - previous) AS score",
        "score AS previous",
        "abs(plain - score) / greatest(abs(plain), abs(score)) AS residual",
    )
