"""Connected components and shortest paths over a DataFrame of edges.

Both run to convergence with no iteration limit and checkpoint each iteration to shared storage, so
query plans stay short and a lost executor costs at most one iteration. Neighbours are aggregated with
``min`` and never collected into lists, so a high-degree node is as cheap as any other.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from leaksift.operators.skew import join_per_key
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store, store_observed

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node connected to it by the undirected edges.

    ``edges`` has two non-null bigint columns. The smallest node of each component is omitted. The
    algorithm alternates large-star and small-star steps (Kiveris et al., 2014) and converges in
    O(log^2 n) iterations even for a long chain. Before each shuffle, every task contracts its own
    edges in bounded blocks, which saves many iterations.
    """
    src, dst = edges.columns
    pointers = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        pointers = materialize(
            _contract_partitions(pointers.distinct(), edges_per_block)
        )
        if _is_forest_of_stars(pointers):
            return pointers.distinct().withColumnRenamed("parent", "component")
        pointers = _small_star(_large_star(pointers))


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its minimum number of ``hops``.

    ``edges`` holds directed edges from ``via`` to ``node``, both non-null. Chains of nodes with
    in-degree 1 are first contracted by pointer jumping. The remaining edges are written once, and
    each iteration joins them only to the frontier: the nodes whose distance has just decreased.
    The search ends when the frontier is empty, with no hop limit.
    """
    start_nodes = start_nodes.select("node").distinct()
    with scratch_folder(edges.sparkSession, "search") as folder:
        edges = store(edges.select("via", "node").distinct(), f"{folder}/edges")
        in_degrees = edges.groupBy("node").agg(
            F.min("via").alias("head"), F.count("*").alias("length")
        )
        chains = _resolve_chain_heads(
            in_degrees.filter("length = 1").join(start_nodes, "node", "left_anti"),
            f"{folder}/chains",
        )
        shortcuts = (
            edges.join(chains, "node", "left_anti")
            .join(chains.toDF("via", "head", "length"), "via", "left")
            .selectExpr(
                "coalesce(head, via) AS via",
                "node",
                "coalesce(length, 0) + 1 AS length",
            )
        )
        shortcuts = store(
            shortcuts.hint("rebalance", "via").sortWithinPartitions("via"),
            f"{folder}/shortcuts",
        )
        head_hops = _frontier_search(shortcuts, start_nodes, f"{folder}/reached")
        chain_hops = join_per_key(
            chains, head_hops.toDF("head", "hops"), "head"
        ).selectExpr("node", "hops + length")
        return materialize(
            head_hops.union(chain_hops).withColumn("hops", col("hops").cast("int"))
        )


def local_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Compute connected components in memory, linking each non-root ``node`` to its component's smallest node."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _resolve_chain_heads(links: DataFrame, folder: str) -> DataFrame:
    """Follow each ``node``'s single incoming edge back to its chain's ``head``, summing the ``length``.

    Each iteration resolves at least one node that has a head. Nodes left when progress stops are in
    or downstream of a cycle with no entry point, and are dropped.
    """
    links = links.withColumn("is_settled", lit(False))
    n_unresolved = None
    for step in count():
        next_links = links.toDF("head", "next_head", "next_length", "next_is_settled")
        advanced = links.filter("NOT is_settled").join(next_links, "head", "left")
        advanced = advanced.selectExpr(
            "node",
            "coalesce(next_head, head)",
            "length + coalesce(next_length, 0)",
            "coalesce(next_is_settled, true)",
        )
        links = links.filter("is_settled").union(advanced)
        links, metrics = store_observed(
            links, f"{folder}/{step}", n_open=count_if(~col("is_settled"))
        )
        if metrics["n_open"] in (0, n_unresolved):
            return links.filter("is_settled").drop("is_settled")
        n_unresolved = metrics["n_open"]


def _frontier_search(
    edges: DataFrame, start_nodes: DataFrame, folder: str
) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` over edges weighted by ``length``.

    Each iteration appends its frontier to ``folder``.
    """
    improved = start_nodes.withColumn("hops", lit(0).cast("bigint"))
    for step in count():
        observation = Observation()
        frontier = improved.withColumn("step", lit(step))
        frontier.observe(observation, F.count("*").alias("n_nodes")).write.parquet(
            folder, mode="append"
        )
        visited = edges.sparkSession.read.schema(frontier.schema).parquet(folder)
        if not observation.get["n_nodes"]:
            return visited.groupBy("node").agg(F.min("hops").alias("hops"))
        out_edges = edges.join(
            visited.filter(col("step") == step).selectExpr("node AS via", "hops"), "via"
        )
        candidates = out_edges.groupBy("node").agg(
            F.min(col("hops") + col("length")).alias("hops")
        )
        known = visited.selectExpr("node AS known_node", "hops AS known_hops")
        improved = candidates.join(
            known, expr("node = known_node AND known_hops <= hops"), "left_anti"
        )


def _large_star(pointers: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        pointers.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_per_key(pointers, grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    min_parents = pointers.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return join_per_key(pointers, min_parents, "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _is_forest_of_stars(pointers: DataFrame) -> bool:
    """Return whether every node is either a root or the child of exactly one root."""
    memberships = pointers.select(
        explode(array("node", "parent")).alias("member"), "parent"
    )
    return (
        memberships.groupBy("member")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_partitions(pointers: DataFrame, block_size: int) -> DataFrame:
    """Contract each partition's edges with :func:`local_components`, in blocks of at most ``block_size`` rows."""

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        return local_components(block["node"].to_numpy(), block["parent"].to_numpy())

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            block = pa.Table.from_batches([*buffered, batch])
            while block.num_rows >= block_size:
                yield contract_block(block[:block_size])
                block = block[block_size:]
            buffered = block.to_batches() if block.num_rows else []
        if buffered:
            yield contract_block(pa.Table.from_batches(buffered))

    return pointers.mapInArrow(contract_batches, pointers.schema.toNullable())
