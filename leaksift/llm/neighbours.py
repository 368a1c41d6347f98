"""Pair each document with the next one in id order, without a single-partition sort of the corpus."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, xxhash64

from leaksift.functions.sqltext import constant, count_up_to, identifier, let
from leaksift.llm.rows import column, unique_column_name

_BLOCKS_PER_PARTITION = 16


def with_next_document(
    docs: DataFrame,
    columns: Sequence[str],
    doc_id: str = "doc_id",
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``next_<name>`` for each of ``columns``: its value in the row with the next lower id.

    The order wraps around from the lowest id to the highest, so a single row is paired with itself. Ids must be
    distinct integers; rows with a null id cannot be ordered and are dropped. Empty input gives empty output, and
    existing columns with the output names are replaced.

    ``derive`` may add row-wise columns. It runs after the only shuffle, so a large column such as a Merkle tree
    is neither shuffled nor recomputed for the neighbour.
    """
    assignment_col = unique_column_name(docs, "seat")
    assigned = docs.filter(column(doc_id).isNotNull()).withColumn(
        assignment_col, explode(expr(_assign_blocks(docs, doc_id)))
    )
    block_col, is_replica_col = (
        unique_column_name(assigned, name) for name in ("block", "is_guest")
    )
    assigned = assigned.withColumns(
        {
            block_col: col(assignment_col).block,
            is_replica_col: col(assignment_col).is_guest,
        }
    ).drop(assignment_col)
    window = Window.partitionBy(block_col).orderBy(
        is_replica_col, column(doc_id).desc()
    )
    lead_cols = {f"next_{name}": lead(column(name)).over(window) for name in columns}
    return (
        derive(assigned.repartition(block_col))
        .withColumns(lead_cols)
        .filter(~col(is_replica_col))
        .drop(block_col, is_replica_col)
    )


def _assign_blocks(docs: DataFrame, doc_id: str) -> str:
    """Build SQL for a row's block assignments. Blocks are id ranges, split at hash-sampled pivots.

    A pivot is the highest id of its block. It is also replicated (``is_guest``) to the end of the next higher
    block, and the overall highest id is replicated to the lowest block.
    """
    n_pivots = _BLOCKS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ids = docs.select(column(doc_id).alias("id")).dropna()
    pivot_ids = (
        ids.orderBy(xxhash64("id")).limit(n_pivots).union(ids.agg(F.max("id"))).dropna()
    )
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    pivots = sorted({~row.id for row in pivot_ids.collect()}) or [0]
    sort_key = f"~{identifier(doc_id)}"
    return let(
        pivots=constant(pivots, "array<bigint>"),
        own=f"{count_up_to('pivots', sort_key)} - 1",
        result=f"""slice(
            array(named_struct('block', own, 'is_guest', false),
                  named_struct('block', pmod(own - 1, size(pivots)), 'is_guest', true)),
            1, if(get(pivots, own) = {sort_key}, 2, 1))""",
    )
