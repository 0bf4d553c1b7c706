"""Traverse linked lists of any length by pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.operators.joins import skew_aware_join
from venuelake.sources.workspace import materialize_with_count


def add_chain_depth(
    nodes: DataFrame, chain_col: str, node_col: str, next_col: str, start: int
) -> DataFrame:
    """Add ``step``, the number of hops from the chain's ``start`` node to each node, or null if it is unreachable.

    Nodes must be unique within a chain. ``next_col`` may be null, reference a missing node or form a cycle. Each
    iteration doubles the distance covered, so a million-node chain takes twenty and no single task traverses it.
    """
    state = nodes.withColumns(
        {
            "step": F.when(F.col(node_col) == start, 0).cast("bigint"),
            "_jump": F.col(next_col),
        }
    )
    jump_length = 1
    while True:
        is_frontier = (F.col("step") == jump_length - 1) & F.col(next_col).isNotNull()
        state, n_unfinished = materialize_with_count(state, is_frontier)
        if not n_unfinished:
            return state.drop("_jump")
        reached = state.filter(F.col("step").isNotNull() & F.col("_jump").isNotNull())
        jump_targets = reached.groupBy(chain_col, F.col("_jump").alias(node_col)).agg(
            F.min("step").alias("_from")
        )
        next_jumps = state.select(chain_col, node_col, "_jump").toDF(
            chain_col, "_jump", "_onward"
        )
        state = skew_aware_join(
            skew_aware_join(state, jump_targets, [chain_col, node_col], "left"),
            next_jumps,
            [chain_col, "_jump"],
            "left",
        )
        step = F.coalesce("step", F.col("_from") + jump_length)
        state = state.withColumns({"step": step, "_jump": F.col("_onward")}).drop(
            "_from", "_onward"
        )
        jump_length *= 2
