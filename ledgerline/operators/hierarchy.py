"""Following pointer chains (parent accounts, product successors) to their end.

Pointer jumping: every pending node replaces its pointer by its target's pointer and adds
the target's distance, so chains of length d are resolved in about log2(d) rounds of one
equi-join each, all distributed. A round that resolves nothing proves the remaining
pending nodes sit on or lead into a cycle. Lineage is cut after every round with
``DataFrame.checkpoint`` in the session's shared checkpoint folder (``cut_lineage``), so
a lost executor recomputes at most one round. The driver only sees one count per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

RESOLVED, PENDING, DEAD = "R", "P", "D"


def resolve_chains(nodes: DataFrame, node_cols: list[str], next_cols: list[str], terminal: Column) -> DataFrame:
    """End of each node's chain.

    ``nodes`` has one row per node (``node_cols``); ``next_cols`` name the node it points
    to. A ``terminal`` node ends its own chain with distance 0. A non-terminal node whose
    pointer is null or names no node is dead, and so is every node whose chain reaches a
    dead node or a cycle. Returns ``node_cols`` plus ``end_<c>`` for each node column and
    ``steps`` (both null for dead chains).
    """
    ends = [f"_end_{c}" for c in node_cols]
    known = nodes.select(*[F.col(c).alias(f"_k_{c}") for c in node_cols]).withColumn("_exists", F.lit(True))
    x = nodes.select(*node_cols, *[F.col(n).alias(f"_nx_{i}") for i, n in enumerate(next_cols)],
                     terminal.alias("_terminal"))
    x = x.join(known, [F.col(f"_nx_{i}") == F.col(f"_k_{c}") for i, c in enumerate(node_cols)], "left")
    state = x.select(
        *node_cols,
        *[F.when(F.col("_terminal"), F.col(c)).otherwise(F.col(f"_nx_{i}")).alias(e)
          for i, (c, e) in enumerate(zip(node_cols, ends))],
        F.when(F.col("_terminal"), F.lit(0)).otherwise(F.lit(1)).alias("_dist"),
        F.when(F.col("_terminal"), F.lit(RESOLVED))
         .when(F.col("_exists").isNull(), F.lit(DEAD)).otherwise(F.lit(PENDING)).alias("_status"),
    )
    state = cut_lineage(state)

    pending = state.filter(F.col("_status") == PENDING).count()
    # Each round doubles the reach; what is still pending once it spans all nodes is a cycle.
    rounds, max_rounds = 0, state.count().bit_length() + 1
    while pending and rounds < max_rounds:
        rounds += 1
        target = state.select(*[F.col(c).alias(f"_t_{c}") for c in node_cols],
                              *[F.col(e).alias(f"_t{e}") for e in ends],
                              F.col("_dist").alias("_t_dist"), F.col("_status").alias("_t_status"))
        move = F.col("_status") == PENDING
        j = state.join(target, [move & (F.col(e) == F.col(f"_t_{c}")) for c, e in zip(node_cols, ends)], "left")
        state = j.select(
            *node_cols,
            *[F.when(move & (F.col("_t_status") != DEAD), F.col(f"_t{e}")).otherwise(F.col(e)).alias(e) for e in ends],
            F.when(move, F.col("_dist") + F.col("_t_dist")).otherwise(F.col("_dist")).alias("_dist"),
            F.when(move, F.col("_t_status")).otherwise(F.col("_status")).alias("_status"),
        )
        previous, state = state, cut_lineage(state)
        previous.unpersist()
        still = state.filter(F.col("_status") == PENDING).count()
        if still == pending:
            break
        pending = still

    done = F.col("_status") == RESOLVED
    return state.select(*node_cols, *[F.when(done, F.col(e)).alias(f"end_{c}") for c, e in zip(node_cols, ends)],
                        F.when(done, F.col("_dist")).cast("int").alias("steps"))
