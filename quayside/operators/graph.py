"""Walking parent links (amendment chains, manager trees) without a recursive query.

:func:`hierarchy_levels` uses pointer jumping: every unresolved row keeps a pointer to an
ancestor and the distance to it, and each round replaces the pointer by the pointer's own
pointer.  A chain of depth D resolves in about log2(D) rounds of one join each, instead of D
rounds of a level-by-level walk, and no round sends a whole chain to one task.  Rows whose
chain ends at a missing parent (orphans) or loops (cycles) never reach a root and are left
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_dir


def hierarchy_levels(df: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """``(id, parent, level)`` for rows reachable from a root (null parent, level 1)."""
    checkpoint_dir(df.sparkSession)
    nodes = df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    # state: ptr = an ancestor (null once resolved), dist = edges from id to ptr, level once known
    state = nodes.select(
        "id",
        "parent",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.lit(1)).alias("level"),
    ).checkpoint(eager=True)
    left = None
    for _ in range(max_rounds):
        pending = state.where(F.col("level").isNull())
        target = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("level").alias("t_level"),
        )
        stepped = pending.join(target, pending["ptr"] == target["t_id"], "left").select(
            "id",
            "parent",
            F.when(F.col("t_level").isNotNull(), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("t_level").isNotNull(), F.col("t_level") + F.col("dist")).alias("level"),
            F.col("t_id").isNull().alias("dead"),
        )
        # rows pointing at a missing id can never resolve: drop them from the frontier
        stepped = stepped.where(~F.col("dead")).drop("dead")
        resolved = state.where(F.col("level").isNotNull())
        before = resolved.count() if left is None else done
        state = resolved.unionByName(stepped).checkpoint(eager=True)
        done, left = state.agg(F.count("level"), F.count_if(F.col("level").isNull())).first()
        if left == 0 or done == before:
            break
    return state.where(F.col("level").isNotNull()).select(
        F.col("id").alias(id_col), F.col("parent").alias(parent_col), F.col("level").cast("int").alias("level")
    )
