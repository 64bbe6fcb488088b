"""Choosing one version per key.

``newest_per_key`` is an aggregation, not a ``row_number`` window: Spark aggregates
each partition before the shuffle (partial aggregation), so a key that holds a third of
all rows costs one partial row per input partition instead of one huge sort in one task.
The maximum of a struct that starts with the ordering column is a total order, so the
choice among ties is deterministic too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def newest_per_key(df: DataFrame, keys: list[str], order_col: str = "_modified",
                   smallest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col`` (ties broken by the
    remaining columns, so the result never depends on row order).

    With ``smallest=True`` the row with the smallest value is kept instead.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    if any(isinstance(df.schema[c].dataType, MapType) for c in others):
        agg = F.min_by if smallest else F.max_by
        picked = df.groupBy(*keys).agg(agg(F.struct(order_col, *others), F.col(order_col)).alias("_v"))
    else:
        agg = F.min if smallest else F.max
        picked = df.groupBy(*keys).agg(agg(F.struct(order_col, *others)).alias("_v"))
    fields = others if order_col in keys else [order_col] + others
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in fields]).select(*df.columns)


def with_key_count(df: DataFrame, keys: list[str], name: str = "dup_count") -> DataFrame:
    """Add the number of rows sharing each key (nulls are ordinary key values).

    Counting is an aggregation with map-side combine; the counts are joined back on the
    key, where AQE splits a hot key's partition on the (larger) row side.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], name)
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    return df.join(counts, cond, "inner").select(*df.columns, name)
