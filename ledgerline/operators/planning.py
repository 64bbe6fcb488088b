"""Planning reshapes: proration, month-offset horizons and lead-time lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prorate_by_output(df: DataFrame, keys: list[str], output_col: str, measures: list[str]) -> DataFrame:
    """Split each measure by the row's share of output within ``keys``; 0 when the group
    has no output. The group total is a window sum, one pass over sorted groups."""
    total = F.sum(output_col).over(Window.partitionBy(*keys))
    share = F.when(total != 0, F.col(output_col) / total).otherwise(F.lit(0))
    return df.select("*", *[(F.col(m) * share).alias(f"{m}_share") for m in measures])


def wide_to_long_months(df: DataFrame, ids: list[str], prefix: str, base_col: str,
                        direction: int = 1, name: str = "quantity") -> DataFrame:
    """Month-offset columns (``prefix1``, ``prefix2``, ...) to dated rows: offset k lands
    on ``base_col`` plus k months (``direction`` -1 counts back, for actuals)."""
    cols = sorted((c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()),
                  key=lambda c: int(c[len(prefix):]))
    long = df.unpivot([*ids, base_col], cols, "_col", name)
    offset = F.regexp_extract("_col", r"(\d+)$", 1).cast("int")
    return long.withColumn("month", F.add_months(F.trunc(base_col, "month"), offset * direction)) \
        .select(*ids, "month", name)


def pick_month_column(df: DataFrame, cols: list[str], lead_days_col: str, name: str = "at_lead_time") -> DataFrame:
    """Value of the month column at ``round(lead_days / 30)`` (1-based); 0 uses month 1,
    beyond the last column gives null."""
    idx = F.greatest(F.round(F.col(lead_days_col) / 30).cast("int"), F.lit(1))
    return df.withColumn(name, F.try_element_at(F.array(*[F.col(c) for c in cols]), idx))


def horizon_pivot(df: DataFrame, keys: list[str], month_col: str, value_col: str, start: dt.date,
                  months: int, prefix: str = "m") -> DataFrame:
    """Sum ``value_col`` per key and month for the ``months`` months from ``start``, one
    column per month offset (``m0`` .. ``m{months-1}``); the pivot values are fixed, so
    no extra pass is needed to find them."""
    offset = F.months_between(F.trunc(month_col, "month"), F.lit(start)).cast("int")
    x = df.withColumn("_off", offset).filter((F.col("_off") >= 0) & (F.col("_off") < months))
    wide = x.groupBy(*keys).pivot("_off", list(range(months))).agg(F.sum(value_col))
    return wide.select(*keys, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(months)])
