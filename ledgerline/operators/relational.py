"""Relational operators that need more than one built-in call.

Joins here keep an equality key wherever the semantics allow one, so Spark can hash- or
sort-merge-join instead of comparing all pairs; range conditions ride on top of it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def spread(df: DataFrame, keys: list[str], rows: int = 500_000) -> DataFrame:
    """``df`` partitioned by ``keys``, with as many partitions as keep each at about ``rows`` rows.

    What a task sorts then takes the same memory however large the table is. Counts ``df`` first, which for a stored
    table reads only file footers.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-df.count() // rows)), *keys)


def join_validity_interval(facts: DataFrame, dim: DataFrame, keys: list[str], date_col: str,
                           from_col: str = "valid_from", to_col: str = "valid_to", how: str = "left") -> DataFrame:
    """Point-in-time lookup: equi-join on ``keys`` plus an inclusive date range.

    Intervals of one key must be disjoint so each fact meets at most one row.
    """
    d = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys], *[c for c in dim.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_d_{k}") for k in keys]) & \
        F.col(date_col).between(F.col(from_col), F.col(to_col))
    return facts.join(d, cond, how).drop(*[f"_d_{k}" for k in keys])


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Newest values per key (``max_by``), e.g. the latest rate of each currency pair."""
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in value_cols],
                                 F.max(order_col).alias(order_col))


def join_latest(facts: DataFrame, ref: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Attach the newest reference values per key: aggregate first, then an equi-join."""
    return facts.join(latest_per_key(ref, keys, order_col, value_cols), keys, "left")


def join_contains(left: DataFrame, right: DataFrame, left_col: str, right_col: str, min_len: int = 1) -> DataFrame:
    """Pairs where one text contains the other, as equi-joins on substrings.

    Every substring (of length at least ``min_len``) of each side is exploded and joined
    to the other side's whole value, both ways. The pair count is what the result holds;
    no cross product is formed. Suited to short keys such as phone numbers.
    """
    def substrings(df: DataFrame, col: str, name: str) -> DataFrame:
        n = F.length(F.col(col))
        starts = F.sequence(F.lit(1), F.greatest(n - min_len + 1, F.lit(1)))
        x = df.withColumn("_s", F.explode(starts))
        x = x.withColumn("_l", F.explode(F.sequence(F.lit(min_len), n - F.col("_s") + 1)))
        return x.withColumn(name, F.substring(F.col(col), F.col("_s"), F.col("_l"))).drop("_s", "_l")

    a = substrings(left, left_col, "_sub").join(right, F.col("_sub") == F.col(right_col)).drop("_sub")
    b = substrings(right, right_col, "_sub").join(left, F.col("_sub") == F.col(left_col)).drop("_sub")
    return a.unionByName(b).distinct()


def not_in(df: DataFrame, other: DataFrame, col: str, other_col: str | None = None) -> DataFrame:
    """SQL ``NOT IN`` semantics: one null on the other side removes every row.

    An anti join, which shuffles a large other side instead of broadcasting it, and a look for nulls.
    """
    keys = other.select(F.col(other_col or col).alias(col))
    if not keys.filter(F.col(col).isNull()).isEmpty():
        return df.limit(0)
    kept = df.join(keys.distinct(), col, "left_anti").select(*df.columns)
    return kept if keys.isEmpty() else kept.filter(F.col(col).isNotNull())


def neighbour_fill(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Fill a gap from the next row, else the previous one (single neighbours)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select(*[F.coalesce(F.col(c), F.lead(c).over(w), F.lag(c).over(w)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def dense_rank_slots(df: DataFrame, keys: list[str], order_col: str, value_col: str, n: int) -> DataFrame:
    """First ``n`` distinct values of ``value_col`` (by ``order_col``) spread into columns."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    r = df.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    return r.groupBy(*keys).agg(*[F.max(F.when(F.col("_r") == i, F.col(value_col))).alias(f"{value_col}_{i}")
                                  for i in range(1, n + 1)])


def _in_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with the range (_pid) and place in it (_local) of each row.

    The ranges are stored once: evaluated anew, they could be cut elsewhere.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))


def row_sequence(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """Number all rows 1..n in a total order without a single-partition window.

    Rows are range-partitioned on the order, numbered within each partition, and shifted
    by the row counts of earlier partitions (a small per-partition count table).
    """
    ordered = _in_ranges(df, order)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_local") + 1) \
        .drop("_pid", "_off", "_local")


def running_total(df: DataFrame, order: list[Column | str], by: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the rows with the same ``by`` up to and including each row, in a total order.

    Each range sums its own rows and adds the sums of earlier ranges, so a frequent ``by`` is
    spread over all tasks. ``by`` must not be null.
    """
    ordered = _in_ranges(df, order)
    sums = ordered.groupBy("_pid", by).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", by, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    own = F.sum(value).over(Window.partitionBy("_pid", by).orderBy("_local")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ordered.withColumn("_own", own).join(offsets, ["_pid", by]) \
        .withColumn(name, F.coalesce("_own", F.lit(0)) + F.col("_off")).drop("_pid", "_local", "_own", "_off")


def sort_priority(df: DataFrame, col: str, priority: list[str], then: list[str] | None = None) -> DataFrame:
    """Custom category order (listed values first, in list order), then other columns."""
    pos = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col(col))
    rank = F.when(F.coalesce(pos, F.lit(0)) == 0, F.lit(len(priority) + 1)).otherwise(pos)
    return df.orderBy(rank, *(then or []))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Calendar attributes of the days from ``start`` to ``end``."""
    return calendar_attributes(spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")), as_of)


def calendar_attributes(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Column ``date`` with July-to-June fiscal attributes and Previous/Current/Next flags."""
    fy = F.year(F.add_months("date", 6))
    cur_fy = as_of.year + (1 if as_of.month >= 7 else 0)

    def flag(value: Column, current: int) -> Column:
        return F.when(value == current - 1, "Previous").when(value == current, "Current") \
            .when(value == current + 1, "Next")

    month_index = F.year("date") * 12 + F.month("date")
    return days.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("weekday"), F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") < 5).alias("is_weekday"), F.trunc("date", "month").alias("month_start"),
        F.last_day("date").alias("month_end"), fy.alias("fiscal_year"),
        (((F.month("date") + 5) % 12) + 1).alias("fiscal_month"),
        flag(fy, cur_fy).alias("fiscal_year_flag"),
        flag(month_index, as_of.year * 12 + as_of.month).alias("month_flag"))


def table_diff(a: DataFrame, b: DataFrame) -> dict[str, DataFrame | list]:
    """Compare two tables: columns only in one side, type differences, and the row
    multisets both ways (``exceptAll``)."""
    ta, tb = dict(a.dtypes), dict(b.dtypes)
    common = [c for c in a.columns if c in tb]
    return {
        "only_in_a": [c for c in a.columns if c not in tb],
        "only_in_b": [c for c in b.columns if c not in ta],
        "type_changes": [(c, ta[c], tb[c]) for c in common if ta[c] != tb[c]],
        "rows_only_in_a": a.select(*common).exceptAll(b.select(*common)),
        "rows_only_in_b": b.select(*common).exceptAll(a.select(*common)),
    }


def exactly_one(items: DataFrame, records: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Items that do not have exactly one flagged record (none, or several)."""
    counts = records.groupBy(key).agg(F.count_if(F.col(flag_col)).alias("flagged"))
    return items.join(counts, key, "left").withColumn("flagged", F.coalesce("flagged", F.lit(0))) \
        .filter(F.col("flagged") != 1)


def metric_bounds(df: DataFrame, keys: list[str], numerator: str, denominator: str,
                  low: float, high: float) -> DataFrame:
    """Groups whose ratio of sums falls outside [low, high] (or is undefined)."""
    g = df.groupBy(*keys).agg(F.sum(numerator).alias("num"), F.sum(denominator).alias("den"))
    g = g.withColumn("ratio", F.try_divide(F.col("num").cast("double"), F.col("den").cast("double")))
    return g.filter(F.col("ratio").isNull() | (F.col("ratio") < low) | (F.col("ratio") > high))


def transform_chain(df: DataFrame, steps: list) -> DataFrame:
    """Apply DataFrame -> DataFrame steps in order; a step may be ``(condition, fn)``."""
    for step in steps:
        if isinstance(step, tuple):
            cond, fn = step
            if cond:
                df = df.transform(fn)
        else:
            df = df.transform(step)
    return df
