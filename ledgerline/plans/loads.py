"""Invoice loads: load state, incremental reads, bronze line loads and load checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.dates import EARLIEST, utc_date, utc_instant
from ledgerline.functions.text import trim_ws
from ledgerline.operators.versions import newest_per_key, with_key_count
from ledgerline.plans.invoices import LINE_KEY
from ledgerline.session import scratch_path
from ledgerline.sources.stored import merged_table, stored, table_exists
from ledgerline.sources.tables import Tables

MARK = dt.datetime(2025, 3, 1)
AS_OF = dt.datetime(2025, 7, 1)


def high_water_mark(df: DataFrame, group_col: str, col: str = "_modified") -> DataFrame:
    """Greatest ``col`` per group; one (null, 1900-01-01) row when ``df`` is empty.

    The fallback row is kept only when the grouped result is empty, decided inside the
    plan by an anti join against a one-row frame.
    """
    spark = df.sparkSession
    marks = df.groupBy(group_col).agg(F.max(col).alias("mark"))
    fallback = spark.range(1).select(F.lit(None).cast(df.schema[group_col].dataType).alias(group_col),
                                     utc_instant(EARLIEST).alias("mark"))
    none = fallback.join(marks.select(F.lit(1).alias("_any")).limit(1), how="left_anti")
    return marks.unionByName(none)


def high_water_mark_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Load state table: the newest invoice header load time per source system."""
    return stored(high_water_mark(Tables(spark, root).invoice_headers, "source_system"), "load-state")


def incremental_read(df: DataFrame, mark, lookback_days: int = 0, col: str = "_modified",
                     live_only: bool = True, date_col: str | None = None) -> DataFrame:
    """Rows with ``col`` at or after ``mark`` minus the lookback; optionally live rows only.

    When the table also carries a load-date partition column (``date_col``), the derived
    date predicate lets Spark prune whole partitions before reading files.
    """
    start = utc_instant(mark) - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    out = df.filter(F.col(col) >= start)
    if date_col:
        out = out.filter(F.col(date_col) >= F.to_date(start))
    return out.filter(~F.col("_deleted")) if live_only else out


def incremental_read_invoices(spark: SparkSession, root: str, mark: dt.datetime = MARK, lookback_days: int = 2) -> DataFrame:
    """Live invoice headers loaded at or after the mark minus a lookback."""
    h = Tables(spark, root).invoice_headers
    return incremental_read(h, mark, lookback_days).select("invoice_id", "source_system", "_modified", "total_amount")


# ---------------------------------------------------------------- bronze invoice lines

def clean_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines with string values trimmed and units of measure upper-cased."""
    out = lines.select(*[trim_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                         for f in lines.schema.fields])
    return out.withColumn("uom", F.upper("uom"))


def bronze_lines(lines: DataFrame) -> DataFrame:
    """Newest cleaned version of every invoice line."""
    return newest_per_key(clean_lines(lines), LINE_KEY)


def invoice_line_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Bronze invoice line table with the newest cleaned version of every line, from a first load of all deliveries."""
    return load_lines(Tables(spark, root).invoice_lines, scratch_path(spark, "invoice-lines-bronze"))


def load_lines(source: DataFrame, path: str, lookback_days: int = 2, invoices_per_part: int = 1_000_000) -> DataFrame:
    """Load what ``source`` got since the last load into the bronze line table under ``path``; returns the table.

    Rows at or after the stored mark minus the lookback are merged, newest version per line. The table is
    partitioned by ranges of invoice ids, so only ranges with delivered lines are rewritten. The new mark is
    stored last: a load that stops halfway is simply run again.
    """
    spark, marks = source.sparkSession, f"{path}/mark"
    mark = spark.read.parquet(marks).first().mark if table_exists(spark, marks) else None
    batch = bronze_lines(incremental_read(source, mark or dt.datetime(1900, 1, 10), lookback_days, live_only=False))
    ranged = batch.withColumn("id_range", F.floor(F.col("invoice_id") / invoices_per_part))
    table = merged_table(ranged, f"{path}/lines", LINE_KEY, "id_range").drop("id_range")
    table.agg(F.max("_modified").alias("mark")).write.mode("overwrite").parquet(marks)
    return table


# ---------------------------------------------------------------- checks

def dq_duplicate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line row whose (invoice_id, line_no) occurs more than once, with the count."""
    lines = Tables(spark, root).invoice_lines.select("invoice_id", "line_no", "_modified", "quantity")
    return with_key_count(lines, LINE_KEY).filter(F.col("dup_count") > 1)


def dq_freshness(df: DataFrame, group_col: str, as_of: dt.datetime, max_days: int = 7, col: str = "_modified") -> DataFrame:
    """Newest load time per group and whether it is more than ``max_days`` old at ``as_of``."""
    g = df.groupBy(group_col).agg(F.max(col).alias("newest"))
    age = F.datediff(F.lit(as_of.date()), utc_date("newest"))
    return g.select(group_col, "newest", age.cast("int").alias("age_days"), (age > max_days).alias("stale"))


def dq_freshness_invoices(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Freshness of the invoice header loads per source system."""
    return dq_freshness(Tables(spark, root).invoice_headers, "source_system", as_of)


def dq_row_count(df: DataFrame, group_col: str, tolerance: float = 0.05) -> DataFrame:
    """One-sided check: source rows above floor(live rows x (1 + tolerance)) fail."""
    g = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("source_count"),
                                  F.count_if(~F.col("_deleted")).cast("bigint").alias("live_count"))
    factor = F.lit(1 + tolerance).cast("decimal(10,4)")
    limit = F.floor(F.col("live_count").cast("decimal(20,0)") * factor).cast("bigint")
    return g.select(group_col, "source_count", "live_count", limit.alias("limit"),
                    (F.col("source_count") > limit).alias("failed"))


def dq_row_count_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Whether a source delivered more invoices than the live table holds, within five percent."""
    return dq_row_count(Tables(spark, root).invoice_headers, "source_system")
