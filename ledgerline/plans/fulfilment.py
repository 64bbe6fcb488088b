"""Open sales order lines: what planning has to be told, and what is late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_instant
from ledgerline.operators.outbox import send_changes
from ledgerline.operators.rates import attach_usd_rate
from ledgerline.operators.versions import newest_per_key
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables

RUNS = tuple(dt.date(2025, month, 1) for month in (5, 6, 7, 8))
CLOSED = ("CLOSED", "CANCELLED")
QUANTITY = "decimal(38,7)"


def open_lines(deliveries: DataFrame, before: dt.date, columns: list[str]) -> DataFrame:
    """Order lines as known at the start of a day, without deleted, closed and cancelled ones."""
    known = deliveries.filter(F.col("_modified") < utc_instant(before))
    newest = newest_per_key(known.select("order_line_id", "line_status", "_deleted", "_modified", *columns), ["order_line_id"])
    return newest.filter(~F.col("_deleted") & ~F.coalesce(F.upper("line_status").isin(*CLOSED), F.lit(False)))


def open_quantities(deliveries: DataFrame, before: dt.date) -> DataFrame:
    """Backordered quantity per order, product and requested day, without zeros."""
    lines = open_lines(deliveries, before, ["order_number", "product_id", "request_date", "quantity_backordered"])
    return (lines.groupBy("order_number", "product_id", "request_date")
            .agg(F.sum(F.coalesce("quantity_backordered", F.lit(0))).cast(QUANTITY).alias("quantity")).filter("quantity <> 0"))


def order_group_outbox(spark: SparkSession, root: str, runs: tuple[dt.date, ...] = RUNS) -> DataFrame:
    """Open quantities sent to planning in each run: whole orders, and only those that are new or changed since they were last sent."""
    path, columns = scratch_path(spark, "order-outbox"), ["product_id", "request_date", "quantity"]
    for day in runs:
        send_changes(open_quantities(Tables(spark, root).sales_order_lines, day), "order_number", columns, path, day)
    return spark.read.schema(f"order_number string, product_id string, request_date date, quantity {QUANTITY}, run_date date").parquet(path) \
        .select("run_date", "order_number", *columns)


def backorders(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Booked lines of external customers that are still open after the requested day, with days late, USD value and holds."""
    t = Tables(spark, root)
    lines = open_lines(t.sales_order_lines, as_of, ["order_number", "source_system", "customer_id", "customer_class", "product_id", "request_date",
                                                    "currency", "unit_price", "quantity_backordered", "booked", "order_hold", "line_hold"])
    late = lines.filter("booked = 'Y' and customer_class = 'External' and quantity_backordered > 0") \
        .filter(F.col("request_date") < F.lit(as_of)).withColumn("as_of", F.lit(as_of))
    hold = F.when(F.col("order_hold").isNotNull(), "ORDER").when(F.col("line_hold").isNotNull(), "LINE").otherwise("NONE")
    return attach_usd_rate(late, t.exchange_rates, "currency", "as_of").select(
        "order_line_id", "order_number", "source_system", "customer_id", "product_id", "request_date",
        F.date_diff("as_of", "request_date").alias("days_late"), F.col("quantity_backordered").alias("quantity"),
        (F.col("quantity_backordered") * F.col("unit_price") * F.col("rate")).cast("double").alias("value_usd"),
        hold.alias("hold"), F.coalesce("order_hold", "line_hold").alias("hold_reason"))
