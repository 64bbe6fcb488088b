"""Clickstream streams: windows, watermarks, running counts, enrichment and a medallion.

Every function takes a streaming DataFrame of tracking events (or a folder) and returns
a streaming DataFrame or started queries; the same transformations run unchanged on a
static DataFrame, which is how the batch equivalents are checked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date_of_micros
from ledgerline.plans.clickstream import clean_email
from ledgerline.streaming.runner import file_stream, run_until_done, state_partitions, to_parquet

EVENT_SCHEMA = (
    "device string, ecommerce struct<purchase_revenue_in_usd double, total_item_quantity bigint, unique_items bigint>, "
    "event_name string, event_previous_timestamp bigint, event_timestamp bigint, geo struct<city string, state string>, "
    "items array<struct<coupon string, item_id string, item_name string, item_revenue_in_usd double, "
    "price_in_usd double, quantity bigint>>, traffic_source string, user_first_touch_timestamp bigint, "
    "user_id string, received_at timestamp")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp of the epoch-microsecond event time."""
    return events.withColumn("event_time", F.timestamp_micros("event_timestamp"))


def active_users_by_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per traffic source and one-hour event-time window.

    No watermark: no row is dropped, and state keeps one sketch per window and source.
    """
    e = with_event_time(events)
    g = e.groupBy(F.window("event_time", "1 hour").alias("w"), "traffic_source") \
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "traffic_source",
                    F.col("active_users").cast("bigint").alias("active_users"))


def late_event_windows(events: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly event counts per source; rows later than ``delay`` behind the greatest event
    time seen are dropped, and window state is released once the watermark passes."""
    e = with_event_time(events).withWatermark("event_time", delay)
    g = e.groupBy(F.window("event_time", "1 hour").alias("w"), "traffic_source").agg(F.count(F.lit(1)).alias("events"))
    return g.select(F.col("w.start").alias("window_start"), "traffic_source", "events")


def running_users_by_source(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Running estimated distinct users and exact event count per traffic source."""
    return events.groupBy("traffic_source").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"),
        F.count(F.lit(1)).alias("total_events"))


def coupon_items(events: DataFrame) -> DataFrame:
    """One row per (event, item) where the item carries a coupon."""
    x = with_event_time(events).select("user_id", "event_name", "event_time", F.explode("items").alias("i"))
    return x.filter(F.col("i.coupon").isNotNull()).select(
        "user_id", "event_name", "event_time", F.col("i.coupon").alias("coupon"), F.col("i.item_id").alias("item_id"),
        F.col("i.price_in_usd").alias("price_in_usd"), F.col("i.quantity").alias("quantity"))


def events_with_user(events: DataFrame, users: DataFrame) -> DataFrame:
    """Stream-static inner join to the user table; e-mail normalized."""
    u = users.select("user_id", clean_email("email").alias("email"))
    e = with_event_time(events).select("user_id", "event_name", "event_time")
    return e.join(u, "user_id").select("user_id", "event_name", "event_time", "email")


def purchases(events: DataFrame) -> DataFrame:
    """Purchase events (with revenue) projected for the purchase files."""
    e = with_event_time(events).filter(F.col("ecommerce.purchase_revenue_in_usd").isNotNull())
    return e.select("user_id", "device", "traffic_source", "event_time",
                    F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"))


# ---------------------------------------------------------------- medallion

def bronze(events: DataFrame) -> DataFrame:
    """Raw events with their UTC event date; rows without an event time are dropped."""
    return events.filter(F.col("event_timestamp").isNotNull()) \
        .withColumn("event_date", utc_date_of_micros("event_timestamp"))


SILVER_COLUMNS = ["event_date", "received_at", "user_id", "event_name", "traffic_source", "revenue"]


def flatten(bronze_events: DataFrame) -> DataFrame:
    """Silver columns of bronze rows, plus a digest of the whole raw row that identifies
    exact repeats (two rows are repeats exactly when every raw column is equal)."""
    raw_cols = [c for c in bronze_events.columns if c != "event_date"]
    digest = F.sha2(F.to_json(F.struct(*raw_cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    return bronze_events.select(
        "event_date", "received_at", "user_id", "event_name", "traffic_source",
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"), digest.alias("row_digest"))


def append_new_rows(batch: DataFrame, silver_path: str) -> None:
    """Append a micro-batch to silver, keeping one copy of each raw row.

    Repeats inside the batch are dropped by ``dropDuplicates`` on the digest; repeats of
    rows already in silver by an anti join against only the silver partitions of the
    batch's event dates (a bounded, day-sized list). Replaying a batch after a failure
    therefore appends nothing twice.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["event_date", "row_digest"])
    days = [r[0] for r in rows.select("event_date").distinct().collect()]
    try:
        existing = spark.read.parquet(silver_path).filter(F.col("event_date").isin(days)) \
            .select("event_date", "row_digest")
        rows = rows.join(existing, ["event_date", "row_digest"], "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    rows.write.mode("append").partitionBy("event_date").parquet(silver_path)


def gold(silver_rows: DataFrame) -> DataFrame:
    """Daily summary per traffic source (batch over the silver table)."""
    return silver_rows.groupBy("event_date", "traffic_source").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count("revenue").alias("purchases"), F.round(F.sum("revenue"), 2).alias("revenue"))


def run_medallion(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_trigger: int = 1, bronze_files_per_trigger: int = 10_000,
                  partitions: int | None = None) -> dict[str, str]:
    """Files to bronze (partitioned by event date), bronze streamed to silver (exact
    de-duplication, see ``append_new_rows``), then the
    gold table written from silver. Each streaming stage keeps its own checkpoint, so a
    rerun picks up only new files and adds no duplicates. Bronze is partitioned by event
    date, so one source file becomes many bronze files; the silver stage therefore takes
    many more files per trigger than the raw stage."""
    paths = {k: os.path.join(out_dir, k) for k in ("bronze", "silver", "gold")}
    raw = file_stream(spark, source_dir, EVENT_SCHEMA, files_per_trigger=files_per_trigger)
    run_until_done(to_parquet(bronze(raw), paths["bronze"], os.path.join(checkpoint_dir, "bronze"),
                              partition_by=["event_date"], partitions=partitions))
    bronze_schema = spark.read.parquet(paths["bronze"]).schema
    b = file_stream(spark, paths["bronze"], bronze_schema, files_per_trigger=bronze_files_per_trigger)
    with state_partitions(spark, partitions):
        q = (flatten(b).writeStream.option("checkpointLocation", os.path.join(checkpoint_dir, "silver"))
             .foreachBatch(lambda df, _id: append_new_rows(df, paths["silver"])).trigger(availableNow=True).start())
    run_until_done(q)
    gold(spark.read.parquet(paths["silver"])).write.mode("overwrite").parquet(paths["gold"])
    return paths
