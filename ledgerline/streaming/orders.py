"""Order stream: quarantine invalid records, drop redeliveries, write orders and items.

Records are JSON text with arrival time. Text that isn't exactly one JSON value is sent, with its arrival time, to a
quarantine folder. Of an order's deliveries the first to arrive counts: the earliest of its micro-batch, unless an
earlier batch stored the order already.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.versions import newest_per_key
from ledgerline.sources.stored import table_exists
from ledgerline.streaming.runner import state_partitions, to_parquet

ORDER_SCHEMA = ("customerID bigint, orderId bigint, "
                "products array<struct<productId string, quantity bigint, soldPrice double>>, salesRepId string, "
                "shippingAddress struct<address string, attention string, city string, state string, zip string>, "
                "submittedAt string")
EVENT_SCHEMA = "received_at timestamp, value string"


def is_json(value: str) -> Column:
    """Whether a text is exactly one JSON value: in brackets, it must read as a list of one.

    Field types don't matter; a field of another type than declared is null in the parsed record.
    """
    items = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), "array<string>")
    return F.coalesce(F.size(items) == 1, F.lit(False))


def parse_orders(events: DataFrame) -> DataFrame:
    """Parse each record; ``_valid`` is false for text that is not valid JSON."""
    return events.select("received_at", "value", F.from_json("value", ORDER_SCHEMA).alias("o"), is_json("value").alias("_valid"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records that are not valid JSON, with their arrival time."""
    return parsed.filter(~F.col("_valid")).select("received_at", "value")


def typed_orders(parsed: DataFrame) -> DataFrame:
    """Valid records with typed header fields."""
    return parsed.filter(F.col("_valid")).select(
        F.col("o.orderId").alias("order_id"), "received_at",
        F.col("o.customerID").alias("customer_id"), F.col("o.salesRepId").alias("sales_rep_id"),
        F.col("o.shippingAddress.state").alias("shipping_state"),
        F.col("o.shippingAddress").alias("shipping_address"),
        F.try_to_timestamp(F.col("o.submittedAt")).alias("submitted_at"),
        F.col("o.products").alias("products"))


def order_rows(orders: DataFrame) -> DataFrame:
    """One row per kept order with its submission date for partitioning."""
    return orders.select("order_id", "received_at", "customer_id", "sales_rep_id", "shipping_address", "submitted_at",
                         F.to_date("submitted_at").alias("submitted_date"))


def order_items(orders: DataFrame) -> DataFrame:
    """One row per product of each kept order, with its 0-based position."""
    x = orders.select("*", F.posexplode("products").alias("product_index", "p"))
    return x.select("order_id", F.col("product_index").cast("int").alias("product_index"),
                    F.col("p.productId").alias("product_id"), F.col("p.quantity").alias("quantity"),
                    F.col("p.soldPrice").alias("sold_price"), "customer_id", "sales_rep_id", "shipping_state",
                    "submitted_at")


def append_orders(batch: DataFrame, batch_id: int, paths: dict[str, str]) -> None:
    """Add a micro-batch's new orders and their items to both tables, each order by its earliest delivery.

    Each batch has a folder of its own in both tables, so a batch repeated after a failure replaces what it wrote.
    """
    new = newest_per_key(batch, ["order_id"], "received_at", smallest=True)
    if table_exists(batch.sparkSession, paths["orders"]):
        stored = batch.sparkSession.read.schema("order_id bigint, batch bigint").parquet(paths["orders"]).filter(F.col("batch") != batch_id)
        new = new.join(stored.select(F.col("order_id").alias("_known")), F.col("order_id").eqNullSafe(F.col("_known")), "left_anti")
    order_items(new).write.mode("overwrite").parquet(os.path.join(paths["items"], f"batch={batch_id}"))
    order_rows(new).write.mode("overwrite").partitionBy("submitted_date").parquet(os.path.join(paths["orders"], f"batch={batch_id}"))


def start_order_ingest(events: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                       partitions: int | None = None) -> dict:
    """Start two queries, each with its own checkpoint: one for the quarantine, one for orders (by batch and submitted
    date) and their items. Returns the queries and the folders of the three tables."""
    parsed = parse_orders(events)
    paths = {k: os.path.join(out_dir, k) for k in ("quarantine", "orders", "items")}
    writer = typed_orders(parsed).writeStream.option("checkpointLocation", os.path.join(checkpoint_dir, "orders")) \
        .foreachBatch(lambda batch, batch_id: append_orders(batch, batch_id, paths))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_partitions(events.sparkSession, partitions):
        orders = writer.start()
    return {"queries": {"quarantine": to_parquet(quarantine(parsed), paths["quarantine"], os.path.join(checkpoint_dir, "quarantine"),
                                                 available_now=available_now), "orders": orders}, "paths": paths}


def hourly_revenue(events: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Orders and revenue (rounded to cents) per UTC hour of submission.

    Invalid records and records without a submission time are skipped before the
    redelivery de-duplication, so an order counts once in the hour it was submitted. With ``dedup_horizon`` the
    de-duplication forgets orders older than that, which is right when redeliveries never come later.
    """
    parsed = parse_orders(events)
    dated = parsed.filter(F.col("o.submittedAt").isNotNull())
    orders = typed_orders(dated)
    kept = (orders.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(["order_id"]) if dedup_horizon
            else orders.dropDuplicates(["order_id"]))
    revenue = F.aggregate("products", F.lit(0.0).cast("double"),
                          lambda acc, p: acc + F.coalesce(p["quantity"] * p["soldPrice"], F.lit(0.0)))
    x = kept.select(F.window("submitted_at", "1 hour").alias("w"), revenue.alias("rev"))
    return x.groupBy("w").agg(F.count(F.lit(1)).alias("orders"), F.round(F.sum("rev"), 2).alias("revenue")) \
        .select(F.col("w.start").alias("window_start"), "orders", "revenue")
