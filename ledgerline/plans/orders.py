"""Web-shop order backups: unified batch, star schema, sales reps and order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import local_to_utc
from ledgerline.functions.text import mask
from ledgerline.sources.order_files import (ORDER_TYPES, file_stamp, type_order_lines, unify_order_batches,
                                            unify_order_lines)
from ledgerline.sources.stored import stored
from ledgerline.sources.tables import Tables
from ledgerline.streaming.orders import parse_orders

ORDER_COLUMNS = ["order_id", "submitted_at", "customer_id", "sales_rep_id", "shipping_address_attention",
                 "shipping_address_address", "shipping_address_city", "shipping_address_state", "shipping_address_zip"]
REP_COLUMNS = ["sales_rep_id", "sales_rep_ssn", "sales_rep_first_name", "sales_rep_last_name", "sales_rep_address",
               "sales_rep_city", "sales_rep_state", "sales_rep_zip"]
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"


def unified_batch(spark: SparkSession, root: str) -> DataFrame:
    """The unified, typed order backup lines of the ``order_batches`` table."""
    return unify_order_batches(Tables(spark, root).order_batches)


def order_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width, tab and comma order files as one typed order line table, written with the time of the load."""
    batch = unified_batch(spark, root)
    return stored(batch.withColumn("ingested_at", F.current_timestamp()), "order-lines").select(*batch.columns)


def line_items(batch: DataFrame) -> DataFrame:
    """Order line items: one row per data line."""
    return batch.select("order_id", "product_id", "product_quantity", "product_sold_price")


def orders_table(batch: DataFrame) -> DataFrame:
    """One row per order_id; header fields are equal on all lines of an order, so the
    greatest (struct) value is that shared value and the choice is deterministic."""
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    g = batch.groupBy("order_id").agg(F.max(F.struct(*others)).alias("_o"))
    return g.select("order_id", *[F.col(f"_o.{c}").alias(c) for c in others])


def sales_reps(batch: DataFrame) -> DataFrame:
    """One row per sales rep: digits-only identity number and a format error flag."""
    others = [c for c in REP_COLUMNS if c != "sales_rep_id"]
    g = batch.groupBy("sales_rep_id").agg(F.max(F.struct(*others)).alias("_r"))
    ssn = F.trim(F.col("_r.sales_rep_ssn"))
    return g.select(
        "sales_rep_id",
        F.regexp_replace(ssn, "[^0-9]", "").try_cast("bigint").alias("sales_rep_ssn"),
        (~F.coalesce(ssn.rlike(SSN_PATTERN), F.lit(False))).alias("ssn_format_error"),
        *[F.col(f"_r.{c}").alias(c) for c in others if c != "sales_rep_ssn"])


def order_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Line items of the unified batch, written beside the orders and sales rep tables."""
    return star_schema(unified_batch(spark, root))["line_items"]


def star_schema(batch: DataFrame) -> dict[str, DataFrame]:
    """The orders, line item and sales rep tables of ``batch``, written and read back; files are parsed once."""
    batch = stored(batch, "order-lines")
    return {name: stored(make(batch), f"order-star-{name}")
            for name, make in {"orders": orders_table, "line_items": line_items, "sales_reps": sales_reps}.items()}


def sales_rep_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per sales rep with a digits-only identity number and a format error flag."""
    return sales_reps(unified_batch(spark, root))


def mask_sales_rep_data(spark: SparkSession, root: str) -> DataFrame:
    """Unified order lines with the reps' identity number, address and zip replaced by ``***``."""
    b = unified_batch(spark, root)
    return b.select("ingest_file", "line_no", "order_id", mask("sales_rep_ssn").alias("sales_rep_ssn"),
                    mask("sales_rep_address").alias("sales_rep_address"), mask("sales_rep_zip").alias("sales_rep_zip"),
                    "sales_rep_last_name")


def orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per shipping state, largest first."""
    b = unified_batch(spark, root)
    g = b.groupBy("shipping_address_state").agg(F.count_distinct("order_id").alias("order_count"))
    return g.orderBy(F.desc("order_count"), F.asc_nulls_first("shipping_address_state"))


def top_rep_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """Rep(s) with the largest profit over list price; lines with a missing part add nothing."""
    t = Tables(spark, root)
    b = unify_order_batches(t.order_batches).join(t.products.select("product_id", "list_price"), "product_id", "left")
    profit = (F.col("product_sold_price") - F.col("list_price")) * F.col("product_quantity")
    per_rep = b.groupBy("sales_rep_id").agg(
        F.sum(profit).cast("decimal(38,7)").alias("profit"),
        F.max(F.struct("sales_rep_first_name", "sales_rep_last_name")).alias("_n"))
    best = per_rep.select(F.max("profit")).scalar()
    return per_rep.filter(F.col("profit") == best).select(
        "sales_rep_id", F.col("_n.sales_rep_first_name").alias("sales_rep_first_name"),
        F.col("_n.sales_rep_last_name").alias("sales_rep_last_name"), "profit")


def filtered_price_stats(spark: SparkSession, root: str, state: str = "NY", product_line: str = "Surgical") -> DataFrame:
    """Average, minimum and maximum sold price of one product line shipped to one state."""
    t = Tables(spark, root)
    b = unify_order_batches(t.order_batches).filter(F.col("shipping_address_state") == state)
    p = t.products.filter(F.col("product_line") == product_line).select("product_id")
    kept = b.join(p, "product_id", "left_semi")
    return kept.agg(
        F.round(F.avg("product_sold_price"), 2).cast("decimal(22,2)").alias("avg_price"),
        F.min("product_sold_price").cast("decimal(22,2)").alias("min_price"),
        F.max("product_sold_price").cast("decimal(22,2)").alias("max_price"),
        F.count(F.lit(1)).alias("line_count"))


def ingest_latest_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the file(s) whose 14-digit name stamp is the greatest; unstamped files never win."""
    b = Tables(spark, root).order_batches
    stamped = b.withColumn("_stamp", file_stamp("batch_file"))
    newest = stamped.select(F.max("_stamp")).scalar()
    return stamped.filter(F.col("_stamp") == newest).drop("_stamp")


def new_files(batches: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of files not yet recorded in ``target`` (by file name)."""
    return batches.join(target.select("batch_file").distinct(), "batch_file", "left_anti")


def append_new_files(batches: DataFrame, target_path: str) -> DataFrame:
    """Append the unseen files to the target table and return what was appended."""
    fresh = stored(new_files(batches, batches.sparkSession.read.parquet(target_path)), "order-files-new")
    fresh.write.mode("append").parquet(target_path)
    return fresh


def stream_orders_exploded(events: DataFrame) -> DataFrame:
    """Valid order stream records, one row per product (order_id, product_id, quantity)."""
    valid = parse_orders(events).filter(F.col("_valid") & F.col("o.orderId").isNotNull())
    return valid.select(F.col("o.orderId").alias("order_id"), F.explode("o.products").alias("p")).select(
        "order_id", F.col("p.productId").alias("product_id"), F.col("p.quantity").alias("quantity"))


def dq_table_diff_orders(spark: SparkSession, root: str) -> DataFrame:
    """(order, product, quantity) whose multiplicity differs between batch files and stream."""
    t = Tables(spark, root)
    a = unify_order_batches(t.order_batches).select(
        "order_id", "product_id", F.col("product_quantity").cast("bigint").alias("quantity"))
    b = stream_orders_exploded(t.order_events)
    keys = ["order_id", "product_id", "quantity"]
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_b"))
    j = ca.join(cb, [ca[k].eqNullSafe(cb[k]) for k in keys], "full")
    out = j.select(*[F.coalesce(ca[k], cb[k]).alias(k) for k in keys],
                   F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
                   F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"))
    return out.filter(F.col("count_a") != F.col("count_b"))


def drift_report(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered files by whether their values fit the declared column types.

    A value conflicts when its text is present but does not cast to the declared type.
    Returns (conformed rows of the files without conflicts, one row per rejected file
    and column with its number of conflicting values). The per-file decision is an
    aggregation, joined back to the lines as a semi/anti join on the file name.
    """
    text = unify_order_lines(batches)
    typed = type_order_lines(text)
    flags = [(F.col(f"_t_{c}").isNotNull() & F.col(c).isNull()).alias(f"_bad_{c}") for c in ORDER_TYPES]
    both = typed.join(text.select("ingest_file", "line_no", *[F.col(c).alias(f"_t_{c}") for c in ORDER_TYPES]),
                      ["ingest_file", "line_no"]).select(*typed.columns, *flags)
    per_file = both.groupBy("ingest_file").agg(*[F.count_if(f"_bad_{c}").alias(c) for c in ORDER_TYPES])
    rejects = per_file.select("ingest_file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_values")) for c in ORDER_TYPES])).alias("r")) \
        .select("ingest_file", "r.column_name", "r.bad_values").filter(F.col("bad_values") > 0)
    conformed = typed.join(rejects.select("ingest_file").distinct(), "ingest_file", "left_anti")
    return conformed, rejects


def ingest_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Conformed order lines of the files whose values fit the declared types."""
    return drift_report(Tables(spark, root).order_batches)[0]


def order_file_latency(spark: SparkSession, root: str, zone: str = "America/Chicago") -> DataFrame:
    """Per order backup file when it was written, its orders, and how long the first of them had waited.

    File names hold the local time of writing in ``zone``; orders are stamped in UTC.
    """
    lines = unify_order_lines(Tables(spark, root).order_batches)
    written = F.try_to_timestamp(F.nullif(F.regexp_extract("ingest_file", "orders-([0-9]{14})", 1), F.lit("")), F.lit("yyyyMMddHHmmss"))
    first = F.min(F.when(F.col("submitted_at").rlike("^[+-]?[0-9]+$"), F.col("submitted_at").try_cast("bigint")))
    files = lines.groupBy("ingest_file").agg(F.count_distinct("order_id").alias("orders"), first.alias("first")) \
        .withColumn("created_at", local_to_utc(written, zone))
    return files.select(F.col("ingest_file").alias("batch_file"), "created_at", "orders", F.timestamp_seconds("first").alias("first_submitted_at"),
                        (F.unix_seconds("created_at") - F.col("first")).alias("longest_wait_seconds"))
