"""Stock by lot: value, usable stock as the start of a plan, and lots about to expire; and how well plants produce it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_ws
from ledgerline.operators.versions import newest_per_key
from ledgerline.plans.products import AS_OF, substitute_products
from ledgerline.sources.tables import Tables

QUANTITY = "decimal(38,7)"


def _newest_snapshot(lots: DataFrame) -> DataFrame:
    return lots.filter(F.col("snapshot_date") == lots.select(F.max("snapshot_date")).scalar())


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and value at standard cost of every item in every warehouse at each month end, held and expired lots included."""
    t = Tables(spark, root)
    stock = (t.inventory_lots.groupBy("snapshot_date", "warehouse", "item_id")
             .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast(QUANTITY).alias("quantity")))
    cost = t.products.select(F.col("product_id").alias("item_id"), "standard_cost")
    return stock.join(cost, "item_id", "left").select(
        "snapshot_date", "warehouse", "item_id", "quantity", (F.col("quantity").cast("double") * F.col("standard_cost").cast("double")).alias("value_usd"))


def opening_inventory(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Usable stock per current product, warehouse and last usable day, from the newest snapshot.

    Discontinued products count as their successor; stock without a current product is left out. Stock without an
    expiry date can be used for 18 months, the planning horizon; what expires later is dated past the horizon.
    """
    t, horizon = Tables(spark, root), F.add_months(F.lit(as_of), 18)
    expiry = F.col("expiry_date")
    usable = _newest_snapshot(t.inventory_lots).filter(F.col("quantity") > 0).filter(~F.coalesce("on_hold", F.lit(False))) \
        .filter(expiry.isNull() | (expiry >= F.lit(as_of)))
    until = F.when(expiry > horizon, F.date_add(horizon, 186)).otherwise(F.coalesce(expiry, horizon))
    current = substitute_products(spark, root, as_of).select(F.col("product_id").alias("item_id"), F.col("current_product_id").alias("product_id"))
    return (usable.join(current, "item_id").groupBy("product_id", "warehouse", until.alias("usable_until"))
            .agg(F.sum("quantity").cast(QUANTITY).alias("quantity")))


def inventory_expiry(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Lots in stock that expire within ``months`` or have expired, to be put on hold, with the day they were made.

    That day is the expiry date minus the product's shelf life, null if it has none.
    """
    t = Tables(spark, root)
    lots = _newest_snapshot(t.inventory_lots).filter(F.col("expiry_date") <= F.add_months(F.lit(as_of), months)).filter(F.col("quantity") > 0)
    life = t.products.select(F.col("product_id").alias("item_id"), "shelf_life_days")
    return lots.join(life, "item_id", "left").select(
        "stock_id", "item_id", "warehouse", "lot_number", "expiry_date", F.date_sub("expiry_date", F.col("shelf_life_days")).alias("made_on"),
        "quantity", F.coalesce("on_hold", F.lit(False)).alias("on_hold"), (F.col("expiry_date") < F.lit(as_of)).alias("expired"))


def _ratio(part: str, whole: str) -> Column:
    """Ratio of sums over the runs that report both and were planned."""
    counted = F.col(part).isNotNull() & (F.col(whole) > 0)
    return F.try_divide(F.sum(F.when(counted, F.col(part))).cast("double"), F.sum(F.when(counted, F.col(whole))).cast("double"))


def production_kpis(spark: SparkSession, root: str) -> DataFrame:
    """First-pass yield, availability, attainment and overall equipment effectiveness per plant and month.

    Recounts replace earlier figures of a run. Unplanned runs count for the yield only.
    """
    runs = newest_per_key(Tables(spark, root).production_runs, ["run_id"]).filter("not _deleted")
    return (runs.groupBy(F.upper(trim_ws("plant")).alias("plant"), F.trunc("run_date", "month").alias("month"))
            .agg(F.count("*").alias("runs"), _ratio("good_units", "total_units").alias("first_pass_yield"),
                 _ratio("run_minutes", "planned_minutes").alias("availability"), _ratio("total_units", "target_units").alias("attainment"))
            .withColumn("effectiveness", F.col("first_pass_yield") * F.col("availability") * F.col("attainment")))
