"""Exchange rate tables derived from the daily and monthly-average feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.rates import DAILY, attach_usd_rate, current_rates, rate_validity
from ledgerline.session import scratch_path
from ledgerline.sources.stored import read_partitioned, replace_partitions, stored, update_rows
from ledgerline.sources.tables import Tables


def exchange_rate_validity(spark: SparkSession, root: str) -> DataFrame:
    """One written rate table with inclusive validity dates per (pair, type, rate_date)."""
    return stored(rate_validity(Tables(spark, root).exchange_rates), "exchange-rates")


def with_spot_rates(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """``invoices`` with missing spot rates taken from the rate valid on the invoice date; ``_changed`` marks those found."""
    found = F.col("exchange_spot_rate").isNull() & F.col("_usd_rate").isNotNull()
    return (attach_usd_rate(invoices, rates, name="_usd_rate").withColumn("_changed", found)
            .withColumn("restated", F.col("restated") | found)
            .withColumn("exchange_spot_rate", F.coalesce("exchange_spot_rate", "_usd_rate")).drop("_usd_rate"))


def restate_spot_rates(spark: SparkSession, root: str) -> DataFrame:
    """The stored invoice header table after its missing spot rates were filled in place; ``restated`` marks them.

    The table has a partition for each month, and only months with a rate to fill are rewritten, so a second run changes nothing.
    """
    t, path = Tables(spark, root), scratch_path(spark, "invoice-headers")
    invoices = t.invoice_headers.withColumn("restated", F.lit(False)).withColumn("month", F.trunc("date_invoiced", "month"))
    replace_partitions(invoices, path, "month")
    update_rows(invoices, path, "month", lambda rows: with_spot_rates(rows, t.exchange_rates))
    return read_partitioned(spark, path, invoices).select("invoice_id", "exchange_spot_rate", "restated")


def fill_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate for every weekday between a pair's first and last daily rate.

    A missing day takes the nearest later rate, else the nearest earlier one. The
    calendar is generated per pair with ``sequence`` (pairs x days, a catalogue-sized
    table), and the fill is two ordered windows with ``ignorenulls``.
    """
    pair = ["from_currency", "to_currency"]
    daily = current_rates(Tables(spark, root).exchange_rates).filter(F.col("rate_type") == DAILY) \
        .select(*pair, "rate_date", "rate")
    span = daily.groupBy(*pair).agg(F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last"))
    days = span.select(*pair, F.explode(F.sequence("_first", "_last")).alias("rate_date")) \
        .filter(F.weekday("rate_date") < 5)
    x = days.join(daily, pair + ["rate_date"], "left")
    w_next = Window.partitionBy(*pair).orderBy("rate_date").rowsBetween(0, Window.unboundedFollowing)
    w_prev = Window.partitionBy(*pair).orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.coalesce(F.col("rate"), F.first("rate", ignorenulls=True).over(w_next),
                        F.last("rate", ignorenulls=True).over(w_prev))
    return x.select(*pair, "rate_date", filled.alias("rate"), F.col("rate").isNull().alias("filled"))


def dq_daily_rate_once(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays on which a currency doesn't have exactly one daily rate to USD, with the live invoices of that day."""
    t = Tables(spark, root)
    daily = t.exchange_rates.filter("rate_type = 'DAILY' and to_currency = 'USD'")
    days = daily.agg(F.min("rate_date").alias("a"), F.max("rate_date").alias("b")).filter("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("rate_date")).filter(F.weekday("rate_date") < 5)
    due = days.withColumn("from_currency", F.explode(F.lit([r[0] for r in daily.select("from_currency").distinct().collect()])))
    found = daily.groupBy("from_currency", "rate_date").agg(F.count("*").alias("rate_count"))
    odd = due.join(found, ["from_currency", "rate_date"], "left").fillna(0, ["rate_count"]).filter("rate_count <> 1")
    invoices = t.invoice_headers.filter("not _deleted").groupBy(
        F.col("currency").alias("from_currency"), F.col("date_invoiced").alias("rate_date")).agg(F.count("*").alias("invoices"))
    return odd.join(invoices, ["from_currency", "rate_date"], "left").fillna(0, ["invoices"]) \
        .select("from_currency", "rate_date", "rate_count", "invoices")
