"""Planning feeds and finance accruals built from the invoice facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import business_days, parse_date_multi, utc_date
from ledgerline.functions.keys import normalize_id
from ledgerline.functions.text import trim_ws
from ledgerline.operators.planning import horizon_pivot
from ledgerline.operators.rates import attach_usd_rate
from ledgerline.operators.relational import calendar_attributes
from ledgerline.plans.invoices import live_lines, month_of
from ledgerline.plans.sales import convert_units
from ledgerline.sources.tables import Tables

# Error codes of the planning export: no usable unit conversion, no USD rate.
NO_CONVERSION = "E01_UOM"
NO_RATE = "E02_RATE"


def demand_history(lines: DataFrame, headers: DataFrame, rates: DataFrame, conversions: DataFrame) -> DataFrame:
    """Monthly ordered quantity in eaches and USD amount per item and site.

    Sales count positive and returns negative. A line whose unit has no conversion or
    whose invoice has no USD rate stays out of that measure and tags its group with an
    error code, so the planning side sees which lookups failed. Quantities and amounts
    are exported as magnitude and sign, as the planning feed expects.
    """
    h = attach_usd_rate(headers.select("invoice_id", "date_invoiced", "currency", "_deleted"), rates)
    kept = live_lines(lines, h, ["date_invoiced", "rate"],
                      line_cols=["product_id", "line_type", "quantity", "uom", "line_amount", "warehouse"],
                      line_filter=F.col("line_type").isin("SALE", "RETURN"))
    conv = convert_units(kept, conversions)
    qty = F.col("quantity") * F.col("factor")
    usd = F.col("line_amount") * F.col("rate")
    code = F.array_compact(F.array(F.when(F.col("factor").isNull(), F.lit(NO_CONVERSION)),
                                    F.when(F.col("rate").isNull(), F.lit(NO_RATE))))
    g = conv.groupBy(month_of("date_invoiced").alias("month"), F.col("product_id").alias("item_id"),
                     trim_ws("warehouse").alias("site")).agg(
        F.sum(qty).cast("decimal(38,7)").alias("quantity"), F.sum(usd).cast("decimal(38,7)").alias("amount_usd"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(code)))).alias("_codes"),
        F.count(F.lit(1)).alias("lines"))
    return g.select("month", "item_id", "site",
                    F.abs(F.coalesce("quantity", F.lit(0))).cast("decimal(38,7)").alias("quantity_abs"),
                    F.when(F.col("quantity") < 0, "-").otherwise("+").alias("quantity_sign"),
                    F.abs(F.coalesce("amount_usd", F.lit(0))).cast("decimal(38,7)").alias("amount_abs"),
                    F.when(F.col("amount_usd") < 0, "-").otherwise("+").alias("amount_sign"),
                    F.when(F.size("_codes") > 0, F.array_join("_codes", ";")).alias("error_code"), "lines")


def demand_history_export(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ordered quantity and USD amount per item and site for the planning feed."""
    t = Tables(spark, root)
    return demand_history(t.invoice_lines, t.invoice_headers, t.exchange_rates, t.uom_conversions)


# Accrual rates per source system: (rebate, discount) as fractions of the line amount.
ACCRUAL_RATES = {"COL": (0.030, 0.010), "KGD": (0.020, 0.015), "EBS": (0.025, 0.005)}


def accrual_rate_table(spark: SparkSession, rates: dict[str, tuple[float, float]] = ACCRUAL_RATES) -> DataFrame:
    """Rebate and discount rates per source system as a small lookup table."""
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in rates.items()],
                                 "source_system string, rebate_rate double, discount_rate double") \
        .select("source_system", F.col("rebate_rate").cast("decimal(9,6)").alias("rebate_rate"),
                F.col("discount_rate").cast("decimal(9,6)").alias("discount_rate"))


def gross_to_net(lines: DataFrame, headers: DataFrame, rates: DataFrame, cutoff_day: int = 4) -> DataFrame:
    """Rebate and discount accruals on sale lines.

    An invoice dated in an earlier month than the one it was entered in, and entered
    after ``cutoff_day`` of that month, misses the closed period: its accruals are zero.
    """
    h = headers.withColumn("_entered", utc_date("_modified"))
    kept = live_lines(lines, h, ["source_system", "date_invoiced", "_entered"],
                      line_cols=["product_id", "line_type", "line_amount"], line_filter=F.col("line_type") == "SALE")
    x = kept.join(rates, "source_system", "left")
    late = (F.trunc("date_invoiced", "month") < F.trunc("_entered", "month")) & (F.dayofmonth("_entered") > cutoff_day)
    zero = F.lit(0).cast("decimal(38,7)")

    def accrual(rate):
        return F.when(late, zero).otherwise((F.col("line_amount") * F.coalesce(F.col(rate), F.lit(0))).cast("decimal(38,7)"))

    return x.select("invoice_id", "line_no", "source_system", "date_invoiced", F.col("_entered").alias("entered_on"),
                    "line_amount", "rebate_rate", "discount_rate", late.alias("late_entry"),
                    accrual("rebate_rate").alias("rebate_accrual"), accrual("discount_rate").alias("discount_accrual"))


def gross_to_net_accruals(spark: SparkSession, root: str) -> DataFrame:
    """Rebate and discount accruals on live sale lines at the default rates."""
    t = Tables(spark, root)
    return gross_to_net(t.invoice_lines, t.invoice_headers, accrual_rate_table(spark))


def monthly_actuals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly sold quantity per product (sales only, null quantity counts 0)."""
    kept = live_lines(lines, headers, ["date_invoiced"], line_cols=["product_id", "line_type", "quantity"],
                      line_filter=F.col("line_type") == "SALE")
    return kept.groupBy(month_of("date_invoiced").alias("month"), "product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("decimal(38,7)").alias("actual"))


def forecast_vs_actual(actuals: DataFrame, forecasts: DataFrame, lags: int = 3) -> DataFrame:
    """Each month's actual beside the forecasts made 1..``lags`` months earlier.

    ``forecasts`` rows are (made_month, month, product_id, forecast). The lag of a
    forecast is the whole months between when it was made and the month it is for; the
    lags become columns with a fixed pivot list, so no extra pass finds their values.
    No error metric is computed.
    """
    f = forecasts.withColumn("lag", F.months_between("month", "made_month").cast("int")) \
        .filter(F.col("lag").between(1, lags))
    wide = f.groupBy("month", "product_id").pivot("lag", list(range(1, lags + 1))).agg(F.sum("forecast"))
    out = actuals.join(wide, ["month", "product_id"], "full")
    return out.select("month", "product_id", F.coalesce("actual", F.lit(0)).cast("decimal(38,7)").alias("actual"),
                      *[F.col(str(i)).cast("decimal(38,7)").alias(f"forecast_lag{i}") for i in range(1, lags + 1)])


def workflow_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Business days an account spends in each onboarding stage, net of earlier stages.

    Stages run from the account's creation date to its first delivery to the warehouse
    (setup), and from there to its first live invoice (activation). Each stage's business
    days are its span from creation minus the days already counted in earlier stages,
    floored at 0; ``days_to_first_invoice`` is the calendar span from creation.
    """
    t = Tables(spark, root)
    acc = t.accounts_raw.select("source_system", normalize_id("customer_id").alias("customer_id"),
                                parse_date_multi("created_on").alias("created_on"), utc_date("_modified").alias("loaded"))
    a = acc.groupBy("source_system", "customer_id").agg(F.min("created_on").alias("created_on"),
                                                        F.min("loaded").alias("first_delivery"))
    inv = t.invoice_headers.filter(~F.col("_deleted")).groupBy(
        "source_system", trim_ws("customer_id").alias("customer_id")).agg(F.min("date_invoiced").alias("first_invoice"))
    x = a.join(inv, ["source_system", "customer_id"], "left").filter(F.col("created_on").isNotNull())
    setup = F.greatest(business_days("created_on", "first_delivery"), F.lit(0))
    to_invoice = business_days("created_on", "first_invoice")
    activation = F.greatest(to_invoice - setup, F.lit(0))
    return x.select("source_system", "customer_id", "created_on", "first_delivery", "first_invoice",
                    setup.cast("int").alias("setup_days"), activation.cast("int").alias("activation_days"),
                    F.datediff("first_invoice", "created_on").alias("days_to_first_invoice"))



def sales_horizon(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 7, 1), months: int = 12) -> DataFrame:
    """Sold quantity per item and site for each of the ``months`` months from ``start``,
    one column per month offset (m0 = the start month), as planning horizons are laid out."""
    t = Tables(spark, root)
    end = F.add_months(F.lit(start), months)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["date_invoiced"],
                      line_cols=["product_id", "line_type", "quantity", "warehouse"],
                      header_filter=(F.col("date_invoiced") >= F.lit(start)) & (F.col("date_invoiced") < end),
                      line_filter=F.col("line_type") == "SALE")
    kept = kept.select(F.col("product_id").alias("item_id"), trim_ws("warehouse").alias("site"), "date_invoiced",
                       F.coalesce("quantity", F.lit(0)).alias("quantity"))
    return horizon_pivot(kept, ["item_id", "site"], "date_invoiced", "quantity", start, months)


def order_intake(spark: SparkSession, root: str, from_fiscal_year: int = 2025) -> DataFrame:
    """Booked live sale lines from a fiscal year (July to June, named by its ending year)
    on, with quantity in eaches and amount in USD at the rate valid on the invoice date.

    The fiscal-year bound becomes a date filter on the headers, so it reaches the scan."""
    t = Tables(spark, root)
    first_day = dt.date(from_fiscal_year - 1, 7, 1)
    h = t.invoice_headers.filter(F.col("date_invoiced") >= F.lit(first_day))
    h = attach_usd_rate(h.select("invoice_id", "source_system", "customer_id", "date_invoiced", "currency", "_deleted"),
                        t.exchange_rates)
    kept = live_lines(t.invoice_lines, h, ["source_system", "customer_id", "date_invoiced", "currency", "rate"],
                      line_cols=["product_id", "line_type", "quantity", "uom", "line_amount"],
                      line_filter=F.col("line_type") == "SALE")
    conv = convert_units(kept, t.uom_conversions)
    return conv.select("invoice_id", "line_no", "source_system", "customer_id", "date_invoiced",
                       F.year(F.add_months("date_invoiced", 6)).alias("fiscal_year"), "product_id", "uom", "quantity",
                       (F.col("quantity") * F.col("factor")).cast("decimal(38,7)").alias("quantity_ea"),
                       "currency", "line_amount", (F.col("line_amount") * F.col("rate")).cast("double").alias("amount_usd"))


def supply_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source-to-destination lanes in use: the warehouse that shipped each live
    sale line to its ship-to state, with lines, quantity in the line units and the first and
    last invoice dates on the lane. A lane list for planning, from what actually shipped."""
    t = Tables(spark, root)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["ship_to_state", "date_invoiced"],
                      line_cols=["line_type", "quantity", "warehouse"], line_filter=F.col("line_type") == "SALE")
    lanes = kept.select(trim_ws("warehouse").alias("source_site"),
                        F.coalesce(F.upper(trim_ws("ship_to_state")), F.lit("UNKNOWN")).alias("destination_state"),
                        "quantity", "date_invoiced")
    return lanes.groupBy("source_site", "destination_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("quantity", F.lit(0))).cast("decimal(38,7)").alias("quantity"),
        F.min("date_invoiced").alias("first_shipped"), F.max("date_invoiced").alias("last_shipped"))


def date_dimension(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Calendar of all years with invoices, with July-to-June fiscal attributes and flags relative to ``as_of``."""
    span = Tables(spark, root).invoice_headers.agg(F.min("date_invoiced").alias("a"), F.max("date_invoiced").alias("b"))
    last = F.date_sub(F.trunc(F.add_months("b", 12), "year"), 1)
    days = span.filter("a is not null").select(F.explode(F.sequence(F.trunc("a", "year"), last)).alias("date"))
    return calendar_attributes(days, as_of).select(
        "date", F.date_format("date", "yyyyMMdd").cast("int").alias("day_id"), "month_end",
        (F.col("weekday") + 1).alias("weekday"), "fiscal_year",
        F.ceil(F.col("fiscal_month") / 3).cast("int").alias("fiscal_quarter"), "fiscal_month",
        F.col("month_flag").alias("period_flag"), "fiscal_year_flag")


def customer_allocation(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 1), months: int = 6) -> DataFrame:
    """Cases to allocate per month to each customer and product: the mean of ``months`` months, net of returns.

    Quantities are summed per unit before they are converted, so conversions join a small table.
    """
    t = Tables(spark, root)
    dated = (F.col("date_invoiced") >= F.lit(first)) & (F.col("date_invoiced") < F.add_months(F.lit(first), months))
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["source_system", "customer_id"],
                      ["product_id", "line_type", "quantity", "uom"], dated & F.col("customer_id").isNotNull(),
                      F.col("line_type").isin("SALE", "RETURN"))
    key = ["source_system", "customer_id", "product_id"]
    moved = kept.groupBy(*key, "uom").agg(F.sum("quantity").alias("quantity"))
    eaches = convert_units(moved, t.uom_conversions).withColumnRenamed("factor", "each").withColumn("uom", F.lit("CS"))
    cases = F.col("quantity").cast("double") * F.col("each").cast("double") / F.col("factor").cast("double")
    return convert_units(eaches, t.uom_conversions).groupBy(*key).agg(
        (F.coalesce(F.sum(cases), F.lit(0.0)) / months).alias("allocated_cases"))
