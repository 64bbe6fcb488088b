"""Sales marts, invoice reports and invoice load checks.

Every public function here takes ``(spark, root)`` — the session and the folder holding
the raw tables — plus keyword parameters, and returns a DataFrame. Aggregations group
on (month, customer, product)-style keys where a hot customer or product is common;
Spark's partial aggregation collapses those before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import business_days, roll_to_weekday, run_period as run_period_expr, utc_date, utc_instant
from ledgerline.functions.text import trim_ws
from ledgerline.operators.rates import attach_usd_rate
from ledgerline.operators.relational import not_in, row_sequence, running_total
from ledgerline.plans.accounts import attach_account_key
from ledgerline.plans.invoices import LINE_KEY, dec38, live_lines, month_of, newest_lines
from ledgerline.session import scratch_path
from ledgerline.sources.stored import merge_partitions, read_partitioned, replace_partitions, stored
from ledgerline.sources.tables import Tables

AS_OF = dt.date(2025, 7, 1)
def _zero():
    return F.lit(0).cast("decimal(22,7)")


def _is(col: str, value: str):
    return F.col(col) == value


# ---------------------------------------------------------------- flagship mart

def net_sales(lines: DataFrame, headers: DataFrame, products: DataFrame, rates: DataFrame,
              as_of: dt.date = AS_OF) -> DataFrame:
    """Month x source x customer x product units, returns and USD amounts for the twelve
    full months before ``as_of``.

    Pairs count 2 units per quantity; discount lines are left out of the net amount;
    lines without a USD rate are left out of the amounts. The date window is applied to
    the headers, so only lines of those invoices are read past the join.
    """
    end = as_of.replace(day=1)
    start = (end.replace(year=end.year - 1))
    h = headers.filter((F.col("date_invoiced") >= F.lit(start)) & (F.col("date_invoiced") < F.lit(end)))
    h = attach_usd_rate(h.select("invoice_id", "source_system", "customer_id", "date_invoiced", "currency", "_deleted"),
                        rates, "currency", "date_invoiced")
    kept = live_lines(lines, h, ["source_system", "customer_id", "date_invoiced", "rate"],
                      line_cols=["product_id", "line_type", "quantity", "line_amount"])
    kept = kept.join(products.select("product_id", "is_pair"), "product_id", "left")
    qty = F.coalesce(F.col("quantity"), _zero()) * F.when(F.col("is_pair"), F.lit(2)).otherwise(F.lit(1)).cast("decimal(1,0)")
    usd = F.col("line_amount") * F.col("rate")
    has_rate = F.col("rate").isNotNull()
    return (kept.groupBy(month_of("date_invoiced").alias("month"), "source_system", "customer_id", "product_id")
            .agg(dec38(F.sum(F.when(_is("line_type", "SALE"), qty).otherwise(_zero()))).alias("units"),
                 dec38(-F.sum(F.when(_is("line_type", "RETURN"), qty).otherwise(_zero()))).alias("return_units"),
                 F.sum(F.when(_is("line_type", "SALE") & has_rate, usd).otherwise(_zero())).cast("double").alias("gross_usd"),
                 F.sum(F.when(_is("line_type", "RETURN") & has_rate, usd).otherwise(_zero())).cast("double").alias("returns_usd"),
                 F.sum(F.when((F.col("line_type") != "DISCOUNT") & has_rate, usd).otherwise(_zero())).cast("double")
                 .alias("net_usd")))


def net_sales_12_months(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Net sales per month, customer and product for the twelve full months before ``as_of``."""
    t = Tables(spark, root)
    return net_sales(t.invoice_lines, t.invoice_headers, t.products, t.exchange_rates, as_of)


# ---------------------------------------------------------------- reports

def sales_tax_report(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales, sales net of settlement discount, cost and returns per ship-to state.

    Lines are first summed per invoice (the join already partitions them by invoice, so
    this costs no shuffle); the settlement discount is then taken once per invoice.
    """
    t = Tables(spark, root)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["ship_to_state", "settlement_discount"],
                      line_cols=["product_id", "line_type", "quantity", "line_amount"])
    kept = kept.join(t.products.select("product_id", "standard_cost"), "product_id", "left")
    sale = _is("line_type", "SALE")
    # Header columns depend on invoice_id alone, so grouping by them changes nothing but
    # keeps this a hash aggregation (``first`` of a string would force a sort-based one).
    per_invoice = kept.groupBy("invoice_id", "ship_to_state", "settlement_discount").agg(
        F.sum(F.when(sale, F.col("line_amount")).otherwise(_zero())).alias("gross"),
        F.sum(F.when(sale, F.coalesce(F.col("quantity") * F.col("standard_cost"), _zero())).otherwise(_zero())).alias("cost"),
        F.sum(F.when(_is("line_type", "RETURN"), F.col("line_amount")).otherwise(_zero())).alias("returns"))
    state = F.coalesce(F.upper(trim_ws("ship_to_state")), F.lit("UNKNOWN"))
    out = per_invoice.groupBy(state.alias("ship_to_state")).agg(
        dec38(F.sum("gross")).alias("gross_sales"),
        dec38(F.sum("settlement_discount")).alias("settlement_discount"),
        dec38(F.sum("cost")).alias("cost"),
        dec38(F.sum("returns")).alias("returns"))
    return out.select("ship_to_state", "gross_sales", "settlement_discount",
                      dec38(F.col("gross_sales") - F.col("settlement_discount")).alias("net_sales"),
                      "cost", "returns")


LINE_TYPES = [("SALE", "sale"), ("RETURN", "return"), ("DISCOUNT", "discount"), ("FREIGHT", "freight")]


def monthly_amounts_by_line_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly document-currency amounts, one column per line type (null when absent)."""
    t = Tables(spark, root)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["date_invoiced"], line_cols=["line_type", "line_amount"])
    wide = (kept.groupBy(month_of("date_invoiced").alias("month"))
            .pivot("line_type", [v for v, _ in LINE_TYPES]).agg(F.sum("line_amount")))
    return wide.select("month", *[dec38(F.col(v)).alias(n) for v, n in LINE_TYPES])


def _sale_quantities(spark: SparkSession, root: str, header_cols: list[str], header_filter=None) -> DataFrame:
    t = Tables(spark, root)
    return live_lines(t.invoice_lines, t.invoice_headers, header_cols,
                      line_cols=["product_id", "line_type", "quantity"], header_filter=header_filter,
                      line_filter=_is("line_type", "SALE"))


def top_products_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each month; ties share a rank."""
    kept = _sale_quantities(spark, root, ["date_invoiced"])
    units = kept.groupBy(month_of("date_invoiced").alias("month"), "product_id") \
        .agg(dec38(F.sum(F.coalesce("quantity", _zero()))).alias("units"))
    ranked = units.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("units"))).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def top_three_products_per_customer(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each customer's ``n`` most bought products spread into columns product_1..product_n.

    After the per-product aggregation a customer holds at most one row per catalogue
    product, so the per-customer window is bounded by the catalogue, not by volume.
    """
    kept = _sale_quantities(spark, root, ["source_system", "customer_id"], F.col("customer_id").isNotNull())
    per_product = kept.groupBy("source_system", "customer_id", "product_id") \
        .agg(F.sum(F.coalesce("quantity", _zero())).alias("qty"))
    w = Window.partitionBy("source_system", "customer_id").orderBy(F.desc("qty"), F.asc("product_id"))
    ranked = per_product.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return ranked.groupBy("source_system", "customer_id").agg(
        *[F.max(F.when(F.col("rn") == i, F.col("product_id"))).alias(f"product_{i}") for i in range(1, n + 1)])


def customer_product_list(spark: SparkSession, root: str, sep: str = ", ") -> DataFrame:
    """Each customer's distinct purchased products, as a sorted array and as text."""
    kept = _sale_quantities(spark, root, ["source_system", "customer_id"], F.col("customer_id").isNotNull())
    per = kept.groupBy("source_system", "customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return per.select("source_system", "customer_id", "products",
                      F.array_join("products", sep).alias("product_list"),
                      F.size("products").cast("int").alias("product_count"))


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quantity (sales and returns) and amount (all lines) per product."""
    t = Tables(spark, root)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["date_invoiced"],
                      line_cols=["product_id", "line_type", "quantity", "line_amount"])
    moved = F.col("line_type").isin("SALE", "RETURN")
    return kept.groupBy(month_of("date_invoiced").alias("month"), "product_id").agg(
        dec38(F.sum(F.when(moved, F.coalesce("quantity", _zero())).otherwise(_zero()))).alias("quantity"),
        dec38(F.sum("line_amount")).alias("amount"))


def write_single_extract(df: DataFrame, path: str, sep: str = "|") -> str:
    """Write ``df`` as one delimited file with a header line into folder ``path``.

    Only for aggregated extracts whose size is bounded by their grouping keys; the single
    writer task is the point of the extract, not a way to order data.
    """
    df.repartition(1).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    return path


def export_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per product as one pipe-delimited file with a header line; returns the file's rows."""
    sold = monthly_product_sales(spark, root)
    path = write_single_extract(sold, scratch_path(spark, "sales-extract"))
    return spark.read.schema(sold.schema).option("header", True).option("sep", "|").csv(path)


def dq_return_ratio_bounds(spark: SparkSession, root: str, low: float = 0.01, high: float = 0.15) -> DataFrame:
    """Months where a product line's return ratio falls outside [low, high] or is undefined."""
    t = Tables(spark, root)
    kept = live_lines(t.invoice_lines, t.invoice_headers, ["date_invoiced"], line_cols=["product_id", "line_type", "quantity"])
    kept = kept.join(t.products.select("product_id", "product_line"), "product_id", "left")
    q = F.coalesce("quantity", _zero())
    g = kept.groupBy(month_of("date_invoiced").alias("month"), "product_line").agg(
        dec38(F.sum(F.when(_is("line_type", "SALE"), q).otherwise(_zero()))).alias("sold"),
        dec38(-F.sum(F.when(_is("line_type", "RETURN"), q).otherwise(_zero()))).alias("returned"))
    g = g.withColumn("ratio", F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold").cast("double")))
    return g.filter(F.col("ratio").isNull() | (F.col("ratio") < low) | (F.col("ratio") > high))


# ---------------------------------------------------------------- conversions

def convert_units(lines: DataFrame, conversions: DataFrame, target_uom: str = "EA") -> DataFrame:
    """Quantity in ``target_uom``: item-specific factor, else the generic one (item ``0``).

    A found factor that is null, zero or negative counts as 1; no factor row gives null.
    """
    conv = conversions.filter(F.col("to_uom") == target_uom).select("item_id", "from_uom", "factor")
    spec = conv.select(F.col("item_id").alias("_s_item"), F.col("from_uom").alias("_s_uom"),
                       F.col("factor").alias("_s_factor"), F.lit(True).alias("_s_found"))
    gen = conv.filter(F.col("item_id") == "0").select(F.col("from_uom").alias("_g_uom"),
                                                      F.col("factor").alias("_g_factor"), F.lit(True).alias("_g_found"))
    x = lines.withColumn("uom", F.upper(trim_ws("uom")))
    x = x.join(spec, (F.col("product_id") == F.col("_s_item")) & (F.col("uom") == F.col("_s_uom")), "left")
    x = x.join(gen, F.col("uom") == F.col("_g_uom"), "left")

    def usable(f):
        return F.when(f.isNull() | (f <= 0), F.lit(1).cast("decimal(22,7)")).otherwise(f)

    factor = (F.when(F.col("uom") == target_uom, F.lit(1).cast("decimal(22,7)"))
              .when(F.col("_s_found"), usable(F.col("_s_factor")))
              .when(F.col("_g_found"), usable(F.col("_g_factor"))))
    return x.withColumn("factor", factor.cast("decimal(22,7)")).drop(
        "_s_item", "_s_uom", "_s_factor", "_s_found", "_g_uom", "_g_factor", "_g_found")


def convert_units_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Newest invoice lines with their quantity converted to eaches."""
    t = Tables(spark, root)
    lines = newest_lines(t.invoice_lines, ["product_id", "uom", "quantity"])
    conv = convert_units(lines, t.uom_conversions)
    return conv.select("invoice_id", "line_no", "product_id", "uom", "quantity", "factor",
                       dec38(F.col("quantity") * F.col("factor")).alias("quantity_ea"))


def convert_currency_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice total in USD at the rate valid on its invoice date."""
    t = Tables(spark, root)
    h = t.invoice_headers.select("invoice_id", "currency", "date_invoiced", "total_amount")
    h = attach_usd_rate(h, t.exchange_rates, "currency", "date_invoiced")
    return h.select("invoice_id", "currency", "date_invoiced", "rate",
                    (F.col("total_amount") * F.col("rate")).cast("double").alias("total_usd"))


def sales_invoice_fact(spark: SparkSession, root: str) -> DataFrame:
    """Live invoice lines with customer key, header attributes, USD rate and amount, written by invoice month."""
    t = Tables(spark, root)
    h = t.invoice_headers.select("invoice_id", "source_system", "customer_id", "date_invoiced", "currency", "_deleted")
    h = attach_usd_rate(h, t.exchange_rates, "currency", "date_invoiced")
    h = attach_account_key(h, t.accounts_raw)
    kept = live_lines(t.invoice_lines, h, ["date_invoiced", "source_system", "customer_key", "rate"],
                      line_cols=["product_id", "line_type", "quantity", "line_amount"])
    fact = kept.select("invoice_id", "line_no", "date_invoiced", "source_system", "customer_key", "product_id",
                       "line_type", "quantity", "line_amount", "rate",
                       (F.col("line_amount") * F.col("rate")).cast("double").alias("amount_usd"))
    monthly = fact.withColumn("month", month_of("date_invoiced"))
    path = replace_partitions(monthly, scratch_path(spark, "sales-fact"), "month")
    return read_partitioned(spark, path, monthly).select(*fact.columns)


def sales_fact_refresh(spark: SparkSession, root: str, delivered_from: dt.datetime = dt.datetime(2025, 6, 1)) -> DataFrame:
    """Sales lines per month after a late delivery was merged into the monthly sales table.

    The table holds what was loaded before ``delivered_from``; the delivery is everything since. Only
    the months that the delivery touches are rewritten.
    """
    t = Tables(spark, root)
    late = F.col("_modified") >= utc_instant(delivered_from)

    def rows(lines: DataFrame) -> DataFrame:
        kept = live_lines(lines, t.invoice_headers, ["date_invoiced"], ["product_id", "line_type", "quantity", "line_amount"])
        return kept.withColumn("month", month_of("date_invoiced"))

    path = replace_partitions(rows(t.invoice_lines.filter(~late)), scratch_path(spark, "sales-by-month"), "month")
    delivery = stored(rows(t.invoice_lines.filter(late)), "sales-delivery")
    rewritten = merge_partitions(delivery, path, LINE_KEY, "month")
    table = read_partitioned(spark, path, delivery)
    return table.groupBy("month").agg(F.count("*").alias("line_count"), dec38(F.sum("line_amount")).alias("line_amount")) \
        .withColumn("rewritten", F.coalesce(F.col("month").isin(rewritten), F.lit(False)))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs sold on the same invoice, with how much more often than by chance (lift)."""
    sold = _sale_quantities(spark, root, []).select("invoice_id", "product_id").distinct()
    baskets = stored(sold.groupBy("invoice_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")), "baskets")
    pairs = baskets.select("products", F.posexplode("products").alias("i", "product_a")) \
        .select("product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("invoices_together"))
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    a, b = each.toDF("product_a", "_a"), each.toDF("product_b", "_b")
    lift = F.col("invoices_together").cast("double") * baskets.select(F.count("*")).scalar() / F.col("_a") / F.col("_b")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "invoices_together", lift.alias("lift"))


# ---------------------------------------------------------------- invoice calendar

def business_days_to_load(spark: SparkSession, root: str, late_after: int = 10) -> DataFrame:
    """Business days between invoice date and load date; late beyond ``late_after``."""
    h = Tables(spark, root).invoice_headers.select("invoice_id", "date_invoiced", utc_date("_modified").alias("load_date"))
    days = business_days("date_invoiced", "load_date")
    return h.select("invoice_id", "date_invoiced", "load_date", days.alias("load_days"), (days > late_after).alias("late"))


def roll_invoice_dates_to_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Invoice dates with weekend days moved to the following Monday."""
    h = Tables(spark, root).invoice_headers
    return h.select("invoice_id", "date_invoiced", roll_to_weekday("date_invoiced").alias("business_date"))


def run_period(spark: SparkSession, root: str, cutover_day: int = 5, override: dt.date | None = None) -> DataFrame:
    """Reporting month for each distinct invoice date taken as a run date."""
    d = Tables(spark, root).invoice_headers.select(F.col("date_invoiced").alias("run_date")).distinct()
    return d.select("run_date", run_period_expr("run_date", cutover_day, override).alias("period"))


def unpivot_invoice_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Invoice header amounts as (invoice, measure, value) rows."""
    h = Tables(spark, root).invoice_headers
    return h.unpivot("invoice_id", ["total_amount", "settlement_discount", "exchange_spot_rate"], "measure", "value") \
        .select("invoice_id", "measure", F.col("value").cast("decimal(22,7)").alias("value"))


def retention_purge(df: DataFrame, date_col: str, months: int, as_of: dt.date) -> DataFrame:
    """Keep rows dated on or after the first day of the month ``months`` before ``as_of``."""
    start = F.add_months(F.trunc(F.lit(as_of), "month"), -months)
    return df.filter(F.col(date_col) >= start)


def retention_purge_invoices(spark: SparkSession, root: str, months: int = 13, as_of: dt.date = AS_OF) -> DataFrame:
    """The invoice header table without rows older than the 13-month retention window before ``as_of``."""
    kept = stored(retention_purge(Tables(spark, root).invoice_headers, "date_invoiced", months, as_of), "invoice-headers")
    return kept.select("invoice_id", "date_invoiced", "_deleted")


def hash_sample(df: DataFrame, col: str, prefix: str = "0") -> DataFrame:
    """Repeatable sample: rows whose SHA-256 of the key text starts with ``prefix``
    (one sixteenth per hex digit). Membership depends on the key alone."""
    return df.filter(F.sha2(F.col(col).cast("string"), 256).startswith(prefix))


def sample_invoices(spark: SparkSession, root: str) -> DataFrame:
    """About one sixteenth of the invoices, chosen by a hash of the invoice id."""
    h = Tables(spark, root).invoice_headers.select("invoice_id", "source_system", "total_amount")
    return hash_sample(h, "invoice_id")


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Products on no invoice line, with SQL ``NOT IN`` semantics (a null id on the lines
    would return nothing)."""
    t = Tables(spark, root)
    return not_in(t.products.select("product_id", "product_name"), t.invoice_lines, "product_id")


def invoice_register(spark: SparkSession, root: str) -> DataFrame:
    """Register of all live invoices, numbered in date order, with a running total per currency.

    The register is written as a table to the shared folder and read back.
    """
    live = Tables(spark, root).invoice_headers.filter("not _deleted").select(
        "invoice_id", "invoice_number", "date_invoiced", "currency", "total_amount")
    numbered = row_sequence(live, ["date_invoiced", "invoice_id"], "register_no")
    register = running_total(numbered, ["register_no"], "currency", "total_amount", "running_total")
    path = scratch_path(spark, "invoice-register")
    register.select("register_no", "invoice_id", "invoice_number", "date_invoiced", "currency", "total_amount",
                    F.col("running_total").cast("decimal(38,7)").alias("running_total")).write.parquet(path)
    return spark.read.parquet(path)


def changed_invoices(spark: SparkSession, root: str, mark: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    """Invoices whose header or any line was loaded at or after ``mark``."""
    t = Tables(spark, root)
    m = utc_instant(mark)
    h = t.invoice_headers.select("invoice_id", (F.col("_modified") >= m).alias("header_changed"))
    changed_lines = (t.invoice_lines.filter(F.col("_modified") >= m).select("invoice_id").distinct()
                     .withColumn("lines_changed", F.lit(True)))
    out = h.join(changed_lines, "invoice_id", "left").select(
        "invoice_id", "header_changed", F.coalesce("lines_changed", F.lit(False)).alias("lines_changed"))
    return out.filter(F.col("header_changed") | F.col("lines_changed"))
