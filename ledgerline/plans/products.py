"""Product master: cleansing, categories, short descriptions, dimension and successors."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.dates import EARLIEST
from ledgerline.functions.text import collapse_spaces, shorten, title_case, trim_ws
from ledgerline.operators.hierarchy import resolve_chains
from ledgerline.operators.ranges import sum_in_bands
from ledgerline.plans.invoices import live_lines
from ledgerline.sources.stored import stored
from ledgerline.sources.tables import Tables

AS_OF = dt.date(2025, 7, 1)

# Category rules on the trimmed, lower-cased product name, first match wins:
# (category, kind, words) with kind "contains" or "starts".
CATEGORY_RULES = [
    ("IMPLANT", "contains", ["implant", "screw"]),
    ("PROTECTIVE", "contains", ["glove", "gown", "drape"]),
    ("KIT", "contains", ["kit"]),
    ("PREMIUM", "starts", ["premium", "ultra"]),
]
CATEGORY_OVERRIDES = {"P100000": "CORE"}
DEFAULT_CATEGORY = "GENERAL"

# Whole-word abbreviations applied in order while a description is too long.
ABBREVIATIONS = [("SURGICAL", "SURG"), ("STANDARD", "STD"), ("PREMIUM", "PREM"), ("DEPARTMENT", "DEPT"),
                 ("MEDICAL", "MED"), ("CENTER", "CTR"), ("ORTHOPEDIC", "ORTHO")]


def _products(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).products


def trim_collapse_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every string column trimmed, inner white-space runs collapsed to one blank."""
    p = _products(spark, root)
    out = p.select(*[collapse_spaces(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                     for f in p.schema.fields])
    return out.select("product_id", "product_name", "description", "product_line", "successor_id")


def classify_by_pattern(name_col, id_col, rules=CATEGORY_RULES, overrides=CATEGORY_OVERRIDES,
                        default: str = DEFAULT_CATEGORY) -> F.Column:
    """Ordered name rules, first match wins, with exact-id overrides first."""
    name = F.lower(trim_ws(name_col))
    expr = None
    for pid, cat in overrides.items():
        cond = F.col(id_col) == pid
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    for cat, kind, words in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | (name.contains(w) if kind == "contains" else name.startswith(w))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise(default)


def classify_products_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """A category per product from ordered name patterns and exact-id overrides."""
    p = _products(spark, root)
    return p.select("product_id", classify_by_pattern("product_name", "product_id").alias("category"))


def shorten_description(spark: SparkSession, root: str, width: int = 36) -> DataFrame:
    """Product descriptions abbreviated word by word, then cut, to at most ``width`` characters."""
    p = _products(spark, root)
    return p.select("product_id", shorten("description", ABBREVIATIONS, width).alias("short_description"))


def product_dimension_rows(products: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Conformed product rows plus the unknown member."""
    spark = products.sparkSession
    dim = products.select(
        "product_id", title_case(collapse_spaces("product_name")).alias("product_name"),
        "product_line", "base_uom", "is_pair", "standard_cost", "list_price", "discontinued_on",
        F.coalesce(F.col("discontinued_on") <= F.lit(as_of), F.lit(False)).alias("is_discontinued"))
    unknown = spark.createDataFrame(
        [("0", "unknown", "unknown", "unknown", None, None, None, EARLIEST, False)],
        "product_id string, product_name string, product_line string, base_uom string, is_pair boolean, "
        "standard_cost decimal(22,7), list_price decimal(22,7), discontinued_on date, is_discontinued boolean")
    return dim.unionByName(unknown)


def product_dimension(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Conformed product dimension with discontinuation status and the unknown member, as a written table."""
    return stored(product_dimension_rows(_products(spark, root), as_of), "products")


def substitute_products(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Current successor of every product, following links through discontinued ones.

    Chains that reach a missing successor, a discontinued product without successor, or
    loop are left out.
    """
    p = _products(spark, root).select("product_id", "successor_id", "discontinued_on")
    live = ~F.coalesce(F.col("discontinued_on") <= F.lit(as_of), F.lit(False))
    ends = resolve_chains(p, ["product_id"], ["successor_id"], live)
    return ends.filter(F.col("end_product_id").isNotNull()).select(
        "product_id", F.col("end_product_id").alias("current_product_id"), F.col("steps").alias("hops"))


def price_band_demand(spark: SparkSession, root: str, width: Decimal = Decimal("0.1")) -> DataFrame:
    """Per priced product the USD sale lines of all products at prices within ``width`` of its list price.

    Lines are added up per product and price before prices meet the bands, which overlap.
    """
    t = Tables(spark, root)
    sold = live_lines(t.invoice_lines, t.invoice_headers, [], ["product_id", "line_type", "unit_price", "quantity"],
                      F.col("currency") == "USD", F.col("line_type") == "SALE")
    quantity = F.sum(F.coalesce("quantity", F.lit(0))).cast("decimal(38,7)")
    by_price = stored(sold.groupBy("product_id", "unit_price").agg(F.count("*").alias("lines"), quantity.alias("quantity")), "sales-by-price")
    price = F.col("list_price")
    bands = t.products.filter(price.isNotNull()).select(
        F.col("product_id").alias("band"), "list_price", (price * F.lit(1 - width)).alias("low"), (price * F.lit(1 + width)).alias("high"))
    found = sum_in_bands(by_price.drop("product_id"), bands, "band", "unit_price", "low", "high", ["lines", "quantity"])
    own = (bands.join(by_price, F.col("band") == F.col("product_id")).filter(F.col("unit_price").between(F.col("low"), F.col("high")))
           .groupBy("band").agg(F.sum("lines").alias("own_lines")))
    return bands.join(found, "band", "left").join(own, "band", "left").select(
        F.col("band").alias("product_id"), "list_price", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("decimal(38,7)").alias("quantity"), F.coalesce("own_lines", F.lit(0)).alias("own_lines"))
