"""Sales territories: expanding territory definitions and assigning invoices to them.

A territory definition lists the verticals (customer types) and the 3-digit postal
prefixes it covers, as delimited text. ``territory_rules`` expands those lists into one
row per (zip3, vertical); ``assign_territory`` then takes, for each fact, the first of:
its customer's override, its product's override, the rule for its postal prefix and
vertical, the rule for its vertical alone, else ``unknown``. Every lookup is an equi-join
against a rule table made unique per key, so a fact never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.contact import normalize_postal
from ledgerline.functions.keys import hash_key
from ledgerline.functions.text import trim_ws
from ledgerline.plans.accounts import bronze_accounts

UNKNOWN = "unknown"


def _unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """One territory per key: the smallest name when definitions overlap."""
    return df.groupBy(*keys).agg(F.min("territory").alias("territory"))


def territory_rules(definitions: DataFrame, sep: str = ",") -> DataFrame:
    """(territory, verticals, zip3s) definitions to unique (zip3, vertical) rules.

    An empty prefix list makes a vertical-only rule (zip3 null)."""
    x = definitions.select(
        "territory",
        F.explode(F.split("verticals", sep)).alias("vertical"),
        F.explode_outer(F.when(trim_ws("zip3s") != "", F.split("zip3s", sep))).alias("zip3"))
    x = x.select("territory", F.upper(trim_ws("vertical")).alias("vertical"), trim_ws("zip3").alias("zip3"))
    return _unique(x.distinct(), ["zip3", "vertical"])


def assign_territory(facts: DataFrame, rules: DataFrame, customer_overrides: DataFrame | None = None,
                     product_overrides: DataFrame | None = None) -> DataFrame:
    """Add ``territory`` and the ``rule`` that decided it to facts carrying ``zip3``,
    ``vertical`` and, for overrides, ``customer_key`` / ``product_id``."""
    x = facts
    sources = []
    if customer_overrides is not None:
        co = _unique(customer_overrides, ["customer_key"]).withColumnRenamed("territory", "_t_customer")
        x = x.join(co, "customer_key", "left")
        sources.append(("customer", "_t_customer"))
    if product_overrides is not None and "product_id" in facts.columns:
        po = _unique(product_overrides, ["product_id"]).withColumnRenamed("territory", "_t_product")
        x = x.join(po, "product_id", "left")
        sources.append(("product", "_t_product"))
    by_zip = rules.filter(F.col("zip3").isNotNull()).select(
        F.col("zip3").alias("_r_zip3"), F.col("vertical").alias("_r_vertical"), F.col("territory").alias("_t_zip"))
    by_vertical = _unique(rules.filter(F.col("zip3").isNull()), ["vertical"]).select(
        F.col("vertical").alias("_v_vertical"), F.col("territory").alias("_t_vertical"))
    x = x.join(by_zip, (F.col("zip3") == F.col("_r_zip3")) & (F.col("vertical") == F.col("_r_vertical")), "left")
    x = x.join(by_vertical, F.col("vertical") == F.col("_v_vertical"), "left")
    sources += [("zip3_vertical", "_t_zip"), ("vertical", "_t_vertical")]
    territory = F.coalesce(*[F.col(c) for _, c in sources], F.lit(UNKNOWN))
    rule = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in sources], F.lit(UNKNOWN))
    helpers = [c for c in x.columns if c.startswith("_t_") or c.startswith("_r_") or c.startswith("_v_")]
    return x.withColumn("territory", territory).withColumn("rule", rule).drop(*helpers)


def invoice_territory_facts(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoices with the zip3 of their ship-to postal code (else the account's) and the
    account's vertical, ready for ``assign_territory``."""
    acc = bronze_accounts(accounts).select(
        F.col("source_system").alias("_a_src"), F.col("customer_id").alias("_a_id"),
        F.upper("customer_type").alias("vertical"), F.substring(normalize_postal("postal_code"), 1, 3).alias("_bill_zip3"))
    inv = headers.select("invoice_id", "source_system", trim_ws("customer_id").alias("customer_id"),
                         F.substring(normalize_postal("ship_to_postal"), 1, 3).alias("_ship_zip3"))
    x = inv.join(acc, (F.col("source_system") == F.col("_a_src")) & (F.col("customer_id") == F.col("_a_id")), "left")
    return x.select("invoice_id", "source_system", "customer_id",
                    hash_key("source_system", "customer_id").alias("customer_key"),
                    F.coalesce("_ship_zip3", "_bill_zip3").alias("zip3"), "vertical")
