"""Customer accounts: bronze and silver layers, keys, history, hierarchy and checks.

Raw account deliveries come from several source systems; every delivery is a full row
version. The *bronze rule* used throughout: trim every string, optionally turn
placeholder texts into nulls, normalize the natural key (one trailing ``.0`` removed),
and keep the newest version per (source_system, customer_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.contact import normalize_phone, normalize_postal, parse_amount
from ledgerline.functions.dates import EARLIEST, parse_date_multi, utc_date, utc_instant
from ledgerline.functions.keys import hash_key, normalize_id
from ledgerline.functions.text import PLACEHOLDERS, clean_text, nullify, trim_ws
from ledgerline.operators import history, keymap
from ledgerline.operators.hierarchy import resolve_chains
from ledgerline.operators.versions import newest_per_key
from ledgerline.session import scratch_path
from ledgerline.sources.stored import merged_table, read_partitioned, replace_partitions, stored
from ledgerline.sources.tables import Tables

KEY = ["source_system", "customer_id"]
BRONZE_COLUMNS = ["source_system", "customer_id", "company", "customer_name", "customer_type", "address", "city",
                  "state", "postal_code", "country", "credit_limit", "phone", "created_on", "parent_customer_id",
                  "is_active", "_modified", "_deleted"]


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).accounts_raw


def clean_accounts(raw: DataFrame, placeholders: bool = True) -> DataFrame:
    """Row-wise part of the bronze rule: trim strings, placeholders to null, key normalized."""
    fn = clean_text if placeholders else trim_ws
    cleaned = raw.select(*[fn(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                           for f in raw.schema.fields])
    return cleaned.withColumn("customer_id", F.regexp_replace("customer_id", r"\.0$", ""))


def bronze_accounts(raw: DataFrame, placeholders: bool = True) -> DataFrame:
    """Newest cleaned version of each account per source system (deleted ones kept)."""
    return newest_per_key(clean_accounts(raw, placeholders), KEY).select(*BRONZE_COLUMNS)


def account_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Bronze account table over all deliveries, written and read back."""
    return load_bronze_delivery(_accounts(spark, root), scratch_path(spark, "accounts-bronze"))


def load_bronze_delivery(delivery: DataFrame, path: str) -> DataFrame:
    """Merge one raw delivery into the bronze table at ``path`` (upsert by newest version); returns the table.

    The table is partitioned by source system, so files of sources that delivered nothing stay as they are.

    The delivery is cleaned and reduced to one version per key, then merged so that the
    newest version wins whatever order deliveries arrive in. A null key stops the load when
    its row is read; repeated keys can't be left after the reduction.
    """
    batch = bronze_accounts(delivery)
    for key in KEY:
        stop = F.raise_error(F.lit(f"account delivery has a null {key}")).cast("string")
        batch = batch.withColumn(key, F.coalesce(key, stop))
    return merged_table(batch, path, KEY, "source_system")


# ---------------------------------------------------------------- silver

def silver_accounts(bronze: DataFrame) -> DataFrame:
    """Typed account dimension with hashed surrogate keys and one unknown member row."""
    active = F.lower(F.col("is_active"))
    dim = bronze.select(
        hash_key("source_system", "customer_id").alias("_id"),
        F.col("source_system").alias("_source"),
        F.col("customer_id").alias("account_id"),
        F.col("customer_name").alias("name"),
        F.lower("customer_type").alias("customer_type"),
        F.when(active.isin("y", "1"), True).when(active.isin("n", "0"), False).alias("is_active"),
        parse_date_multi("created_on").alias("created_on"),
        parse_amount("credit_limit").alias("credit_limit"),
        "_deleted")
    return dim.unionByName(unknown_account(bronze.sparkSession))


def unknown_account(spark: SparkSession) -> DataFrame:
    """The placeholder dimension row every fact can point to."""
    return spark.createDataFrame(
        [("0", "DEFAULT", "unknown", "unknown", "unknown", None, EARLIEST, None, False)],
        "_id string, _source string, account_id string, name string, customer_type string, is_active boolean, "
        "created_on date, credit_limit decimal(22,7), _deleted boolean")


def account_silver_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Typed account dimension (hashed ``_id``, parsed dates and amounts) plus the unknown member, as a written table."""
    return stored(silver_accounts(bronze_accounts(_accounts(spark, root))), "accounts-silver")


def consolidate_sources(dims: list[DataFrame], unknown: DataFrame, id_col: str = "_id") -> DataFrame:
    """Drop each per-source unknown row, union by column name, add one unknown row."""
    body = dims[0].filter(F.col(id_col) != "0")
    for d in dims[1:]:
        body = body.unionByName(d.filter(F.col(id_col) != "0"), allowMissingColumns=True)
    return body.unionByName(unknown, allowMissingColumns=True)


def consolidate_account_sources(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated account table of every source system delivered, with one unknown member.

    The table is partitioned by source, so that ``replace_partitions`` with the rows of one
    source reloads that source alone.
    """
    dims = silver_accounts(bronze_accounts(_accounts(spark, root), placeholders=False)) \
        .select("_id", "_source", "account_id", "name", "_deleted")
    return read_partitioned(spark, replace_partitions(dims, scratch_path(spark, "accounts-consolidated"), "_source"), dims)


# ---------------------------------------------------------------- keys

def account_natural_keys(raw: DataFrame) -> DataFrame:
    """(source_system, customer_id) of account deliveries with the id trimmed and ``.0`` removed."""
    return raw.select("source_system", normalize_id("customer_id").alias("customer_id"))


def account_key_map(spark: SparkSession, root: str) -> DataFrame:
    """Stable integer id per account natural key within its source system, as a written table."""
    keys = account_natural_keys(_accounts(spark, root))
    return stored(keymap.build_key_map(spark, keys, "source_system", ["customer_id"]), "account-keys")


def lookup_invoice_customer_key(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's customer resolved to its key-map key, '0' when unknown."""
    t = Tables(spark, root)
    kmap = keymap.build_key_map(spark, account_natural_keys(t.accounts_raw), "source_system", ["customer_id"])
    inv = t.invoice_headers.select("invoice_id", "source_system", "customer_id",
                                   trim_ws("customer_id").alias("_cid"))
    return keymap.lookup_key(inv, kmap, "source_system", ["_cid"], "customer_key").drop("_cid")


def _known_keys(raw: DataFrame) -> DataFrame:
    return account_natural_keys(raw).distinct().select(
        F.col("source_system").alias("_k_src"), F.col("customer_id").alias("_k_id"), F.lit(True).alias("_k_found"))


def attach_account_key(facts: DataFrame, accounts: DataFrame, name: str = "customer_key") -> DataFrame:
    """Hashed account key of each fact's (source_system, trimmed customer_id) when the
    account is known, else '0'."""
    cid = trim_ws("customer_id")
    x = facts.join(_known_keys(accounts), (F.col("source_system") == F.col("_k_src")) & (cid == F.col("_k_id")), "left")
    return x.withColumn(name, F.when(F.col("_k_found"), hash_key("source_system", cid)).otherwise(F.lit("0"))) \
        .drop("_k_src", "_k_id", "_k_found")


def repair_keys(facts: DataFrame, accounts: DataFrame, name: str = "customer_key") -> DataFrame:
    """Resolve again only keys still at '0'; resolved keys never change."""
    cid = trim_ws("customer_id")
    todo = F.col(name) == "0"
    x = facts.join(_known_keys(accounts),
                   todo & (F.col("source_system") == F.col("_k_src")) & (cid == F.col("_k_id")), "left")
    fixed = F.when(todo & F.col("_k_found"), hash_key("source_system", cid))
    return x.withColumn("repaired", fixed.isNotNull()) \
        .withColumn(name, F.coalesce(fixed, F.col(name))).drop("_k_src", "_k_id", "_k_found")


def repair_late_keys(spark: SparkSession, root: str, known_at: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Invoice keys as resolvable at ``known_at``, then repaired with every account
    delivered since."""
    t = Tables(spark, root)
    early = t.accounts_raw.filter(F.col("_modified") < utc_instant(known_at))
    fact = attach_account_key(t.invoice_headers.select("invoice_id", "source_system", "customer_id"), early)
    return repair_keys(fact, t.accounts_raw).select("invoice_id", "customer_key", "repaired")


# ---------------------------------------------------------------- history

def account_effective_dating(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each account's versions (one per load date)."""
    raw = _accounts(spark, root).distinct().withColumn("customer_id", normalize_id("customer_id"))
    v = raw.select(*KEY, "customer_name", "_deleted", "_modified", utc_date("_modified").alias("load_date"))
    dated = history.effective_dating(v, KEY, "load_date")
    return dated.select(*KEY, "valid_from", "valid_to", "is_current", "customer_name", "_deleted")


def account_snapshot_as_of(spark: SparkSession, root: str,
                           as_of: dt.datetime = dt.datetime(2024, 6, 30)) -> DataFrame:
    """Live accounts as they stood at ``as_of``, rebuilt from the delivery history."""
    cleaned = clean_accounts(_accounts(spark, root), placeholders=False)
    state = history.state_as_of(cleaned, KEY, as_of)
    return state.select(*KEY, "customer_name", "_modified")


def account_snapshot_archive(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 2, 1),
                             last: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Month-end snapshots: for each month start M, the live accounts delivered before M,
    archived under the month before M. A rerun replaces the months it carries."""
    cleaned = clean_accounts(_accounts(spark, root), placeholders=False)
    snaps = history.month_end_snapshots(cleaned.select(*KEY, "customer_name", "_modified", "_deleted"), KEY, first, last)
    snaps = snaps.select("_archive", *KEY, "customer_name", "_modified")
    return read_partitioned(spark, replace_partitions(snaps, scratch_path(spark, "account-archive"), "_archive"), snaps)


def account_load_metrics(spark: SparkSession, root: str, before: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Inserted, updated, deleted and unchanged accounts between the bronze state of
    deliveries before ``before`` and the state over all deliveries."""
    cleaned = clean_accounts(_accounts(spark, root), placeholders=False)
    old = history.state_as_of(cleaned, KEY, before, inclusive=False, live_only=False)
    new = newest_per_key(cleaned, KEY)
    return history.load_metrics(old, new, KEY, "source_system")


def point_in_time_account_name(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice with the customer name valid on its invoice date.

    Equi-join on the account key plus an inclusive range condition on the (disjoint)
    validity interval, so each invoice meets only its own account's few versions.
    """
    t = Tables(spark, root)
    raw = t.accounts_raw.distinct().select(
        "source_system", normalize_id("customer_id").alias("customer_id"),
        trim_ws("customer_name").alias("customer_name"), "_modified", utc_date("_modified").alias("load_date"))
    iv = history.effective_dating(raw, KEY, "load_date").select(
        F.col("source_system").alias("_src"), F.col("customer_id").alias("_cid"),
        "valid_from", "valid_to", F.col("customer_name").alias("_name"))
    inv = t.invoice_headers.select("invoice_id", "source_system", trim_ws("customer_id").alias("_inv_cid"), "date_invoiced")
    j = inv.join(iv, (F.col("source_system") == F.col("_src")) & (F.col("_inv_cid") == F.col("_cid"))
                 & F.col("date_invoiced").between(F.col("valid_from"), F.col("valid_to")), "left")
    return j.select("invoice_id", F.col("_name").alias("customer_name"))


# ---------------------------------------------------------------- hierarchy

def account_with_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each account with its direct parent's name from the same source system."""
    b = bronze_accounts(_accounts(spark, root))
    parents = b.select(F.col("source_system").alias("_p_src"), F.col("customer_id").alias("_p_id"),
                       F.col("customer_name").alias("parent_name"))
    j = b.join(parents, (F.col("source_system") == F.col("_p_src")) & (F.col("parent_customer_id") == F.col("_p_id")),
               "left")
    return j.select(*KEY, "parent_customer_id", "parent_name")


def ultimate_parent_account(spark: SparkSession, root: str) -> DataFrame:
    """Top of each account's parent chain; null on chains that loop."""
    b = bronze_accounts(_accounts(spark, root), placeholders=False).select(*KEY, "parent_customer_id")
    exists = b.select(F.col("source_system").alias("_e_src"), F.col("customer_id").alias("_e_id"),
                      F.lit(True).alias("_parent_known"))
    nodes = b.join(exists, (F.col("source_system") == F.col("_e_src")) & (F.col("parent_customer_id") == F.col("_e_id")),
                   "left").drop("_e_src", "_e_id")
    terminal = F.col("parent_customer_id").isNull() | F.col("_parent_known").isNull()
    ends = resolve_chains(nodes, KEY, ["source_system", "parent_customer_id"], terminal)
    return ends.select(*KEY, F.col("end_customer_id").alias("ultimate_parent_id"), F.col("steps").alias("depth"))


def location_roles(spark: SparkSession, root: str) -> DataFrame:
    """Bill-to, ship-to and sold-to location rows for each live account address."""
    b = bronze_accounts(_accounts(spark, root)).filter(~F.col("_deleted") & F.col("address").isNotNull())
    roles = F.explode(F.array(F.lit("BILL_TO"), F.lit("SHIP_TO"), F.lit("SOLD_TO")))
    return b.select(*KEY, roles.alias("role"), "address", "city", F.upper("state").alias("state"), "postal_code")


# ---------------------------------------------------------------- cleansing reports (one row per raw row)

def nullify_placeholders(spark: SparkSession, root: str, tokens: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Raw accounts with placeholder texts of every string column turned into nulls (values kept untrimmed)."""
    raw = _accounts(spark, root)
    out = raw.select(*[nullify(f.name, tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in raw.schema.fields])
    return out.select("customer_id", "source_system", "customer_name", "customer_type", "postal_code",
                      "credit_limit", "_modified")


def parse_account_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account's creation date text beside the date parsed from its first matching layout."""
    raw = _accounts(spark, root)
    return raw.select(*KEY, F.col("created_on").alias("created_on_text"), parse_date_multi("created_on").alias("created_on"))


def clean_credit_limit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account's credit limit text beside its non-negative decimal value."""
    raw = _accounts(spark, root)
    return raw.select(*KEY, F.col("credit_limit").alias("credit_limit_text"), parse_amount("credit_limit").alias("credit_limit"))


def normalize_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account's phone text beside its digits-only number (extension and short numbers dropped)."""
    raw = _accounts(spark, root)
    return raw.select(*KEY, F.col("phone").alias("phone_text"), normalize_phone("phone", "country").alias("phone"))


def normalize_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account's postal text beside its five-digit code and 3-digit prefix."""
    raw = _accounts(spark, root)
    code = normalize_postal("postal_code")
    return raw.select(*KEY, F.col("postal_code").alias("postal_text"), code.alias("postal_code"),
                      F.substring(code, 1, 3).alias("zip3"))


# Standard customer types keyed by the trimmed, lower-cased raw value; n/a means no value.
CUSTOMER_TYPES = {"hospital": "HOSPITAL", "clinic": "CLINIC", "distributor": "DISTRIBUTOR",
                  "government": "GOVERNMENT", "n/a": None}


def map_values(c: str | Column, mapping: dict[str, str | None], default: str | None = None) -> Column:
    """Recode the trimmed, lower-cased value; a match may map to null; other values
    (null included) take ``default``, or pass through unchanged when it is None."""
    key = F.lower(trim_ws(c))
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v).cast("string"))])
    found = F.coalesce(F.map_contains_key(lookup, F.coalesce(key, F.lit("\u0000"))), F.lit(False))
    fallback = F.lit(default) if default is not None else F.col(c) if isinstance(c, str) else c
    return F.when(found, F.element_at(lookup, key)).otherwise(fallback)


def map_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account's customer type recoded to a standard label, ``OTHER`` for unknown values."""
    raw = _accounts(spark, root)
    return raw.select(*KEY, F.col("customer_type").alias("customer_type_raw"),
                      map_values("customer_type", CUSTOMER_TYPES, "OTHER").alias("customer_type"))


def dedup_normalized_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per account ignoring name case and identifier hyphens, original spelling kept."""
    raw = _accounts(spark, root)
    x = raw.select("source_system",
                   F.regexp_replace(F.regexp_replace(trim_ws("customer_id"), "-", ""), r"\.0$", "").alias("id_norm"),
                   F.lower(trim_ws("customer_name")).alias("name_norm"),
                   "customer_id", "customer_name", "_modified")
    return newest_per_key(x, ["source_system", "id_norm", "name_norm"])


# ---------------------------------------------------------------- data quality

def remove_duplicates(df: DataFrame, keys: list[str], order_col: str = "_modified") -> DataFrame:
    """One row per key (newest by ``order_col``) with ``dup_count`` rows per key, in one
    aggregation."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    g = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_v"), F.count(F.lit(1)).alias("dup_count"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order_col] + others], "dup_count")


def removed_duplicates(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows not chosen by ``remove_duplicates``: every input row minus one copy of each
    kept row (a bag difference, so extra exact repeats count as removed)."""
    return df.exceptAll(kept.select(*df.columns))


def dq_remove_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalized account key (the newest) with the number of rows the key had.

    A sample of the removed rows, one key in sixteen, is written beside the result for inspection.
    """
    raw = _accounts(spark, root).select("source_system", normalize_id("customer_id").alias("customer_id"), "_modified")
    kept = stored(remove_duplicates(raw, KEY).select(*KEY, "_modified", "dup_count"), "accounts-unique")
    shown = F.sha2(F.concat_ws("|", *KEY), 256).startswith("0")
    stored(removed_duplicates(raw.filter(shown), kept.filter(shown)), "accounts-removed")
    return kept


def dq_unique_key_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Total rows against distinct normalized keys per source system."""
    raw = _accounts(spark, root)
    g = raw.groupBy("source_system").agg(F.count(F.lit(1)).alias("total_rows"),
                                         F.count_distinct(normalize_id("customer_id")).alias("distinct_keys"))
    return g.withColumn("is_unique", F.col("total_rows") == F.col("distinct_keys"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null and blank counts of every column in one pass, one output row per column."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        blank = (trim_ws(f.name) == "") if isinstance(f.dataType, StringType) else F.lit(False)
        aggs.append(F.count_if(blank).alias(f"b_{f.name}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_count"),
                                          F.col(f"b_{f.name}").alias("blank_count")) for f in df.schema.fields]))
    return wide.select(stack.alias("_c"), "_total").select(
        "_c.column_name", F.col("_c.null_count").cast("bigint").alias("null_count"),
        F.col("_c.blank_count").cast("bigint").alias("blank_count"), F.col("_total").cast("bigint").alias("total_rows"))


def dq_null_profile_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Null and blank counts for every column of the raw accounts."""
    return null_profile(_accounts(spark, root))


def deleted_ratio(state: DataFrame, group_col: str, threshold: int = 50) -> DataFrame:
    """Share of deleted rows per group, rounded half up to a whole percentage; fails
    above ``threshold`` or on an empty group."""
    g = state.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_deleted")).alias("deleted"))
    pct = F.when(F.col("rows") > 0, F.round(F.col("deleted").cast("decimal(38,10)") * 100 / F.col("rows"), 0)).cast("int")
    return g.select(group_col, F.col("rows").cast("bigint").alias("rows"), F.col("deleted").cast("bigint").alias("deleted"),
                    pct.alias("deleted_pct"), ((pct > threshold) | (F.col("rows") == 0)).alias("failed"))


def dq_deleted_ratio(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """Share of deleted accounts per source system in the bronze state, failing above 50 percent."""
    raw = _accounts(spark, root).select("source_system", normalize_id("customer_id").alias("customer_id"),
                                        "_modified", "_deleted")
    return deleted_ratio(newest_per_key(raw, KEY), "source_system", threshold)


def dq_case_variants_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer names stored in more than one letter case, with their spellings."""
    names = _accounts(spark, root).select(trim_ws("customer_name").alias("n")).filter(
        F.col("n").isNotNull() & (F.col("n") != ""))
    g = names.groupBy(F.lower("n").alias("name_lower")).agg(F.sort_array(F.collect_set("n")).alias("variants"))
    return g.withColumn("variant_count", F.size("variants").cast("int")).filter(F.col("variant_count") >= 2)


def dq_orphan_invoice_customers(spark: SparkSession, root: str) -> DataFrame:
    """Live invoices whose customer has no account in its source (null customer: orphan)."""
    t = Tables(spark, root)
    known = account_natural_keys(t.accounts_raw).distinct()
    inv = t.invoice_headers.filter(~F.col("_deleted")).select(
        "invoice_id", "source_system", "customer_id", "date_invoiced", trim_ws("customer_id").alias("_cid"))
    orphans = inv.join(known, (inv["source_system"] == known["source_system"]) & (inv["_cid"] == known["customer_id"]),
                       "left_anti")
    return orphans.select("invoice_id", "source_system", "customer_id", "date_invoiced")
