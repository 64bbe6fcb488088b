"""Customer master data: contact lists, records of the same customer, and key changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.functions.keys import KEY_SEPARATOR, UNKNOWN_KEY, normalize_id
from ledgerline.functions.text import collapse_spaces, nullify, trim_ws
from ledgerline.operators import keymap
from ledgerline.operators.components import connected_components
from ledgerline.operators.sessions import state_runs
from ledgerline.operators.versions import newest_per_key
from ledgerline.plans.accounts import KEY, bronze_accounts
from ledgerline.sources.stored import stored
from ledgerline.sources.tables import Tables

CONTACT_COLUMNS = ["customer_name", "customer_type", "address", "city", "state", "postal_code", "phone"]


def split_by_filled(frame: DataFrame, columns: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """Rows with at least ``least`` of ``columns`` filled, and the others."""
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])
    return frame.filter(filled >= least), frame.filter(filled < least)


def account_contact_list(spark: SparkSession, root: str, least: int = 6) -> DataFrame:
    """Live accounts with at least ``least`` contact fields, gaps filled; the others go to a quarantine table."""
    live = bronze_accounts(Tables(spark, root).accounts_raw).filter(~F.col("_deleted"))
    live = stored(live.select(*KEY, *CONTACT_COLUMNS, "credit_limit"), "accounts-live")
    usable, poor = split_by_filled(live, CONTACT_COLUMNS, least)
    stored(poor, "accounts-quarantine")
    return usable.fillna("Unknown", CONTACT_COLUMNS).fillna("0", ["credit_limit"])


def match_keys() -> Column:
    """What an account is recognised by: name with city and state, and the last ten digits of its phone."""
    place = [F.lower(collapse_spaces(nullify(c))) for c in ("customer_name", "city", "state")]
    digits = F.regexp_replace(F.regexp_replace("phone", "(?is)x.*$", ""), "[^0-9]", "")
    known = reduce(lambda a, b: a & b, [c.isNotNull() for c in place])
    return F.array_compact(F.array(F.when(known, F.to_json(F.array(*place))),
                                   F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))))


def account_match_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of all source systems grouped by customer: linked by name and place or by phone, over any chain.

    Every account is linked to the first one with the same key, so a key that very many accounts
    share gives one link each.
    """
    raw = Tables(spark, root).accounts_raw.withColumn("customer_id", normalize_id("customer_id"))
    live = newest_per_key(raw.select(*KEY, "customer_name", "city", "state", "phone", "_modified", "_deleted"), KEY)
    live = stored(live.filter(~F.col("_deleted")).select(
        *KEY, F.concat_ws(KEY_SEPARATOR, *KEY).alias("node"), match_keys().alias("match_keys")), "accounts-matched")
    keyed = live.select("node", F.explode("match_keys").alias("match_key"))
    first = keyed.groupBy("match_key").agg(F.min("node").alias("first"))
    groups = connected_components(keyed.join(first, "match_key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    found = live.join(groups, "node", "left").select(*KEY, F.coalesce("component", "node").alias("group_id"))
    return found.join(found.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id") \
        .select(*KEY, "group_id", "group_size")


def rekey(table: DataFrame, key_map: DataFrame, columns: list[str]) -> DataFrame:
    """Replace key-map ids by hashed keys in ``columns``; other values, such as hashes or the unknown key, stay."""
    for column in columns:
        new = key_map.filter(F.col("key") != UNKNOWN_KEY).select(F.col("key").alias(column), F.col("hash").alias("_new"))
        table = table.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return table


def rekey_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table moved from key-map ids to hashed keys, parent references included."""
    raw = Tables(spark, root).accounts_raw.select(
        "source_system", normalize_id("customer_id").alias("customer_id"),
        normalize_id("parent_customer_id").alias("parent_customer_id"), "_modified")
    key_map = stored(keymap.build_key_map(spark, raw, "source_system", ["customer_id"]), "account-keys")
    table = keymap.lookup_key(newest_per_key(raw, KEY), key_map, "source_system", ["customer_id"], "_id")
    table = keymap.lookup_key(table, key_map, "source_system", ["parent_customer_id"], "parent_id")
    table = table.select("_id", F.col("_id").alias("old_id"), "parent_id")
    unknown = spark.range(1).select(*[F.lit(UNKNOWN_KEY).alias(c) for c in table.columns])
    return stored(rekey(stored(table.union(unknown), "accounts-old-keys"), key_map, ["_id", "parent_id"])
                  .select(*table.columns), "accounts-hashed-keys")


STATUSES = ("deleted", "active", "inactive", "unknown")


def account_status_history(spark: SparkSession, root: str) -> DataFrame:
    """How long each account stayed deleted, active, inactive or of unknown status, from all its deliveries.

    Of deliveries loaded at the same moment the first status in this order counts, so repeated deliveries change nothing.
    """
    active = F.lower(trim_ws("is_active"))
    place = F.when(F.col("_deleted"), 1).when(active.isin("y", "1"), 2).when(active.isin("n", "0"), 3).otherwise(4)
    states = (Tables(spark, root).accounts_raw
              .select(trim_ws("source_system").alias("source_system"), normalize_id("customer_id").alias("customer_id"), "_modified", place.alias("status"))
              .groupBy(*KEY, "_modified").agg(F.min("status").alias("status")))
    runs = state_runs(states, KEY, "_modified", "status", F.trunc(utc_date("_modified"), "month"))
    return runs.select(*KEY, "valid_from", "valid_to", F.element_at(F.lit(list(STATUSES)), F.col("status")).alias("status"),
                       F.date_diff(utc_date("valid_to"), utc_date("valid_from")).alias("days"))
