"""Matching inbound call numbers to account contacts.

Both sides are reduced to digits (extensions dropped). Each phone number first gets its
newest owner, so a number shared by many contacts becomes one candidate, which also keeps
a hot number from fanning out. Candidates are then found by equi-joins on derived keys,
each with a tier:

1. the caller equals the contact number;
2. the contact number without its first digit equals the caller;
3. the contact number without its first two digits equals the caller;
4. the caller without its first two digits equals the contact number;
5. for callers longer than seven digits, one number contains the other.

A call takes its best tier, and the lowest company id within it. Tier 5 is an equi-join
of every substring of the caller (at least eight digits long) against contact numbers,
and of every substring of contact numbers against callers, never a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.contact import normalize_phone


def digits_only(c: str) -> F.Column:
    """Digits-only phone number (extension and leading zeros dropped), null when too short."""
    return normalize_phone(c)


def newest_owner(contacts: DataFrame) -> DataFrame:
    """One owner per normalized number: the newest contact, lowest company id on ties."""
    c = contacts.select(digits_only("phone").alias("number"), "company_id", "_modified").filter("number IS NOT NULL")
    g = c.groupBy("number").agg(
        F.min_by("company_id", F.struct(F.negative(F.unix_micros("_modified")), "company_id")).alias("company_id"))
    return g.select("number", "company_id")


def _substrings(df: DataFrame, col: str, min_len: int) -> DataFrame:
    n = F.length(F.col(col))
    x = df.withColumn("_s", F.explode(F.sequence(F.lit(1), F.greatest(n - min_len + 1, F.lit(1)))))
    x = x.withColumn("_l", F.explode(F.sequence(F.lit(min_len), F.greatest(n - F.col("_s") + 1, F.lit(min_len)))))
    return x.withColumn("_sub", F.substring(F.col(col), F.col("_s"), F.col("_l"))).drop("_s", "_l")


def match_callers(calls: DataFrame, contacts: DataFrame, min_contains: int = 8) -> DataFrame:
    """Best contact match per call: (call_id, caller, company_id, tier); unmatched calls
    keep null company and tier."""
    owners = newest_owner(contacts)
    c = calls.select("call_id", digits_only("caller").alias("caller"))
    keyed = owners.select(F.explode(F.array(
        F.struct(F.col("number").alias("key"), F.lit(1).alias("tier")),
        F.struct(F.substring("number", 2, 100).alias("key"), F.lit(2).alias("tier")),
        F.struct(F.substring("number", 3, 100).alias("key"), F.lit(3).alias("tier")))).alias("k"), "company_id") \
        .select("k.key", "k.tier", "company_id").filter(F.length("key") > 0)
    t13 = c.join(keyed, c["caller"] == keyed["key"]).select("call_id", "company_id", "tier")
    c4 = c.withColumn("_short", F.substring("caller", 3, 100))
    t4 = c4.join(owners, c4["_short"] == owners["number"]).select("call_id", "company_id", F.lit(4).alias("tier"))
    long_calls = c.filter(F.length("caller") >= min_contains)
    in_caller = _substrings(long_calls, "caller", min_contains) \
        .join(owners, F.col("_sub") == F.col("number")).select("call_id", "company_id")
    in_contact = _substrings(owners.filter(F.length("number") >= min_contains), "number", min_contains) \
        .join(long_calls, F.col("_sub") == F.col("caller")).select("call_id", "company_id")
    t5 = in_caller.unionByName(in_contact).withColumn("tier", F.lit(5))
    cands = t13.unionByName(t4).unionByName(t5)
    best = cands.groupBy("call_id").agg(F.min(F.struct("tier", "company_id")).alias("_b"))
    return c.join(best, "call_id", "left").select("call_id", "caller", F.col("_b.company_id").alias("company_id"),
                                                  F.col("_b.tier").alias("tier"))
