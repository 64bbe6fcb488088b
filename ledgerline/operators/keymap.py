"""Key map: a stable integer id per natural key within its source.

Map rows are ``(hash, id, source, key, nk)``: ``nk`` is the natural key text, ``hash``
its SHA-256, ``source`` the lower-cased source, ``id`` 1..n within the source in
ascending hash order, and ``key`` = ``source-id``. Extending the map never renumbers:
new hashes get the source's greatest id plus their rank by hash.

Numbering within a source is a global rank, which a plain ``row_number`` window would
compute in one task per source. Instead hashes are bucketed by their leading hex digits
(uniform, so no bucket is hot), each bucket is ranked on its own, and bucket offsets come
from a running count over the small (source, bucket) count table. The ids are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import KEY_SEPARATOR

MAP_COLUMNS = ["hash", "id", "source", "key", "nk"]


def seed_row(spark: SparkSession) -> DataFrame:
    """The unknown member of every map: hash '0', id 0, source 'default'."""
    return spark.createDataFrame([("0", 0, "default", "0", "0")], "hash string, id bigint, source string, key string, nk string")


def natural_keys(df: DataFrame, source_col: str, id_cols: list[str]) -> DataFrame:
    """Distinct (source, nk, hash) of a batch; rows with a null part are left out."""
    parts = [F.col(source_col)] + [F.col(c).cast("string") for c in id_cols]
    nk = F.concat_ws(KEY_SEPARATOR, *parts)
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull()
    return (df.filter(ok).select(F.lower(F.col(source_col)).alias("source"), nk.alias("nk")).distinct()
            .withColumn("hash", F.sha2("nk", 256)))


def _number(new: DataFrame, base: DataFrame | None, bucket_chars: int) -> DataFrame:
    b = new.withColumn("_bucket", F.substring("hash", 1, bucket_chars))
    counts = b.groupBy("source", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source", "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if base is not None:
        offsets = offsets.join(base, "source", "left").withColumn(
            "_offset", F.col("_offset") + F.coalesce(F.col("_base"), F.lit(0)))
    ranked = b.join(offsets.select("source", "_bucket", "_offset"), ["source", "_bucket"])
    rank = F.row_number().over(Window.partitionBy("source", "_bucket").orderBy("hash"))
    out = ranked.withColumn("id", (F.col("_offset") + rank).cast("bigint"))
    return out.select("hash", "id", "source", F.concat_ws("-", "source", F.col("id").cast("string")).alias("key"), "nk")


def build_key_map(spark: SparkSession, batch: DataFrame, source_col: str, id_cols: list[str],
                  bucket_chars: int = 3) -> DataFrame:
    """A new map over the natural keys of ``batch`` plus the seed row."""
    return seed_row(spark).unionByName(_number(natural_keys(batch, source_col, id_cols), None, bucket_chars))


def extend_key_map(key_map: DataFrame, batch: DataFrame, source_col: str, id_cols: list[str],
                   bucket_chars: int = 3) -> DataFrame:
    """Existing rows unchanged; unseen hashes numbered after their source's greatest id."""
    new = natural_keys(batch, source_col, id_cols).join(key_map.select("hash"), "hash", "left_anti")
    base = key_map.groupBy("source").agg(F.max("id").alias("_base"))
    return key_map.select(*MAP_COLUMNS).unionByName(_number(new, base, bucket_chars))


def lookup_key(df: DataFrame, key_map: DataFrame, source_col: str, id_cols: list[str], name: str) -> DataFrame:
    """Add the map ``key`` of each row's natural key as ``name``; '0' when missing or null."""
    parts = [F.col(source_col)] + [F.col(c).cast("string") for c in id_cols]
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull()
    h = F.when(ok, F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256))
    m = key_map.select(F.col("hash").alias("_h"), F.col("key").alias("_key"))
    x = df.withColumn("_lookup", h).join(m, F.col("_lookup") == F.col("_h"), "left")
    return x.withColumn(name, F.coalesce("_key", F.lit("0"))).drop("_lookup", "_h", "_key")
