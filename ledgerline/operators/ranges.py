"""Joining values to ranges, and adding up what lies in each range, without comparing all pairs.

Values are cut into bins that each hold about the same number of rows, so that dense regions get narrow bins. A range
meets only the bins that it overlaps.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_splits(values: DataFrame, column: str, bins: int) -> list[float]:
    """Borders of ``bins`` bins with about equally many rows; a very frequent value may leave fewer."""
    inner = values.select(F.col(column).cast("double").alias("v")).approxQuantile("v", [i / bins for i in range(1, bins)], 0.2 / bins)
    return [float("-inf"), *sorted(set(inner) or {0.0}), float("inf")]


def with_bin(frame: DataFrame, value: Column, splits: list[float], name: str) -> DataFrame:
    """``frame`` with the number of the bin that holds ``value``; nulls share a bin of their own."""
    binned = Bucketizer(splits=splits, inputCol="_value", outputCol="_bin", handleInvalid="keep").transform(
        frame.withColumn("_value", value.cast("double")))
    return binned.withColumn(name, F.col("_bin").cast("int")).drop("_value", "_bin")


def join_range(facts: DataFrame, bands: DataFrame, value_col: str, low_col: str, high_col: str, bins: int = 256) -> DataFrame:
    """Left join of values to the [low, high] bands that hold them; bands may overlap.

    The join has an equality key, the bin, so it is a hash or merge join whatever the sizes. A band is repeated for
    every bin that it overlaps.
    """
    splits = quantile_splits(facts, value_col, bins)
    spread = with_bin(with_bin(bands.filter(F.col(low_col) <= F.col(high_col)), F.col(low_col), splits, "_low_bin"),
                      F.col(high_col), splits, "_high_bin")
    spread = spread.withColumn("_band_bin", F.explode(F.sequence("_low_bin", "_high_bin"))).drop("_low_bin", "_high_bin")
    found = with_bin(facts, F.col(value_col), splits, "_fact_bin")
    return found.join(spread, (F.col("_fact_bin") == F.col("_band_bin")) & F.col(value_col).between(F.col(low_col), F.col(high_col)),
                      "left").drop("_fact_bin", "_band_bin")


def sum_in_bands(facts: DataFrame, bands: DataFrame, key: str, value_col: str, low_col: str, high_col: str,
                 measures: list[str], bins: int = 1024) -> DataFrame:
    """Per band (``key``) the sums of ``measures`` over the facts whose value lies in [low, high]; bands without facts are absent.

    Bins that lie wholly inside a band add their total; single facts are compared in its first and last bin only.
    So wide bands over many facts cost no more than narrow ones.
    """
    splits = quantile_splits(facts, value_col, bins)
    binned = with_bin(facts, F.col(value_col), splits, "_fact_bin")
    placed = with_bin(with_bin(bands.filter(F.col(low_col) <= F.col(high_col)).select(key, low_col, high_col), F.col(low_col), splits, "_low_bin"),
                      F.col(high_col), splits, "_high_bin")
    totals = binned.groupBy("_fact_bin").agg(*[F.sum(m).alias(m) for m in measures])
    inner = (placed.filter("_high_bin - _low_bin > 1")
             .select(key, F.explode(F.sequence(F.col("_low_bin") + 1, F.col("_high_bin") - 1)).alias("_fact_bin"))
             .join(totals, "_fact_bin"))
    edges = (placed.select(key, low_col, high_col, F.explode(F.array_distinct(F.array("_low_bin", "_high_bin"))).alias("_band_bin"))
             .join(binned.select("_fact_bin", F.col(value_col).alias("_value"), *measures),
                   (F.col("_fact_bin") == F.col("_band_bin")) & F.col("_value").between(F.col(low_col), F.col(high_col))))
    return inner.select(key, *measures).unionByName(edges.select(key, *measures)).groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
