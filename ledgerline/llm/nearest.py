"""Exact nearest vectors by inner product, with coarse-to-fine bounds from segment means and deviations.

A vector cut into segments keeps each segment's mean and the length of what deviates from it. From these
follows the least distance that two vectors can have, and so their highest inner product. Few segments
dismiss most pairs cheaply, more segments dismiss more, and only the survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
LEVELS = (1, 4, 16)
QUERY_ROWS, CANDIDATE_ROWS, CHUNK_ROWS = 4096, 8192, 512


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted segment means and deviations; the product of two vectors' rows is at least their inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [part.mean(axis=1) for part in parts]
    spread = [np.linalg.norm(part - mean[:, None], axis=1) for part, mean in zip(parts, means)]
    return np.column_stack([mean * np.sqrt(part.shape[1]) for part, mean in zip(parts, means)] + spread)


def highest_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row id and score of each query's ``k`` highest inner products, ties to the smaller row id.

    ``row_ids`` must ascend: a later row then has to beat the k-th score so far, which makes that score the bound.
    """
    own = [segment_statistics(queries, n) for n in LEVELS]
    others = [segment_statistics(rows, n) for n in LEVELS]
    bar = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for start in range(0, len(rows), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        asked, offered = np.arange(len(queries)), np.arange(start, min(start + CHUNK_ROWS, len(rows)))
        for a, b in zip(own, others):
            bounds = a[asked] @ b[offered].T
            open_pairs = bounds * (1 + 1e-9) + 1e-6 > bar[asked, None]
            asked, offered = asked[open_pairs.any(axis=1)], offered[open_pairs.any(axis=0)]
            if not len(asked):
                break
        else:
            scores = queries[asked] @ rows[offered].T
            at, to = np.nonzero((scores > bar[asked, None]) & (query_ids[asked, None] != row_ids[None, offered]))
            number = np.concatenate((best[0], asked[at]))
            found = np.concatenate((best[1], row_ids[offered[to]]))
            score = np.concatenate((best[2], scores[at, to]))
            order = np.lexsort((found, -score, number))
            number, found, score = number[order], found[order], score[order]
            place = np.arange(len(number)) - np.searchsorted(number, number)
            kept = place < k
            best = number[kept], found[kept], score[kept]
            last = place == k - 1
            bar[number[last]] = score[last]
    return best


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: for each query row the ``k`` other rows with the highest scores.

    ``vectors`` has vec_id and embedding; the SQL condition ``is_query`` selects the queries. Components count as
    floor(64 * x), and the score is their integer inner product. Queries in blocks meet candidates in blocks, each
    pair of blocks in a task of its own, and each task keeps k rows for a query.

    Vectors that are null or empty, or hold a null or non-finite component, take no part; vectors of different
    lengths aren't compared. Of rows that repeat an id, the one with the smallest vector counts.
    """
    rows = (vectors.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x)"
                          " or abs(x) = double('infinity'))")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries")).first()
    blocks, stripes = (max(1, -(-n // most)) for n, most in ((counts.queries, QUERY_ROWS), (counts.rows, CANDIDATE_ROWS)))
    asked = (rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))))
    offered = (rows.withColumn("stripe", F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def table(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = side.column("vec_id").to_numpy()
        values = side.column("embedding").combine_chunks().flatten().to_numpy()
        order = np.argsort(ids)
        return np.floor(SCALE * values).reshape(len(ids), -1)[order], ids[order]

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        (own, own_ids), (others, other_ids) = table(queries), table(candidates)
        number, found, score = highest_products(own, own_ids, others, other_ids, k)
        return pa.table({"query_id": own_ids[number], "vec_id": found, "score": score.astype(np.int64)})

    keys = ["length", "block", "stripe"]
    found = (asked.groupBy(*keys).cogroup(offered.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth id in the table ``embeddings``."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
