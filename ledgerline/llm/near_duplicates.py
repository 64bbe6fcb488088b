"""Groups of near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shared import WordHasher, per_batch, saved, text_pieces, unused_name
from ledgerline.llm.superminhash import band_keys, in_groups, shingle_sets, signatures

# 45 bands of 5 positions miss a pair of similarity 0.75 with a probability of 5 in a million.
BANDS, BAND_ROWS = 45, 5
# What one task compares at once, in shingles; every document counts as at least the second number of them.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 21, 1 << 12
# About so many documents of a large bucket are in all of its blocks.
HUBS = 16


def near_duplicate_groups(documents: DataFrame, percent: int = 75, id_column: str = "doc_id",
                          text_column: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of distinct five-word shingles share at least
    ``percent`` per cent of their union; a component is a set of documents connected by links,
    named by its smallest id, and ``kept`` marks that document.

    * Documents with equal sets form one class first, which goes on as its smallest document.
    * Classes that share a band of their signatures meet in a bucket. Buckets with the same
      members in several bands are searched once.
    * A large bucket is dealt out in blocks of about ``block_shingles``, with a few hubs in each. Documents linked
      through the same hub are done; all others meet the whole bucket, block by block. So the work on a
      group of near copies grows with its size, not with its square.
    * Links are confirmed on the full sets, and only enough of them to connect a bucket are returned.

    A document without words has an empty set and is linked with nothing. Rows that repeat an id
    belong together. A row without an id joins the component of its text, and is kept only if no
    row with an id is in it.
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = saved(source.mapInArrow(per_batch(_fingerprints),
                                     "doc_id long, n_shingles long, low long, high long, bands array<long>"), "prints")
    classes = prints.where("n_shingles > 0").groupBy("low", "high").agg(F.min("doc_id").alias("class_id"))
    members = saved(prints.join(classes, ["low", "high"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"),
                            F.expr("case when doc_id = class_id then bands end").alias("bands")), "members")
    links = _confirmed_links(source, _shared_buckets(members), percent, block_shingles)
    groups = connected_components(links)
    found = (members.join(groups, members.class_id == groups.node, "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, all columns unchanged.

    The one with the smallest id stays. Rows are judged by id and text together, so an id that stands for
    several texts loses only those that repeat another. Of rows equal in both, one stays. Rows without an id all stay.
    """
    row = unused_name(documents, "row_key")
    keyed = documents.withColumn(row, F.expr("case when doc_id is not null then xxhash64(doc_id, text) end"))
    groups = (near_duplicate_groups(keyed, id_column=row).where("doc_id is not null")
              .select(F.col("doc_id").alias(row), "component_id").distinct())
    rows = saved(keyed.where(F.col(row).isNotNull()).groupBy(row, "doc_id").agg(F.count("*").alias("times")).join(groups, row), "rows")
    kept = saved(rows.groupBy("component_id").agg(F.min(F.struct("doc_id", row, "times")).alias("first"))
                 .select(f"first.{row}", "first.times"), "kept")
    dropped = saved(rows.join(kept, row, "left_anti").select(row), "dropped")
    repeated = kept.where("times > 1").select(row)
    left = keyed.join(dropped, row, "left_anti")
    return (left.join(repeated, row, "left_anti")
            .unionByName(left.join(repeated, row, "left_semi").dropDuplicates([row]))
            .select(documents.columns))


def _fingerprints():
    hasher = WordHasher()

    def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batch):
            sets = shingle_sets(data, offsets, hasher)
            filled = [own for own in sets if len(own)]
            bands = iter([band_keys(row, BAND_ROWS).view(np.int64)
                          for group in in_groups(filled) for row in signatures(group, BANDS * BAND_ROWS)])
            prints = np.array([(own.sum(dtype=np.uint64), (own * (own >> np.uint64(7))).sum(dtype=np.uint64))
                               for own in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_shingles": np.array([len(own) for own in sets], np.int64),
                "low": prints[:, 0], "high": prints[:, 1],
                "bands": pa.array([next(bands) if len(own) else None for own in sets], pa.list_(pa.int64()))})
    return handle


def _shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, ids, load, doc_id) for the band buckets with several classes, one of those with equal members.

    A document enters a bucket once, however many rows repeat it; ``load`` counts the shingles of all rows.
    """
    bands = (members.where("bands is not null").groupBy("doc_id")
             .agg(F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES))).alias("load"),
                  F.array_distinct(F.flatten(F.collect_set("bands"))).alias("bands"))
             .select("doc_id", "load", F.explode("bands").alias("bucket")))
    buckets = (bands.groupBy("bucket").agg(F.count("*").alias("ids"), F.sum("load").alias("load"),
                                           F.expr("bit_xor(xxhash64(doc_id))").alias("who"))
               .where("ids > 1").groupBy("ids", "load", "who").agg(F.min("bucket").alias("bucket")))
    return saved(bands.drop("load").join(buckets.drop("who"), "bucket"), "buckets")


def _confirmed_links(source: DataFrame, buckets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that connect every two documents of a bucket which the exact rule connects."""
    blocks = (buckets.withColumn("blocks", F.ceil(F.col("load") / block_shingles).cast("int"))
              .withColumn("home", F.expr("cast(pmod(xxhash64(doc_id, bucket), blocks) as int)"))
              .withColumn("hub", F.expr(f"blocks > 1 and pmod(xxhash64(bucket, doc_id), ids) < {HUBS}"))
              .withColumn("i", F.explode(F.expr("if(hub, sequence(0, blocks - 1), array(home))")))
              .select("doc_id", "bucket", "i", F.lit(0).alias("j"), "hub", F.expr("blocks > 1 and i = home").alias("report")))
    found = saved(_searched(source, blocks, percent), "found")
    others = saved(_unsettled(found.where("bucket is not null"), block_shingles), "unsettled")
    return found.where("bucket is null").select("a", "b").union(_searched(source, others, percent).select("a", "b"))


def _unsettled(reports: DataFrame, block_shingles: int) -> DataFrame:
    """The meetings still needed in large buckets: documents outside the largest linked group with all of the bucket."""
    groups = reports.groupBy("bucket", "hub").agg(F.sum("load").alias("load"))
    largest = (groups.groupBy("bucket").agg(F.sum("load").alias("whole"), F.max(F.expr("if(hub is null, null, struct(load, hub))")).alias("top"))
               .select("bucket", F.col("top.hub").alias("top"), F.coalesce("top.load", F.lit(0)).alias("linked"), "whole")
               .where("whole > linked")
               .select("bucket", "top", F.ceil(F.col("linked") / block_shingles).cast("int").alias("inner"),
                       F.ceil((F.col("whole") - F.col("linked")) / block_shingles).cast("int").alias("outer")))
    return (reports.select(F.col("a").alias("doc_id"), "bucket", "hub").join(largest, "bucket")
            .withColumn("linked", F.expr("coalesce(hub = top, false)"))
            .withColumn("own", F.expr("cast(pmod(xxhash64(doc_id, bucket), if(linked, inner, outer)) as int)"))
            .withColumn("meeting", F.explode(F.expr("""
                if(linked, transform(sequence(0, outer - 1), other -> struct(-1 - own as i, other as j)),
                   concat(transform(sequence(0, outer - 1), other -> struct(least(own, other) as i, greatest(own, other) as j)),
                          transform(filter(sequence(-inner, 0), other -> other < 0), other -> struct(other as i, own as j))))""")))
            .select("doc_id", "bucket", "meeting.i", "meeting.j", F.lit(False).alias("hub"), F.lit(False).alias("report")))


def _searched(source: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each block (bucket, i, j), and a row (a, bucket, hub, load) for each document to report.

    The hub is the smallest one that the document is linked with inside the block, null if there is none.
    """
    wanted = saved(blocks.select("doc_id").distinct(), "candidates")
    sets = (source.join(wanted, "doc_id", "left_semi")
            .mapInArrow(per_batch(_elements), "doc_id long, elements array<long>"))

    def search(table: pa.Table) -> pa.Table:
        column = table.column("elements").combine_chunks()
        ids, lengths = table.column("doc_id").to_numpy(), np.diff(column.offsets.to_numpy())
        pairs = linked_pairs(column.flatten().to_numpy(), lengths, percent)
        links = [(a, b, None, None, None) for a, b in ids[pairs].tolist()]
        reports = linked_hubs(ids, lengths, pairs, *(table.column(name).to_numpy() for name in ("hub", "report")))
        bucket = table.column("bucket")[0].as_py()
        rows = links + [(own, None, bucket, hub, load) for own, (hub, load) in reports.items()]
        return pa.table([pa.array(values, pa.int64()) for values in (zip(*rows) if rows else [[]] * 5)],
                        ["a", "b", "bucket", "hub", "load"])

    return (blocks.join(sets, "doc_id").groupBy("bucket", "i", "j")
            .applyInArrow(search, "a long, b long, bucket long, hub long, load long"))


def linked_hubs(ids: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, hub: np.ndarray,
                report: np.ndarray) -> dict[int, tuple[int | None, int]]:
    """Smallest linked hub and load of each id to report; an id whose sets have different hubs has none."""
    if not report.any():
        return {}
    group = list(range(len(ids)))
    for a, b in pairs.tolist():
        group[b] = group[a]
    lowest: dict[int, int] = {}
    for at in np.flatnonzero(hub).tolist():
        lowest[group[at]] = min(int(ids[at]), lowest.get(group[at], int(ids[at])))
    found: dict[int, tuple[int | None, int]] = {}
    for at in np.flatnonzero(report).tolist():
        own, near, load = int(ids[at]), lowest.get(group[at]), max(int(lengths[at]), LEAST_SHINGLES)
        before = found.get(own, (near, 0))
        found[own] = (near if near == before[0] else None, before[1] + load)
    return found


def _elements():
    hasher = WordHasher()

    def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_pieces(batch):
            sets = [own.view(np.int64) for own in shingle_sets(data, offsets, hasher)]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "elements": pa.array(sets, pa.list_(pa.int64()))})
    return handle


def linked_pairs(elements: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of set numbers that connect all sets linked by the rule: a spanning forest, found breadth first.

    ``elements`` holds the sets one after the other. Each set is compared at once with all sets not reached so far.
    """
    codes = np.unique(elements, return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(lengths)))
    left = np.arange(len(lengths))
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    held, pairs = codes, []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, drop = [int(left[0])], np.arange(len(left)) == 0
        else:
            now = queue.pop()
            own = codes[starts[now]:starts[now + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[held], np.concatenate(([0], np.cumsum(lengths[left])[:-1])), dtype=np.int64)
            marked[own] = False
            drop = 100 * shared >= percent * (lengths[left] + len(own) - shared)
            pairs += [(now, other) for other in left[drop].tolist()]
            queue += left[drop].tolist()
        if drop.any():
            held = held[np.repeat(~drop, lengths[left])]
            left = left[~drop]
    return np.array(pairs, np.int64).reshape(-1, 2)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
