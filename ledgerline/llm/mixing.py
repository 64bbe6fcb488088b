"""Mix sources to target weights: equal blocks of words are apportioned to sources and shards, then drawn in seeded order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 500


def cyclic_weights(*weights: float) -> Column:
    """Weights given in turn to the sources in code point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))


def apportion(parties: DataFrame, votes: str, seats: str, within: str | None = None) -> DataFrame:
    """``parties`` with a column ``quota``: whole seats by the highest quotients votes / 1, votes / 3, votes / 5 (Sainte-Laguë).

    ``seats`` names the column with the number of seats to give out, equal in all rows; with
    ``within``, each value of that column is a house of its own. Only the last few quotients of
    each party are ranked: the final divisor is known to within half a seat for each party, which
    settles all seats before. Ties go to the smaller ``party``. A party without votes gets no seat.
    """
    house = F.col(within) if within else F.lit(0)
    whole = Window.partitionBy(house)
    parts, total = F.count("*").over(whole), F.sum(votes).over(whole)

    def seats_at(most: Column) -> Column:
        return F.when(total > 0, F.greatest(F.floor(F.col(votes) * most / total + 0.5), F.lit(0))).otherwise(0).cast("long")

    bounds = (parties.withColumn("least", seats_at(F.greatest(F.col(seats) - parts / 2 - 1, F.lit(0))))
              .withColumn("most", F.when(F.col(votes) > 0, seats_at(F.col(seats) + parts / 2 + 1) + 1).otherwise(F.lit(0)))
              .withColumn("open", F.col(seats) - F.sum("least").over(whole)))
    quotients = (bounds.where("most > least").withColumn("k", F.explode(F.expr("sequence(least, most - 1)")))
                 .withColumn("place", F.row_number().over(whole.orderBy((F.col(votes) / (2 * F.col("k") + 1)).desc(), "party"))))
    won = quotients.where("place <= open").groupBy("party").agg(F.count("*").alias("won"))
    return (bounds.join(won, "party", "left").withColumn("quota", F.col("least") + F.coalesce("won", F.lit(0)))
            .drop("least", "most", "open", "won"))


def source_targets(totals: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """``totals`` (source, source_size, weight) with the column target.

    Targets share ``share`` times all words by weight. A target stops at ``most_repeats`` times its
    source's size, and the excess is shared by weight again. The sources that stop are those with
    the least size for their weight, so one pass in that order finds the common level.
    """
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    limits = totals.withColumn("cap", most_repeats * F.col("source_size")).withColumn("room", F.col("cap") / F.col("weight"))
    levels = (limits.withColumn("used", F.sum("cap").over(by_room) - F.col("cap"))
              .withColumn("rest", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("words", share * F.sum("source_size").over(Window.partitionBy(F.lit(0))))
              .withColumn("level", (F.col("words") - F.col("used")) / F.col("rest")))
    level = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(Window.partitionBy(F.lit(0)))
    return (levels.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).cast("double"))
            .select("source", "source_size", "weight", "target"))


def mix_sources(documents: DataFrame, weight: Column, share: float = 1.5, most_repeats: float = 2, seed: int = 11,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, size (words), source_size, target (words of its source) and taken (words in the mix).

    ``weight`` is an expression over the table of sources. The mix has ``share`` times the words of
    all documents. Blocks of ``block_words`` words are apportioned to sources by their targets and
    to the shards of a source by their sizes. A shard lines its documents up in seeded order and
    gives its quota from the start of the line, over and over: no document is taken more than
    ``most_repeats`` times, and all but the one at the end of the line a whole number of times.

    A null source is a source of its own. Documents without words take no part (size and taken 0).
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                   .cast("long").alias("size")), "sizes")
    totals = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "totals")
    sources = source_targets(totals.withColumn("weight", weight.cast("double")), share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    numbered = (sources.join(totals.select(F.col("source").alias("own"), "documents"), F.expr("source <=> own")).drop("own")
                .withColumn("party", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                .withColumn("blocks", blocks))
    quotas = saved(apportion(numbered, "target", "blocks")
                   .select("source", "source_size", "target", F.col("party").alias("number"), F.col("quota").alias("blocks"),
                           F.ceil(F.col("documents") / SHARD_DOCUMENTS).alias("shards")), "quotas")
    dealt = (sized.join(quotas.withColumnRenamed("source", "own"), F.expr("source <=> own")).drop("own", "source")
             .withColumn("order", order)
             .withColumn("party", F.struct("number", F.expr("pmod(xxhash64(order), shards)").alias("shard"))))
    shards = (dealt.groupBy("party").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
              .withColumn("number", F.col("party.number")))
    given = (apportion(shards, "words", "blocks", within="number")
             .select("party", "words", F.least(F.col("quota") * block_words, (most_repeats * F.col("words")).cast("long"))
                     .alias("given")))
    before = F.sum("size").over(Window.partitionBy("party").orderBy("order", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds, rest = F.expr("given div greatest(words, 1)"), F.expr("given % greatest(words, 1)")
    return (dealt.join(given, "party").withColumn("before", before)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * rounds + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
                    .cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, weight: Column, **options) -> DataFrame:
    """``documents`` as often as the mix takes them, all columns unchanged.

    The document at the end of a shard's line counts as taken if at least half of it is. Rows that
    repeat an id share what these rows take. A document without words or without an id stays once.
    """
    copies = unused_name(documents, "copies_taken")
    taken = (mix_sources(documents, weight, **options).where("doc_id is not null and size > 0").groupBy("doc_id")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(copies)))
    return (documents.join(taken, "doc_id", "left")
            .withColumn(copies, F.coalesce(copies, F.lit(1)))
            .where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(documents.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table ``documents`` mixed with the weights 3, 1 and 2 in turn."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), cyclic_weights(3, 1, 2))
