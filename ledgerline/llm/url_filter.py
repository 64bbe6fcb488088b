"""Judge web addresses: rules decide where one fits, boosted trees on features of the address decide the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_BUCKETS = 1024


class Rule(NamedTuple):
    """A verdict (allow or block) for a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        return (F.concat(F.lit("."), "host").endswith("." + self.host)) & F.col("path").startswith(self.path)


# Whole top-level domains and language sections with their exceptions.
SITE_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]

FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_parts": "size(split(host, '[.]'))",
    "depth": "size(filter(split(path, '/'), part -> part <> ''))",
    "digits": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "hyphens": "regexp_count(host, '-')",
    "parameters": "regexp_count(regexp_extract(url, '[?]([^#]*)', 1), '[^&]+')",
    "fragment": "cast(contains(url, '#') as int)",
    "entropy": """aggregate(array_distinct(split(url, '')), 0D, (total, letter) -> total - if(letter = '', 0D,
        (length(url) - length(replace(url, letter, ''))) / length(url)
        * log2((length(url) - length(replace(url, letter, ''))) / length(url))))""",
    "suffix_blocked": None,
    "section_blocked": None,
}


def address_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with host (A-Z in lower case) and path; both are empty for a null url or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract("url", ADDRESS, n), F.lit("")) for n in (1, 2))
    return pages.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn("path", path)


def ruled(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (with host and path) and the longest rule that fits, as rule and ruled; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for own in sorted(rules, key=lambda own: len(own.host + own.path)):
        rule = F.when(own.fits(), own.host + own.path).otherwise(rule)
        verdict = F.when(own.fits(), own.verdict).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("ruled", verdict)


class AddressModel:
    """Boosted trees over ``FEATURES``, learned from addresses with a known verdict in the column ``ruled``.

    At most ``sample`` addresses are used, those with the smallest hash. The suffix features are shares of
    blocked addresses by last host part and by first path part, kept in a fixed number of hash buckets. With
    one verdict only, that one holds for all addresses; without any, all are allowed.
    """

    def __init__(self, labelled: DataFrame, sample: int = 20_000, trees: int = 10, depth: int = 4, seed: int = 3) -> None:
        rows = saved(labelled.where("ruled is not null and url is not null").select("url", "host", "path", "ruled")
                     .orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(sample), "addresses")
        blocked = (F.col("ruled") == "block").cast("double")
        self.shares = {}
        for name, key in (("suffix_blocked", self._suffix()), ("section_blocked", self._section())):
            found = rows.groupBy(key.alias("slot")).agg(F.sum(blocked).alias("blocked"), F.count("*").alias("rows")).collect()
            shares = [0.5] * SUFFIX_BUCKETS
            for row in found:
                shares[row.slot] = (row.blocked + 1) / (row.rows + 2)
            self.shares[name] = (key, F.array(*map(F.lit, shares)))
        verdicts = [row.ruled for row in rows.select("ruled").distinct().collect()]
        self.only = None if len(verdicts) == 2 else (verdicts or ["allow"])[0]
        if self.only is None:
            trained = self._features(rows).withColumn("label", blocked)
            self.model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(trained.select("features", "label"))

    @staticmethod
    def _bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(SUFFIX_BUCKETS)).cast("int")

    def _suffix(self) -> Column:
        return self._bucket(F.substring_index("host", ".", -1))

    def _section(self) -> Column:
        return self._bucket(F.substring_index("path", "/", 2))

    def _features(self, pages: DataFrame) -> DataFrame:
        columns = {name: F.get(self.shares[name][1], self.shares[name][0]) if text is None else F.expr(text).cast("double")
                   for name, text in FEATURES.items()}
        known = pages.withColumn("url", F.coalesce("url", F.lit("")))
        return VectorAssembler(inputCols=list(columns), outputCol="features").transform(known.withColumns(columns))

    def judge(self, pages: DataFrame) -> DataFrame:
        """``pages`` (with host and path) and the column judged: allow or block."""
        if self.only:
            return pages.withColumn("judged", F.lit(self.only))
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        return self.model.transform(self._features(pages)).select(*pages.columns, judged.alias("judged"))


def page_verdicts(spark: SparkSession, sf_dir: str, rules: list[Rule] | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of the table ``pages``; trees learned from the ruled pages judge the others."""
    pages = ruled(address_parts(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")), rules or SITE_RULES)
    return (AddressModel(pages).judge(pages)
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "judged").alias("verdict")))
