"""Text quality by compression: how much better a dictionary of good texts compresses a text than one of bad texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import per_batch

PIECE_BYTES = 2048
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


class QualityModel(NamedTuple):
    """Two compression dictionaries and the weights that turn compressed sizes into a probability of good quality."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    base_rate: float

    def scorer(self):
        """A function from a text to its score; texts are compressed whole, in pieces that each start from the dictionary."""
        sizes = [_sizer(self.good), _sizer(self.bad)]

        def score(text: str) -> float:
            if not text:
                return self.base_rate
            return float(_probability(_signals(text.encode(), *sizes) @ self.weights))
        return score


def _sizer(content: bytes):
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                        write_dict_id=False).compress
    return lambda pieces: sum(len(compress(piece)) for piece in pieces)


def _pieces(data: bytes) -> list[bytes]:
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _signals(data: bytes, good, bad) -> np.ndarray:
    """The normalised size difference, the compressed share of the text, and terms that bend the curve."""
    pieces = _pieces(data)
    a, b = good(pieces), bad(pieces)
    difference, share = 10 * (b - a) / (a + b), np.log((a + b) / 2 / (len(data) + 8))
    return np.array([1, difference, share, difference * abs(difference), share * share, difference * share])


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4000, seed: int = 7, longest: int = 1 << 15,
                pieces: int = 100 * DICTIONARY_BYTES // PIECE_BYTES) -> QualityModel:
    """Learn from labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    At most ``sample`` rows of each label are used, those with the smallest seeded hash of their
    id, and of these the texts of up to ``longest`` bytes, which bounds what the driver holds. One half of them gives the dictionaries; the other half, which the dictionaries haven't
    seen, calibrates the score. Lines that several texts share say nothing about either label and
    stay out of the dictionaries. Each dictionary learns from at most ``pieces`` pieces of 2 KB, drawn
    at random from its texts: by default a hundred times its own size. With a label missing, every text scores the share of good rows.
    """
    rank = F.xxhash64(F.lit(seed), "doc_id")
    chosen = [labels.where(F.col("quality") == value).select("doc_id", "quality").orderBy(rank, "doc_id").limit(sample)
              for value in (1, 0)]
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .where(F.octet_length("text").between(1, longest)).toPandas())
    rows["order"] = [hash((seed, i)) for i in rows.doc_id.tolist()]
    rows = rows.sort_values(["order", "doc_id"])
    good = rows.quality.to_numpy() == 1
    rate = float(good.mean()) if len(rows) else 0.5
    lines = Counter(line for text in rows.text for line in set(text.split("\n")))
    data, learn = [text.encode() for text in rows.text], np.arange(len(rows)) % 2 == 0
    if min(np.bincount(2 * learn + good, minlength=4)) < 8:
        return QualityModel(b"", b"", np.array([np.log((rate + 1e-3) / (1 - rate + 1e-3)), 0, 0, 0, 0, 0]), rate)
    own = ["\n".join(line for line in text.split("\n") if lines[line] == 1).encode() for text in rows.text]
    dictionaries = [_dictionary([text for text, use in zip(own, learn & (good == value)) if use], seed, pieces) for value in (1, 0)]
    sizes = [_sizer(content) for content in dictionaries]
    x = np.array([_signals(text, *sizes) for text, use in zip(data, ~learn) if use])
    return QualityModel(*dictionaries, _logistic(x, good[~learn]), rate)


def _dictionary(texts: list[bytes], seed: int, most: int) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text)]
    order = np.random.default_rng(seed).permutation(len(pieces))[:most]
    pieces = [pieces[i] for i in order]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge-penalised logistic fit. A Newton step is halved until it lowers the loss: on labels that are almost separable, whole steps diverge."""
    def loss(weights):
        z = x @ weights
        return np.logaddexp(0, z).sum() - z[y].sum() + ridge / 2 * weights @ weights

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = _probability(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        now = loss(weights)
        while slope @ step > 1e-9 and loss(weights - step) > now - 1e-4 * slope @ step:
            step /= 2
        weights -= step
    return weights


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; a text without characters scores the base rate."""
    def start():
        score = model.scorer()

        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array([score(text.as_py()) for text in batch.column("text")], pa.float64())})
        return handle

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(per_batch(start), f"doc_id {dict(texts.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of the table ``documents``, learned from ``labels`` without the held-out fifth of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(f"not ({HELD_OUT})")
    return (quality_scores(documents, fit_quality(documents, labels))
            .selectExpr("doc_id", f"{HELD_OUT} as held_out", "score", "cast(score >= 0.3 as int) as predicted"))


def good_documents(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """``documents`` whose text scores ``least`` or more, all columns unchanged; one without characters is judged by the base rate."""
    def start():
        score = model.scorer()

        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield batch.filter(pa.array([score(text.as_py()) >= least for text in batch.column("text")], pa.bool_()))
        return handle

    return documents.mapInArrow(per_batch(start), documents.schema)
