"""Language of texts and of their parts: scripts narrow the candidates, word scores and a switching penalty decide."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import per_batch, text_pieces, word_spans

HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"
SWITCH_PENALTY = 12.0
FOREIGN_SCRIPT = 30.0
_BUCKETS = 1 << 16

# First bytes of UTF-8 characters by script: each row is (first, last, script number).
SCRIPT_BYTES = [(0x41, 0x5A, 0), (0x61, 0x7A, 0), (0xC3, 0xC9, 0), (0xCE, 0xCF, 1), (0xD0, 0xD4, 2), (0xD6, 0xD7, 3),
                (0xD8, 0xDB, 4), (0xE0, 0xE0, 5), (0xE1, 0xE1, 6), (0xE3, 0xE3, 7), (0xE4, 0xE9, 8), (0xEA, 0xED, 9)]
_SCRIPTS = np.zeros(256, np.uint16)
for _first, _last, _number in SCRIPT_BYTES:
    _SCRIPTS[_first:_last + 1] = 1 << _number
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32


class LanguageModel(NamedTuple):
    """Learned languages, the log probability of each letter group in each, and the scripts each is written in."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row for each word with its log probability in each language, less a fine for a script not used there."""
        groups, result = _letter_groups(data), np.empty((len(starts), len(self.names)))
        used = np.bitwise_or.reduceat(_SCRIPTS[data], starts) if len(starts) else np.zeros(0, np.uint16)
        for k in range(len(self.names)):
            sums = np.concatenate(([0.0], np.cumsum(self.scores[k][groups], dtype=np.float64)))
            result[:, k] = sums[ends] - sums[starts]
        foreign = (used[:, None] & ~self.scripts[None, :]) != 0
        foreign &= ~foreign.all(axis=1, keepdims=True)
        return result - FOREIGN_SCRIPT * foreign


def _letter_groups(data: np.ndarray) -> np.ndarray:
    """A bucket number for each byte with the two before it."""
    codes = _FOLDED[data]
    codes[codes < 0x41] = 0x20
    padded = np.concatenate(([0x20, 0x20], codes)).astype(np.uint32)
    return ((padded[:-2] * 0x9E37 + padded[1:-1] * 0x79B1 + padded[2:] * 0x85EB) >> np.uint32(3)) % _BUCKETS


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter group (``bucket``) occurs per language; the scripts are counted in the buckets after them."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            own = counts.setdefault(lang, np.zeros(_BUCKETS + 10, np.int64))
            own[:_BUCKETS] += np.bincount(_letter_groups(data), minlength=_BUCKETS)
            own[_BUCKETS:] += [np.count_nonzero(_SCRIPTS[data] == 1 << n) for n in range(10)]
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at, "n": own[at]})


def fit_languages(documents: DataFrame, sample: int = 2000, seed: int = 5) -> LanguageModel:
    """Learn every language named in the column ``lang``, from at most ``sample`` texts of each.

    The sample takes the documents with the smallest seeded hash of their id. Rows without a text or language are left out.
    Letters are counted where the texts are; only the counts, of fixed size for each language, come to the driver.
    """
    known = documents.where("lang is not null and text is not null and text <> ''")
    # A share of each language's ids that holds about three samples is cut off first, so few rows are left to rank.
    seeded, sizes = F.xxhash64(F.lit(seed), "doc_id"), documents.where("lang is not null").groupBy("lang").agg(F.count("*").alias("size"))
    low = F.pmod(seeded, F.lit(1 << 40)) < F.lit(3.0 * sample * (1 << 40)) / F.col("size")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod(seeded, F.lit(1 << 40)), "doc_id"))
    chosen = (known.select("doc_id", "lang").join(sizes, "lang").where(low).withColumn("place", place)
              .where(F.col("place") <= sample).select("doc_id", "lang").distinct())
    counts = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")
              .mapInArrow(_letter_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts.lang.unique())
    table = np.zeros((len(names), _BUCKETS + 10), np.int64)
    table[np.searchsorted(names, counts.lang) if names else [], counts.bucket.to_numpy(np.int64)] = counts.n
    groups, seen = table[:, :_BUCKETS], table[:, _BUCKETS:]
    scores = np.log((groups + 0.1) / (groups.sum(axis=1, keepdims=True) + 0.1 * _BUCKETS)).astype(np.float32)
    scripts = ((seen > 0.01 * seen.sum(axis=1, keepdims=True)) << np.arange(10)).sum(axis=1).astype(np.uint16)
    return LanguageModel(names, scores, scripts)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of each word with the highest total score, less ``penalty`` for each switch (Viterbi)."""
    states = range(scores.shape[1])
    total, came = [0.0] * len(states), []
    for row in scores.tolist():
        best = max(states, key=total.__getitem__)
        floor = total[best] - penalty
        came.append([k if total[k] >= floor else best for k in states])
        total = [(value if value >= floor else floor) + own for value, own in zip(total, row)]
    at, path = max(states, key=total.__getitem__), []
    for back in reversed(came):
        path.append(at)
        at = back[at]
    return np.array(path[::-1], np.int64)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best path of every text; ``first`` has the number of each text's first word, and the end.

    Most texts have one language throughout: no run of words then gains as much as half the penalty
    from another language (n runs take at least n - 1 switches). Running sums find these at once, and
    only the others take the search word by word.
    """
    labels = np.zeros(len(scores), np.int64)
    filled = np.flatnonzero(first[1:] > first[:-1])
    if not len(filled) or scores.shape[1] < 2:
        return labels
    starts, text = first[filled], np.repeat(np.arange(len(filled)), np.diff(first)[filled])
    main = np.add.reduceat(scores, starts, axis=0).argmax(axis=1)
    labels[:] = main[text]
    own, far = scores[np.arange(len(scores)), labels], 1e7 * text
    gains = np.zeros(len(filled))
    for k in range(scores.shape[1]):
        more = scores[:, k] - own
        sums = np.cumsum(more)
        gains = np.maximum(gains, np.maximum.reduceat(sums - far - np.minimum.accumulate(sums - more - far), starts))
    for i in np.flatnonzero(gains >= penalty / 2 - 1e-3).tolist():
        low, high = first[filled[i]], first[filled[i] + 1]
        labels[low:high] = best_path(scores[low:high], penalty)
    return labels


def _labelled(model: LanguageModel, penalty: float, result):
    """Worker function that labels the words of each batch and passes them to ``result``."""
    def start():
        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_pieces(batch):
                starts, ends, first = word_spans(data, offsets)
                letters = np.concatenate(([0], np.cumsum(_SCRIPTS[data] != 0)))
                labels = label_words(model.word_scores(data, starts, ends), first, penalty)
                yield result(rows, labels, letters[ends] - letters[starts], first)
        return handle
    return per_batch(start)


def language_spans(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Runs of words in one language: doc_id, first_word, n_words and lang; a text without words has none."""
    def spans(rows, labels, letters, first):
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        begins = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])))[:len(labels)])
        return pa.record_batch({
            "doc_id": rows.column("doc_id").take(pa.array(text[begins])), "first_word": begins - first[text[begins]],
            "n_words": np.diff(np.append(begins, len(labels))), "lang": pa.array(model.names).take(pa.array(labels[begins]))})

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(_labelled(model, penalty, spans),
                            f"doc_id {dict(texts.dtypes)['doc_id']}, first_word long, n_words long, lang string")


def main_languages(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred and score: the language with most letters in a whole text, and its share of the letters.

    A null text or one without letters gives ``und`` with a score of 0, and so does a model without languages.
    """
    def choose(rows, labels, letters, first):
        size, texts = max(len(model.names), 1), len(first) - 1
        text = np.repeat(np.arange(texts), np.diff(first))
        shares = np.bincount(text * size + labels, letters, texts * size).reshape(texts, size)
        total, best = shares.sum(axis=1), shares.argmax(axis=1)
        known = [any(map(str.isalpha, value.as_py() or "")) for value in rows.column("text")]
        known = np.array(known, bool) & bool(model.names)
        names = [model.names[k] if is_known else "und" for k, is_known in zip(best.tolist(), known.tolist())]
        return pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": names,
                                "score": np.where(known, shares.max(axis=1) / np.maximum(total, 1), 0.0)})

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(_labelled(model, penalty, choose),
                            f"doc_id {dict(texts.dtypes)['doc_id']}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of the table ``documents``, learned from the two thirds of it that aren't held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = main_languages(documents, fit_languages(documents.where(f"not ({HELD_OUT})")))
    return found.selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")
