"""Text rules by compression: repetitive text shrinks far more than prose of its length, random text hardly at all."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.shared import WordHasher, mixed, per_batch, text_pieces, word_spans

LEVEL = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Band(NamedTuple):
    """Texts of up to ``n_bytes`` bytes compress to between ``lowest`` and ``highest`` of their size."""

    n_bytes: float
    lowest: float
    highest: float


# Prose compresses to about 0.6 of its size at 500 bytes, 0.5 at 2 KB, 0.42 at 16 KB and 0.35 at 1 MB. The limits
# lie at about half of that and at what text with six or more random bits a byte reaches.
BANDS = (Band(1 << 9, 0.30, 0.95), Band(1 << 11, 0.25, 0.85), Band(1 << 14, 0.21, 0.78), Band(1 << 20, 0.17, 0.75),
         Band(float("inf"), 0.12, 0.75))


def outside(n_bytes: np.ndarray, compressed: np.ndarray, bands: tuple[Band, ...] = BANDS) -> np.ndarray:
    """Whether each compressed size lies outside the band for its length; an empty text never does."""
    limits = np.array(bands)
    own = limits[np.searchsorted(limits[:, 0], n_bytes)]
    ratio = compressed / np.maximum(n_bytes, 1)
    return (n_bytes > 0) & ((ratio < own[:, 1]) | (ratio > own[:, 2]))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def word_measures(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text in ``data``."""
    starts, ends, first = word_spans(data, offsets)
    texts = np.arange(len(offsets) - 1)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
    line_text = np.repeat(texts, np.diff(np.searchsorted(breaks, offsets)) + 1)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = line_text[filled]
    lines = hasher(data, line_starts[filled], line_ends[filled], fold_case=False)
    again = np.ones(len(lines), bool)
    again[np.unique(mixed(lines + mixed(line_text.astype(np.uint64))), return_index=True)[1]] = False

    words = hasher(data, starts, ends, fold_case=False)
    word_text = np.repeat(texts, np.diff(first))
    at = np.flatnonzero(word_text[:-2] == word_text[2:])
    windows = mixed(mixed(mixed(words[at] + word_text[at].astype(np.uint64)) + words[at + 1]) + words[at + 2])
    _, number, count = np.unique(windows, return_inverse=True, return_counts=True)
    at = at[count[number] > 1]
    repeated = np.zeros(len(words), bool)
    for step in range(3):
        repeated[at + step] = True

    return {"n_words": np.diff(first), "word_chars": _sums(characters[ends] - characters[starts], first),
            "n_symbols": _sums(_IS_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(line_text[again], minlength=len(texts)).astype(np.int64),
            "n_repeat_words": _sums(repeated, first)}


def rule_verdicts(documents: DataFrame, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = 4096,
                  most_outside: float = 0.3) -> DataFrame:
    """One row per document with its word counts, compression ratio and verdict.

    A word is a run of characters other than ASCII white space. word_chars counts the characters in words,
    n_symbols those of ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words the
    words in three-word windows that occur twice or more, the first time included. base_failed: fewer than 50 words,
    or over half of them repeated.

    ratio is the compressed share of the whole text. ``kept`` is false if the base rules fail, if the ratio is
    outside the band for the text's length, or if fixed chunks of ``chunk_bytes`` that are outside theirs hold more
    than ``most_outside`` of the text (outside_share), so that a repetitive half doesn't hide behind a good one.

    A null or empty text has no words and fails. Repeated rows each get their row. Memory grows with the longest text.
    """
    def start():
        compressor, hasher = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False), WordHasher()

        def size(piece: np.ndarray) -> int:
            return len(compressor.compress(piece))

        def outside_bytes(text: np.ndarray) -> int:
            chunks = [text[i:i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
            lengths = np.array([len(chunk) for chunk in chunks], np.int64)
            return int(lengths[outside(lengths, np.array([size(chunk) for chunk in chunks]), bands)].sum()) if chunks else 0

        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_pieces(batch):
                measures, lengths = word_measures(data, offsets, hasher), np.diff(offsets)
                texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                sizes = np.array([size(text) if len(text) else 0 for text in texts])
                share = np.array([outside_bytes(text) for text in texts]) / np.maximum(lengths, 1)
                failed = (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])
                yield pa.record_batch({"doc_id": rows.column("doc_id"), **measures, "base_failed": failed,
                                       "kept": ~(failed | outside(lengths, sizes, bands) | (share > most_outside)),
                                       "ratio": sizes / np.maximum(lengths, 1), "outside_share": share})
        return handle

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(per_batch(start), f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, word_chars long, "
                            "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
                            "ratio double, outside_share double")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the table ``documents``."""
    return rule_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
