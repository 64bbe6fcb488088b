"""Compression rules against a plain count, and on repetitive and random text."""

import base64
import random
import re

import pytest

from ledgerline.llm.compression_rules import document_rules, rule_verdicts

DOCS = "doc_id long, text string, n_words string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def counted(text):
    words, lines, seen, dup = WORD.findall(text), text.split("\n"), set(), 0
    for line in lines:
        dup += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


def prose(rng, n):
    """Made-up words of mixed length, as varied as prose."""
    return " ".join("".join(rng.choices("etaoinshrdlucmfwypvbgk", k=rng.randint(1, 9))) for _ in range(n))


def test_counts_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a\n", "\na\na \na", "a b c a b c", "a a a a", "x\x0by\x85z é", "#* $%\n#* $%", "日本 語\n日本 語\n"]
    texts += ["".join(rng.choices(["a", "b", "é", " ", "\n", "\t", "#", "語"], k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "a\na", "clash")]
    got = rule_verdicts(spark.createDataFrame(rows, DOCS)).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((r.doc_id, *[r[c] for c in columns]) for r in got) == sorted((i, *counted(text or "")) for i, text, _ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in got)


def test_bands_reject_repetitive_and_random_text(spark):
    rng = random.Random(6)
    good = {n: prose(rng, n) for n in (60, 300, 3000, 60000)}
    noise = "\n".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(400))
    # No window of three words occurs twice, yet most characters do.
    padded = " ".join(f"{'very-long-repeated-token-' * 3}{i}" for i in range(200))
    rows = [*good.items(), (1, noise), (2, padded), (4, good[3000] + " " + padded * 2)]
    got = {r.doc_id: r for r in rule_verdicts(spark.createDataFrame([(i, t, "") for i, t in rows], DOCS)).collect()}
    assert all(got[n].kept for n in good)
    assert not any(got[n].kept for n in (1, 2, 4)) and not got[1].base_failed and not got[2].base_failed


def test_empty_table_and_whole_table(spark, root):
    assert rule_verdicts(spark.createDataFrame([], DOCS)).count() == 0
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = document_rules(spark, root).filter("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert sum(good) == pytest.approx(len(good), rel=0.01)
