"""Text operators against brute-force versions and exact libraries, with odd rows."""

import itertools
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import benchmark_leaks, without_leaks
from ledgerline.llm.languages import best_path, fit_languages, label_words, language_spans, main_languages
from ledgerline.llm.main_text import main_text, page_texts
from ledgerline.llm.mixing import apportion, cyclic_weights, mix_sources, mixed_documents
from ledgerline.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from ledgerline.llm.nearest import nearest_vectors
from ledgerline.llm.quality import _logistic, fit_quality, quality_scores
from ledgerline.llm.superminhash import signatures
from ledgerline.llm.token_counts import Transducer, Vocabulary, count_text, token_counts
from ledgerline.llm.training_order import permuted, write_training_order
from ledgerline.llm.url_filter import AddressModel, Rule, address_parts, ruled

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text in texts], DOCS)


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "Beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota"]) + str(rng.randint(0, 9))
                    for _ in range(n))


@needs_model
def test_token_counts_equal_the_library():
    rng, machine = random.Random(1), Transducer(Vocabulary.read(MODEL))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    parts = ["th", "he", "in", " ", "  ", "er", "...", "$$$", "\n", "aaaa", "00", "é", "日本", "▁", "\x00", "<s>"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(3000))]
    for text in texts:
        want = len(model.encode(text))
        assert count_text(text, machine) == count_text(text, machine, chunk=rng.randint(1, 9)) == want, text


@needs_model
def test_token_count_rows(spark):
    got = token_counts(documents(spark, [(1, None), (2, ""), (3, "é " * 9000), (3, "a")]), MODEL).collect()
    assert sorted((r.doc_id, r.n_bytes, r.over_limit) for r in got) == [(1, 0, False), (2, 0, False), (3, 1, False), (3, 27000, True)]
    assert token_counts(documents(spark, [(1, "a")]).limit(0), MODEL).count() == 0


def test_questions_are_found_with_a_word_more_or_less_and_tables_left_alone(spark):
    question = ("If Maria buys 12 boxes with 30 pencils each and gives 45 pencils to her brother before the lesson starts, "
                "how many pencils does she still have left over?")
    words = question.split(" ")
    numbers = " ".join(str(n * 7 + 3) for n in range(20)) + " is the list from which you take the largest and the smallest value"
    items = spark.createDataFrame([(1, question), (2, numbers)], "item_id long, text string")
    texts = ["Note. " + " ".join([*words[:13], "quickly", *words[13:]]), " ".join(words[:13] + words[14:]),
             " ".join([*words[:13], "sells", *words[14:]]).replace("12", "15").replace("Maria", "Ahmed"),
             " ".join(str(n * 11 + 5) for n in range(30)), "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24", numbers]
    got = benchmark_leaks(documents(spark, enumerate(texts)), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (1, 1), (2, 1), (5, 2)]


def test_texts_without_letters_have_no_language(spark):
    rng = random.Random(8)
    known = documents(spark, [(i, sentence(rng, 40)) for i in range(20)])
    model = fit_languages(known)
    signs = ["×", "。", "؟", "٣٤٥", "३४", "12 + 3", "", None]
    got = main_languages(documents(spark, [*enumerate(signs), (50, "٣ alpha")]), model).collect()
    assert {r.doc_id: (r.lang_pred, r.score > 0) for r in got} == {**{i: ("und", False) for i in range(len(signs))}, 50: ("en", True)}
    assert fit_languages(known.limit(0)).names == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(1, 1 << 63, 1500, dtype=np.uint64)
    a, b, one = signatures([np.sort(pool[:1000]), np.sort(pool[250:1250]), pool[:1]], 256)
    assert abs((a == b).mean() - 0.6) < 0.1 and np.isfinite(one).all() and len(set(np.floor(one))) == 256


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for _ in range(25):
        base = sentence(rng, rng.randint(1, 60)).split(" ")
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randint(0, 99))
            texts.append(" ".join(copy))
    rows = [*enumerate(texts, 10), (1, None), (2, ""), (3, " \n"), (4, texts[0].upper()), (4, texts[0].upper())]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    docs = documents(spark, rows)
    got = near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(got) == len(rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_in_small_blocks(spark):
    rng, rows = random.Random(5), []
    start = sentence(rng, 80).split(" ")
    for i in range(160):  # each text differs from the one before in a word, so the ends of the chain have nothing in common
        start[i % 80] = f"other{i}"
        rows.append((i, " ".join(start)))
    page = sentence(rng, 80)
    rows += [(i, f"{page} {sentence(rng, 3 + 27 * (i % 5 == 0))}") for i in range(200, 300)]  # some are too long to be linked
    sets = {i: {tuple(text.lower().split()[k:k + 5]) for k in range(len(text.split()) - 4)} for i, text in rows}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicate_groups(documents(spark, rows), block_shingles=12 * 4096).collect()
    assert {r.doc_id: r.component_id for r in got} == component


def test_near_duplicates_of_a_table_loaded_twice(spark):
    rng, rows = random.Random(11), []
    for i in range(0, 60, 2):
        text = sentence(rng, 60)
        rows += [(i, text), (i + 1, text + " end")]
    docs = documents(spark, rows + rows)
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(i, i - i % 2) for i in range(60)}
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == list(range(0, 60, 2))


def test_ids_of_several_texts_lose_only_near_duplicates(spark):
    rng = random.Random(12)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    docs = documents(spark, [(1, one), (2, one + " end"), (2, two), (3, two), (1, three), (1, three), (None, one), (None, one)])
    assert sorted((r.doc_id or 0, r.text) for r in without_near_duplicates(docs).collect()) == sorted(
        [(0, one), (0, one), (1, one), (1, three), (2, two)])


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(None, 3), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 60)}}


def test_apportionment_takes_the_highest_quotients(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 0.0, "e": 31.0}
    for seats in (0, 1, 7, 100):
        rows = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "party string, v double, seats long")
        ranked = sorted(((-v / (2 * k + 1), party) for party, v in votes.items() if v for k in range(seats)))[:seats]
        want = {party: sum(own == party for _, own in ranked) for party in votes}
        assert {r.party: r.quota for r in apportion(rows, "v", "seats").collect()} == want


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(0, 40)) or None, "en", rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs, cyclic_weights(3, 1, 2)).toPandas().merge(docs.select("doc_id", "source").toPandas())
    assert len(got) == 400 and (got.taken <= 2 * got["size"]).all()
    sums = got.assign(source=got.source.fillna("~")).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((sums.taken - sums.target).abs() <= 16).all() and abs(sums.target.sum() - 1.5 * got["size"].sum()) < 1e-3
    assert mixed_documents(docs, cyclic_weights(3, 1, 2)).columns == docs.columns
    assert mix_sources(docs.limit(0), cyclic_weights(1)).count() == 0


def test_reworded_questions_are_found(spark):
    # made-up benchmark questions
    question = "A train leaves {} at {} km per hour and reaches {} after {} hours of quiet travel"
    items = spark.createDataFrame([(1, question.format("Boston", 60, "Paris", 3)), (2, "too short"), (3, None)], "item_id long, text string")
    docs = documents(spark, [(1, "Quiz: " + question.format("Denver", 75, "Rome", "4.5")), (2, question.format("Boston", 60, "Paris", 3)),
                             (3, None), (4, ""), (5, "A train leaves the station early and nobody reaches Paris after 3 hours of rest")])
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(1, 1, 1.0, True), (2, 1, 1.0, False)]
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_questions_with_other_names_are_found(spark):
    # made-up benchmark questions
    opened = ("{0} has 12 red apples in a basket. {0} gives 5 of them to a friend at school. "
              "{0} wants to know how many apples are left now.")
    inside = "A train leaves {} at 60 km per hour and later it reaches the old harbour of {} after 3 hours of quiet travel"
    items = spark.createDataFrame([(1, opened.format("Tom")), (2, inside.format("Boston", "Genoa"))], "item_id long, text string")
    docs = documents(spark, [(1, opened.format("Anna")), (2, inside.format("New York", "San Juan Bay")), (3, opened.format("Mary Ann")),
                             (4, opened.format("Tom"))])
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in benchmark_leaks(docs, items).collect()) == [
        (1, 1, True), (2, 2, True), (3, 1, True), (4, 1, False)]


def test_questions_of_few_words_are_found_word_for_word(spark):
    # made-up benchmark questions
    items = spark.createDataFrame([(1, "What is 12 squared?"), (2, "Define entropy."), (3, "?")], "item_id long, text string")
    docs = documents(spark, [(1, "Quiz: what is 12 squared? And more."), (2, "What is 13 squared?"), (3, "define entropy"), (4, "define"),
                             (5, "entropy")])
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(1, 1, 1.0, False), (3, 2, 1.0, False)]


def test_main_text_leaves_out_page_furniture(spark):
    story = "A long sentence of the story &amp; more.  " * 6
    plain = (f"<div id=header><a href=/>Home</a></div><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul><p>{story}</p>"
             f"<p>{story}</p><div class='user comments'><p>Great!</p></div><script>x('</p>')</script>")
    text = " ".join(["A long sentence of the story & more."] * 6)
    assert main_text(plain) == f"{text}\n\n{text}"
    assert main_text(f"<nav>Menu</nav><article><h1>T</h1><p>{story}<p>Short.</article><footer>F</footer>") == f"T\n\n{text}\n\nShort."
    assert main_text(None) == main_text("") == main_text("<p>") == ""
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>a b")], "page_id long, url string, html string")
    assert sorted(map(tuple, page_texts(pages).collect())) == [(1, None, "", 0), (2, "u", "a b", 3)]


def test_main_text_inside_wrappers_named_like_furniture():
    line = "A long sentence of the story and more. " * 6
    text, story = line.strip(), f"<p>{line}</p><p>{line}</p>"
    menu = "<ul class=menu><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul>"
    remarks = f"<div class=comments><article><p>{line}</p></article></div>"
    for start, end in (("<form id=aspnet>", "</form>"), ("<div class=with-sidebar>", "</div>"), ("<div class='page sidebar'>", "</div>"),
                       ("<div class=elementor-widget>", "</div>"), ("<head><title>T</title><body>", ""), ("<head><meta name=a>", "")):
        assert main_text(f"{start}{menu}{story}{end}<form>Search all</form>") == f"{text}\n\n{text}", start
        assert main_text(f"{start}{menu}<article>{story}</article>{remarks}{end}") == f"{text}\n\n{text}", start
    assert main_text("".join(f"<div class='elementor-widget'><p>{line}</p></div>" for _ in range(5))) == "\n\n".join([text] * 5)
    assert main_text(f"{story}<div class=comments>{story * 3}</div>") == f"{text}\n\n{text}"


def test_main_text_of_several_articles():
    line = "A long sentence of the story and more. " * 6
    text, menu = line.strip(), "<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul>"
    parts = "".join(f"<article><h2>Part {i}</h2><p>{line * i}</p></article>" for i in (1, 2, 3))
    want = [own for i in (1, 2, 3) for own in (f"Part {i}", " ".join([text] * i))]
    assert main_text(menu + parts) == "\n\n".join(want)
    assert main_text(f"{menu}<main><h1>Title</h1><p>Intro.</p>{parts}</main><p>Imprint</p>") == "\n\n".join(["Title", "Intro.", *want])


def test_main_text_keeps_short_blocks_of_unmarked_articles():
    line = "A long sentence of the story and more. " * 6
    text, story = line.strip(), f"<p>{line}</p>"
    menu = "<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul>"
    footer = "<div><a href=c>Imprint</a></div><div><a href=d>Privacy</a></div><div>Some House</div>"
    body = f"<h1>Title</h1><p>By Jane</p>{story}<p>No.</p><p>Why?</p>{story}<p>As <math><mi>a</mi><mo>=</mo><mi>b</mi></math></p>{story}<p>He left.</p>"
    want = "\n\n".join(["Title", "By Jane", text, "No.", "Why?", text, "As a=b", text, "He left."])
    assert main_text(f"<body>{menu}<div>{body}</div>{footer}") == want
    assert main_text(f"<body><h1>Some House</h1>{menu}{body}{footer}") == want


def test_main_text_of_unclosed_tags_takes_time_in_proportion():
    started = time.monotonic()
    for piece in ("<div>x", "<i>x</b>", "<a b='", "<!--x", "<form>x"):
        main_text(piece * 50_000)
    assert time.monotonic() - started < 60


def test_rules_and_learned_addresses(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/x/"), Rule("block", "bad.org", "/")]
    urls = ["http://a.com/1", "https://M.Shop.com/x/1?q#f", "http://shop.com", "http://notshop.com/x/1", "nothing", None]
    rows = ruled(address_parts(spark.createDataFrame([(u,) for u in urls], "url string")), rules).collect()
    assert [(r.host, r.path, r.rule, r.ruled) for r in rows] == [
        ("a.com", "/1", "com/", "allow"), ("m.shop.com", "/x/1", "shop.com/x/", "block"), ("shop.com", "", None, None),
        ("notshop.com", "/x/1", "com/", "allow"), ("", "", None, None), ("", "", None, None)]
    made = spark.range(300).selectExpr("if(id % 2 = 0, concat('http://bad.org/', id), concat('http://fine.com/p/', id)) as url")
    known = ruled(address_parts(made), rules)
    model = AddressModel(known.where("hash(url) % 3 <> 0"), trees=3, depth=2)
    assert model.judge(known.where("hash(url) % 3 = 0")).where("judged <> ruled").count() == 0
    assert {r.judged for r in AddressModel(known.limit(0)).judge(known).collect()} == {"allow"}


def test_language_labels(spark):
    rng, words = random.Random(2), {"xx": ["taka", "moru", "kilo"], "yy": ["strenght", "schwarz", "pflicht"]}
    rows = [(i, " ".join(rng.choices(words[name], k=30)), name, "s", 0) for i, name in enumerate(["xx", "yy"] * 30)]
    model = fit_languages(spark.createDataFrame(rows, DOCS))
    mixed = " ".join(["taka moru"] * 10 + ["schwarz pflicht"] * 20)
    docs = documents(spark, [(1, mixed), (2, None), (3, "12 ..."), (4, "кот")])
    got = {r.doc_id: r.lang_pred for r in main_languages(docs, model).collect()}
    assert got[1] == "yy" and got[2] == got[3] == "und" and got[4] in ("xx", "yy")
    spans = language_spans(docs.where("doc_id = 1"), model).orderBy("first_word").collect()
    assert [(r.first_word, r.n_words, r.lang) for r in spans] == [(0, 20, "xx"), (20, 40, "yy")]


def test_running_sums_agree_with_the_word_by_word_search():
    rng = np.random.default_rng(4)
    first = np.concatenate(([0], np.cumsum(rng.integers(0, 40, 200))))
    scores = rng.normal(0, 2, (first[-1], 3))
    whole = label_words(scores, first, 6.0)

    def value(path, low, high):
        return scores[np.arange(low, high), path].sum() - 6.0 * (np.diff(path) != 0).sum()

    for low, high in zip(first[:-1], first[1:]):
        if high > low:
            best = best_path(scores[low:high], 6.0)
            assert abs(value(whole[low:high], low, high) - value(best, low, high)) < 1e-6


def test_quality_separates_labels(spark):
    rng = random.Random(9)
    good = [(i, sentence(rng, 60)) for i in range(0, 200, 2)]
    bad = [(i, "$$$ ".join(sentence(rng, 60).split()) + "***") for i in range(1, 201, 2)]
    docs = documents(spark, good + bad)
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("quality"))
    model = fit_quality(docs.where("doc_id < 150"), labels)
    got = quality_scores(docs.union(documents(spark, [(999, None)])), model).where("doc_id >= 150").collect()
    assert all(r.score == model.base_rate if r.doc_id == 999 else (r.score >= 0.3) == (r.doc_id % 2 == 0) for r in got)
    assert {r.score for r in quality_scores(docs, fit_quality(docs.limit(0), labels)).collect()} == {0.5}
    assert 0 < len(fit_quality(docs.where("doc_id < 150"), labels, pieces=3).good) < len(model.good)


def test_quality_fit_settles_on_almost_separable_labels():
    rng, good = np.random.default_rng(4), np.arange(100) % 2 == 0
    a = np.where(good, 1, -1) * rng.lognormal(-1, 1.5, 100) + rng.normal(0, 0.02, 100)
    b = -rng.lognormal(0, 1, 100)
    x = np.column_stack([np.ones(100), a, b, a * abs(a), b * b, a * b])
    weights = _logistic(x, good)
    chance = 1 / (1 + np.exp(np.clip(-x @ weights, -500, 500)))
    assert abs(x.T @ (chance - good) + 0.01 * weights).max() < 0.01  # the least loss, where its slope is 0
    assert ((chance >= 0.3) == good).mean() > 0.9


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = {i: np.round(rng.normal(0, 0.2, 20), 1).tolist() for i in range(1500)}
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 20), (2003, [None] * 20)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = {(q, rank, i, score) for q in range(0, 1500, 100) for rank, (score, i) in enumerate(
        ((-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]), 1)}
    assert set(map(tuple, nearest_vectors(table, "vec_id % 100 = 0", k=7).collect())) == want


@needs_model
def test_written_order_reads_back(spark, tmp_out):
    for size in (1, 2, 5, 1000):
        assert sorted(permuted(np.arange(size), size, 8)) == list(range(size))
    rng = random.Random(8)
    texts = [None, "", *(sentence(rng, rng.randint(1, 80)) for _ in range(60))]
    index = write_training_order(documents(spark, enumerate(texts)).coalesce(1), MODEL, tmp_out + "/order", length=32, shard_sequences=10)
    rows = {r.slot: r for r in index.collect()}
    assert sorted(rows) == list(range(len(rows)))
    read = []
    for slot in permuted(np.arange(len(rows)), len(rows), 2024).tolist():
        folder = f"{tmp_out}/order/shard={rows[slot].shard}"
        name, = (own for own in os.listdir(folder) if own.startswith("part-"))
        with open(f"{folder}/{name}", "rb") as file:
            file.seek(rows[slot].byte_offset)
            read += np.frombuffer(file.read(64), "<u2").tolist()
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [i for text in texts for i in [*model.encode(text or ""), model.eos_id()]]
    assert read[:len(want)] == want and set(read[len(want):]) <= {model.eos_id()}
