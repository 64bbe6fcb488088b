"""Operators on small inputs built here, with odd rows: nulls, ties, repeats, hot keys."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F
from ledgerline.functions.dates import business_days, parse_date_multi
from ledgerline.functions.text import collapse_spaces, nullify, shorten, title_case
from ledgerline.operators import history, keymap
from ledgerline.operators.hierarchy import resolve_chains
from ledgerline.operators.versions import newest_per_key, with_key_count

TS = "timestamp"


def ts(d, h=0):
    return dt.datetime(2024, 1, d, h)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is not None, str(v)) for v in t])


def test_newest_per_key_hot_key_and_ties(spark):
    # one key holds most rows; two versions tie on time and differ elsewhere
    data = [("k1", ts(d % 28 + 1), f"v{d}") for d in range(300)] + [("k2", ts(1), "a"), ("k2", ts(1), "b"),
                                                                      ("k3", None, "x")]
    df = spark.createDataFrame(data, "k string, _modified timestamp, v string")
    out = {r.k: r.v for r in newest_per_key(df, ["k"]).collect()}
    assert out["k2"] == "b"  # deterministic: ties resolve by the remaining columns
    assert out["k1"] == max(v for k, t, v in data if k == "k1" and t == ts(28))
    shuffled = spark.createDataFrame(random.Random(1).sample(data, len(data)), df.schema)
    assert rows(newest_per_key(shuffled, ["k"]), "k", "v") == rows(newest_per_key(df, ["k"]), "k", "v")


def test_key_count_treats_null_as_key(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, x int")
    assert rows(with_key_count(df, ["k"]), "x", "dup_count") == [(1, 2), (2, 2), (3, 1)]


def weekdays_between(a, b):
    """Brute force: weekdays d with a <= d < b, or minus those with b <= d < a."""
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    return sign * sum(1 for i in range((hi - lo).days) if (lo + dt.timedelta(i)).weekday() < 5)


def test_business_days_match_brute_force_and_numpy(spark):
    rnd = random.Random(7)
    base = dt.date(2023, 1, 1)
    pairs = [(base + dt.timedelta(rnd.randint(0, 800)), base + dt.timedelta(rnd.randint(0, 800))) for _ in range(400)]
    pairs += [(base, base), (dt.date(2024, 3, 2), dt.date(2024, 3, 4)), (dt.date(2024, 3, 4), dt.date(2024, 3, 2))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(business_days("a", "b").alias("n")).collect()]
    assert got == [weekdays_between(a, b) for a, b in pairs]
    forward = [(g, a, b) for g, (a, b) in zip(got, pairs) if a <= b]
    assert all(g == int(np.busday_count(a, b)) for g, a, b in forward)


def test_text_functions(spark):
    df = spark.createDataFrame([("  o'dell   SMITH-jones ",), (None,), ("",), ("\tN/A ",)], "s string")
    out = df.select(title_case(collapse_spaces("s")).alias("t"), nullify("s").alias("n")).collect()
    assert out[0].t == "O'Dell Smith-Jones"
    assert out[1].t is None and out[2].n is None and out[3].n is None
    twice = df.select(nullify(nullify("s")).alias("n")).collect()
    assert [r.n for r in twice] == [r.n for r in out]  # applying it twice changes nothing


def test_shorten_abbreviates_only_while_too_long(spark):
    df = spark.createDataFrame([("premium surgical  department center kit for standard use",), ("short medical",)],
                               "d string")
    rules = [("SURGICAL", "SURG"), ("STANDARD", "STD"), ("PREMIUM", "PREM"), ("DEPARTMENT", "DEPT"),
             ("MEDICAL", "MED"), ("CENTER", "CTR")]
    out = [r.s for r in df.select(shorten("d", rules, 36).alias("s")).collect()]
    assert out[1] == "SHORT MEDICAL"
    assert len(out[0]) <= 36 and out[0].startswith("PREM SURG DEPT")


def test_parse_dates_in_order(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("03/04/2024",), ("20240304",), ("04-mar-2024",),
                                ("1899-12-31",), ("0000-00-00",), ("2024-03-04 10:11:12",), (None,)], "s string")
    out = [r.d for r in df.select(parse_date_multi("s").alias("d")).collect()]
    d = dt.date
    assert out == [d(2024, 2, 29), None, d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4), None, None, d(2024, 3, 4), None]


def test_key_map_extension_never_renumbers(spark):
    first = spark.createDataFrame([("COL", str(i)) for i in range(50)] + [("KGD", "7"), ("KGD", None)],
                                  "source_system string, customer_id string")
    kmap = keymap.build_key_map(spark, first, "source_system", ["customer_id"], bucket_chars=1)
    ranked = kmap.filter("source = 'col'").orderBy("hash").select("id").collect()
    assert [r.id for r in ranked] == list(range(1, 51))  # bucketed numbering equals a global rank
    later = spark.createDataFrame([("COL", str(i)) for i in range(40, 70)], first.schema)
    extended = keymap.extend_key_map(kmap, later, "source_system", ["customer_id"], bucket_chars=1)
    assert rows(extended.join(kmap, "hash", "left_semi"), "hash", "id", "key") == rows(kmap, "hash", "id", "key")
    new_ids = [r.id for r in extended.join(kmap, "hash", "left_anti").filter("source = 'col'").orderBy("hash").collect()]
    assert new_ids == list(range(51, 71))
    assert extended.filter("hash = '0'").count() == 1


def test_resolve_chains_handles_cycles_and_dangling(spark):
    nodes = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("y", "x"), ("s", "s"), ("z", "x"),
         ("m", "missing")] + [(f"n{i}", f"n{i - 1}" if i else "a") for i in range(40)],
        "id string, parent string")
    known = nodes.select(F.col("id").alias("_k"))
    n = nodes.join(known, F.col("parent") == F.col("_k"), "left")
    terminal = F.col("parent").isNull() | F.col("_k").isNull()
    out = {r.id: (r.end_id, r.steps) for r in resolve_chains(n, ["id"], ["parent"], terminal).collect()}
    assert out["a"] == ("a", 0) and out["d"] == ("a", 3) and out["m"] == ("m", 0)
    assert out["x"] == (None, None) and out["s"] == (None, None) and out["z"] == (None, None)
    assert out["n39"] == ("a", 40)


def test_month_end_snapshots_match_brute_force(spark):
    data = [("k1", dt.datetime(2024, 1, 15), False, "v1"), ("k1", dt.datetime(2024, 3, 1), False, "v2"),
            ("k1", dt.datetime(2024, 5, 2), True, "v3"), ("k2", dt.datetime(2024, 2, 29, 23), False, "w1"),
            ("k2", dt.datetime(2024, 2, 29, 23), False, "w0")]
    df = spark.createDataFrame(data, "k string, _modified timestamp, _deleted boolean, v string")
    got = rows(history.month_end_snapshots(df, ["k"], dt.date(2024, 1, 1), dt.date(2024, 7, 1)), "_archive", "k", "v")
    want = []
    for m in range(1, 8):
        start = dt.datetime(2024, m, 1)
        state = history.state_as_of(df, ["k"], start, inclusive=False).collect()
        arch = dt.date(2024, m - 1, 1) if m > 1 else dt.date(2023, 12, 1)
        want += [(arch, r.k, r.v) for r in state]
    assert got == sorted(want)


def test_effective_dating_has_no_gaps(spark):
    data = [("k", dt.date(2024, 1, d), dt.datetime(2024, 1, d, h), f"v{d}{h}") for d in (1, 3, 3, 10) for h in (1, 2)]
    df = spark.createDataFrame(data, "k string, d date, _modified timestamp, v string").distinct()
    iv = history.effective_dating(df, ["k"], "d").orderBy("valid_from").collect()
    assert [r.v for r in iv] == ["v12", "v32", "v102"]
    for a, b in zip(iv, iv[1:]):
        assert a.valid_to + dt.timedelta(days=1) == b.valid_from
    assert iv[-1].is_current and iv[-1].valid_to == dt.date(2999, 12, 12)
