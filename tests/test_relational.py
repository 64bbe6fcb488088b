"""Relational operators and UDFs against brute-force answers on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import udfs
from ledgerline.operators import relational as rel


def test_validity_and_latest_joins(spark):
    dim = spark.createDataFrame([("k", dt.date(2024, 1, 1), dt.date(2024, 1, 9), "a"),
                                 ("k", dt.date(2024, 1, 10), dt.date(2999, 12, 12), "b")],
                                "k string, valid_from date, valid_to date, name string")
    facts = spark.createDataFrame([("k", dt.date(2024, 1, 9)), ("k", dt.date(2024, 1, 10)), ("x", dt.date(2024, 1, 1))],
                                  "k string, d date")
    out = sorted((r.d, r.name) for r in rel.join_validity_interval(facts, dim, ["k"], "d").collect())
    assert out == [(dt.date(2024, 1, 1), None), (dt.date(2024, 1, 9), "a"), (dt.date(2024, 1, 10), "b")]
    ref = spark.createDataFrame([("EUR", 1, 1.1), ("EUR", 3, 1.3), ("GBP", 2, 1.5)], "cur string, t int, rate double")
    got = {r.cur: r.rate for r in rel.join_latest(spark.createDataFrame([("EUR",), ("JPY",)], "cur string"),
                                                  ref, ["cur"], "t", ["rate"]).collect()}
    assert got == {"EUR": 1.3, "JPY": None}


def test_contains_join_matches_brute_force(spark):
    # made-up numbers for the test
    left = ["5551234", "123", "99", "7"]
    right = ["1234", "555123499", "8"]
    l_df = spark.createDataFrame([(x,) for x in left], "a string")
    r_df = spark.createDataFrame([(x,) for x in right], "b string")
    got = sorted(tuple(r) for r in rel.join_contains(l_df, r_df, "a", "b", min_len=2).select("a", "b").collect())
    want = sorted({(a, b) for a in left for b in right if len(min(a, b, key=len)) >= 2 and (a in b or b in a)})
    assert got == want


def test_not_in_is_null_aware(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    assert sorted(r.k for r in rel.not_in(df, spark.createDataFrame([("a",)], "k string"), "k").collect()) == ["b"]
    assert rel.not_in(df, spark.createDataFrame([("a",), (None,)], "k string"), "k").count() == 0


def test_row_sequence_is_a_total_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    out = rel.row_sequence(df, ["v"]).collect()
    assert sorted((r.row_no, r.v) for r in out) == [(i + 1, i) for i in range(5000)]


def test_windows_and_priority(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 5), ("k", 3, None), ("k", 4, None), ("j", 1, None)],
                               "k string, t int, v int")
    filled = {(r.k, r.t): r.v for r in rel.neighbour_fill(df, ["k"], ["t"], ["v"]).collect()}
    assert filled == {("k", 1): 5, ("k", 2): 5, ("k", 3): 5, ("k", 4): None, ("j", 1): None}
    slots = rel.dense_rank_slots(spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "b"), ("k", 3, "c")],
                                                       "k string, t int, r string"), ["k"], "t", "r", 2).collect()
    assert (slots[0].r_1, slots[0].r_2) == ("a", "b")
    order = [r.s for r in rel.sort_priority(spark.createDataFrame([("low",), ("x",), ("high",)], "s string"),
                                            "s", ["high", "low"]).collect()]
    assert order == ["high", "low", "x"]


def test_date_dimension_fiscal_flags(spark):
    d = {r.date: r for r in rel.date_dimension(spark, dt.date(2024, 6, 30), dt.date(2025, 7, 1), dt.date(2025, 3, 15)).collect()}
    assert d[dt.date(2024, 6, 30)].fiscal_year == 2024 and d[dt.date(2024, 7, 1)].fiscal_year == 2025
    assert d[dt.date(2024, 7, 1)].fiscal_month == 1 and d[dt.date(2024, 7, 1)].fiscal_year_flag == "Current"
    assert d[dt.date(2025, 7, 1)].fiscal_year_flag == "Next" and d[dt.date(2025, 3, 1)].month_flag == "Current"


def test_table_diff_and_checks(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "z")], "id int, v string")
    diff = rel.table_diff(a, b)
    assert sorted(tuple(r) for r in diff["rows_only_in_a"].collect()) == [(1, "x"), (2, "y")]
    assert [tuple(r) for r in diff["rows_only_in_b"].collect()] == [(3, "z")]
    items = spark.createDataFrame([("i1",), ("i2",), ("i3",)], "item string")
    recs = spark.createDataFrame([("i1", True), ("i2", True), ("i2", True), ("i3", False)], "item string, primary boolean")
    assert sorted(r.item for r in rel.exactly_one(items, recs, "item", "primary").collect()) == ["i2", "i3"]


def test_udfs_in_api_and_sql(spark):
    df = spark.createDataFrame([("mary ann lee",), (None,)], "n string")
    assert [r.i for r in df.select(udfs.initials("n").alias("i")).collect()] == ["MAL", None]
    udfs.register_sql_function(spark, "initials", udfs._initials_udf())
    assert spark.sql("SELECT initials('big red dog') AS i").first().i == "BRD"
    plain = udfs.python_udf(lambda s: s[::-1] if s else None)
    assert df.select(plain("n").alias("r")).first().r == "eel nna yram"


def test_match_callers_tiers(spark):
    from ledgerline.plans import calls
    # made-up phone numbers for the test
    contacts = spark.createDataFrame([
        ("c2", "555-123-4567", dt.datetime(2024, 1, 1)), ("c1", "(555) 123 4567", dt.datetime(2024, 1, 1)),
        ("c9", "5551234567", dt.datetime(2023, 1, 1)), ("c3", "1 800 555 0000", dt.datetime(2024, 1, 1)),
        ("c4", "44 20 7946 0000", dt.datetime(2024, 1, 1)), ("c5", "99912345678", dt.datetime(2024, 1, 1))],
        "company_id string, phone string, _modified timestamp")
    callers = spark.createDataFrame([("a", "555.123.4567 x12"), ("b", "8005550000"), ("d", "2079460000"),
                                     ("e", "0012345678"), ("f", "123"), ("g", "12345678"), ("h", "775551234567")],
                                    "call_id string, caller string")
    got = {r.call_id: (r.company_id, r.tier) for r in calls.match_callers(callers, contacts).collect()}
    assert got["a"] == ("c1", 1)      # newest owners tie: lowest company id
    assert got["b"] == ("c3", 2)      # contact without its leading 1
    assert got["d"] == ("c4", 3)      # contact without two leading digits
    assert got["e"] == ("c5", 5)      # leading zeros dropped, then contained
    assert got["h"] == ("c1", 4)      # caller without two leading digits
    assert got["f"] == (None, None)
    assert got["g"] == ("c5", 5)      # contained in a longer contact number


def test_territory_rules_and_assignment(spark):
    from ledgerline.plans import territory as T
    defs = spark.createDataFrame([("EAST", "hospital, clinic", "100,101"), ("WEST", "HOSPITAL", "900"),
                                  ("ZEAST", "hospital", "100"), ("GOV", "government", "")],
                                 "territory string, verticals string, zip3s string")
    rules = T.territory_rules(defs)
    assert rules.filter("zip3 = '100' AND vertical = 'HOSPITAL'").first().territory == "EAST"  # overlap: smallest
    facts = spark.createDataFrame([
        (1, "c1", None, "100", "HOSPITAL"), (2, "c2", "p9", "100", "HOSPITAL"), (3, "c3", None, "101", "CLINIC"),
        (4, "c4", None, "555", "GOVERNMENT"), (5, "c5", None, "555", "HOSPITAL"), (6, "c6", None, None, None)],
        "invoice_id int, customer_key string, product_id string, zip3 string, vertical string")
    co = spark.createDataFrame([("c1", "KEY")], "customer_key string, territory string")
    po = spark.createDataFrame([("p9", "PRODUCT-DESK")], "product_id string, territory string")
    out = {r.invoice_id: (r.territory, r.rule) for r in T.assign_territory(facts, rules, co, po).collect()}
    assert out == {1: ("KEY", "customer"), 2: ("PRODUCT-DESK", "product"), 3: ("EAST", "zip3_vertical"),
                   4: ("GOV", "vertical"), 5: ("unknown", "unknown"), 6: ("unknown", "unknown")}
