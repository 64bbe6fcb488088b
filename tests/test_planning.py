"""Planning reshapes on small inputs built here."""

import datetime as dt

from ledgerline.operators import planning as P
from ledgerline.sources import files


def test_prorate_by_output(spark):
    df = spark.createDataFrame([("m1", "a", 30.0, 600.0), ("m1", "b", 10.0, 600.0), ("m2", "c", 0.0, 60.0)],
                               "machine string, product string, output double, minutes double")
    got = {r.product: r.minutes_share for r in P.prorate_by_output(df, ["machine"], "output", ["minutes"]).collect()}
    assert got == {"a": 450.0, "b": 150.0, "c": 0.0}


def test_wide_to_long_and_lead_time_pick(spark):
    df = spark.createDataFrame([("i1", dt.date(2024, 5, 17), 1.0, 2.0, 3.0, 45)],
                               "item string, base date, f1 double, f2 double, f3 double, lead int")
    fwd = sorted((r.month, r.quantity) for r in P.wide_to_long_months(df, ["item"], "f", "base").collect())
    assert fwd == [(dt.date(2024, 6, 1), 1.0), (dt.date(2024, 7, 1), 2.0), (dt.date(2024, 8, 1), 3.0)]
    back = sorted(r.month for r in P.wide_to_long_months(df, ["item"], "f", "base", direction=-1).collect())
    assert back[0] == dt.date(2024, 2, 1)
    picks = [P.pick_month_column(df.withColumn("lead", df.lead * 0 + d), ["f1", "f2", "f3"], "lead").first().at_lead_time
             for d in (0, 45, 75, 200)]
    assert picks == [1.0, 2.0, 3.0, None]


def test_horizon_pivot(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 7, 3), 1.0), ("a", dt.date(2024, 8, 9), 2.0),
                                ("a", dt.date(2024, 8, 30), 3.0), ("a", dt.date(2024, 6, 30), 9.0)],
                               "item string, d date, q double")
    r = P.horizon_pivot(df, ["item"], "d", "q", dt.date(2024, 7, 1), 3).first()
    assert (r.m0, r.m1, r.m2) == (1.0, 5.0, None)


def test_table_round_trip(spark):
    rows = files.from_rows(spark, [{"k": "a", "v": 1}, {"k": "b", "v": 2}])
    files.sink_table(rows, "lookup_round_trip")
    assert sorted(tuple(r) for r in files.scan_table(spark, "lookup_round_trip").select("k", "v").collect()) == \
        [("a", 1), ("b", 2)]
    assert files.scan_table(spark, "", sql="SELECT sum(v) AS s FROM lookup_round_trip").first().s == 3
