"""Conforming operators on small inputs with odd values."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import conform as C


def test_column_name_operators(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a b#` int, accountName__c int, `x` int")
    assert C.clean_column_names(df).columns == ["ab", "accountName__c", "x"]
    assert C.column_names_upper_snake(df).columns == ["A_B", "ACCOUNT_NAME", "X"]
    dup = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    assert [tuple(r) for r in C.drop_duplicate_columns(dup).collect()] == [(1, 2)]
    ordered = C.order_columns(spark.createDataFrame([(1, 2, 3, 4)], "name int, _SOURCE int, account_ID int, _ID int"))
    assert ordered.columns == ["_ID", "account_ID", "_SOURCE", "name"]


def test_conform_schema_and_values(spark):
    df = spark.createDataFrame([("12", "x", None, dt.date(1850, 1, 1)), ("bad", " null ", float("nan"), dt.date(2024, 1, 1))],
                               "n string, s string, f double, d date").withColumn("v", F.lit(None))
    out = C.conform_schema(df, {"n": "int", "s": "string", "missing": "date", "v": "string"}).collect()
    assert [(r.n, r.missing, r.v) for r in out] == [(12, None, None), (None, None, None)]
    cleaned = C.clean_values(C.nullify_nan(df)).collect()
    assert cleaned[1].s is None and cleaned[1].f is None and cleaned[0].d is None
    assert C.void_to_string(df).schema["v"].dataType.typeName() == "string"
    fixed = C.fix_dates(df, ["d"], sentinels={dt.date(2024, 1, 1): dt.date(2024, 1, 2)}).collect()
    assert [r.d for r in fixed] == [None, dt.date(2024, 1, 2)]


def test_lookup_hierarchy_audit_and_unknown(spark):
    df = spark.createDataFrame([("A", "Europe > France >  Paris "), ("B", "Asia"), ("Z", None)], "code string, h string")
    lk = spark.createDataFrame([("A", "ALPHA", True), ("B", "BETA", False)], "code string, standard string, active boolean")
    std = {r.h: r.code for r in C.standardize_codes(df, lk, "code").collect()}
    assert std["Europe > France >  Paris "] == "ALPHA" and std["Asia"] == "B" and std[None] == "Z"
    parts = C.split_hierarchy(df, "h", ["region", "country", "city"]).orderBy("code").collect()
    assert (parts[0].region, parts[0].country, parts[0].city) == ("Europe", "France", "Paris")
    assert (parts[1].region, parts[1].country) == ("Asia", None)
    audited = C.audit_columns(df, "COL", dt.datetime(2025, 7, 1, 3))
    assert audited.first()._DATE == dt.date(2025, 7, 1) and audited.first()._SOURCE == "COL"
    dim = spark.createDataFrame([("k1", "COL", "n", dt.date(2024, 1, 1), True, 3)],
                                "_ID string, _SOURCE string, name string, d date, flag boolean, n int")
    unk = C.unknown_member(dim).filter("_ID = '0'").first()
    assert (unk._SOURCE, unk.name, unk.d, unk.flag, unk.n) == ("DEFAULT", "unknown", dt.date(1900, 1, 1), False, None)


def test_update_and_migrate(spark):
    df = spark.createDataFrame([(1, "a", "5"), (2, "b", "x")], "id int, s string, t string")
    upd = C.update_rows(df, F.col("id") == 2, {"s": F.lit("B")}).orderBy("id").collect()
    assert [r.s for r in upd] == ["a", "B"]
    mig = C.migrate_table(df, add={"flag": ("boolean", False)}, rename={"s": "label"}, retype={"t": "int"}, drop=["id"])
    assert mig.columns == ["label", "t", "flag"] and [r.t for r in mig.collect()] == [5, None]
