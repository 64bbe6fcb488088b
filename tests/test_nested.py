"""Nested rows taken apart into flat tables and put together again."""

from pyspark.sql.types import ArrayType, StructType

from ledgerline.sources.nested import flat_tables, nested_rows, with_row_key
from ledgerline.sources.tables import read_table

SCHEMA = "key string, n int, place struct<city:string,at:struct<x:int>>, tags array<string>, items array<struct<id:string,prices array<double>,more struct<deep array<array<int>>>>>"


def test_nested_rows_survive_the_round_trip(spark):
    rows = [("a", 1, ("c", (1,)), ["t", None, "t"], [("i", [1.0, 2.0], ([[1, 2], [], None],)), ("j", [], None), None]),
            ("b", None, (None, None), [], []), ("c", 3, None, None, None), ("d", 4, (None, (None,)), [None], [(None, None, (None,))])]
    frame = spark.createDataFrame(rows, SCHEMA)
    tables = flat_tables(frame, "key", "t")
    assert set(tables) == {"t", "t_tags", "t_items", "t_items_prices", "t_items_more_deep", "t_items_more_deep_value"}
    assert not any(isinstance(f.dataType, (ArrayType, StructType)) for table in tables.values() for f in table.schema)
    back = nested_rows(tables, StructType(frame.schema[1:]), "key", "t")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, frame.collect()))


def test_events_survive_the_round_trip(spark, odd_root):
    events = read_table(spark, odd_root, "web_events")
    tables = flat_tables(with_row_key(events, "event_key"), "event_key", "events")
    assert tables["events"].select("event_key").distinct().count() == events.count()
    back = nested_rows(tables, events.schema, "event_key", "events").drop("event_key")
    assert back.exceptAll(events).isEmpty() and events.exceptAll(back).isEmpty()
