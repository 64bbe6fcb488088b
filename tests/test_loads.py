"""Load laws on the test tables: split loads equal one load, replays change nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators import keymap
from ledgerline.plans import accounts, loads
from ledgerline.sources.tables import Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_incremental_line_loads_equal_one_load(spark, root, tmp_out):
    lines = Tables(spark, root).invoice_lines
    full = loads.bronze_lines(lines)
    for cut in (dt.datetime(2024, 1, 1), dt.datetime(2024, 9, 1), dt.datetime(2025, 3, 1), None, None):
        delivered = lines if cut is None else lines.filter(F.col("_modified") < F.lit(cut).cast("timestamp"))
        state = loads.load_lines(delivered, tmp_out)
        assert cut or same(state, full)
        assert spark.read.parquet(f"{tmp_out}/mark").first().mark == state.agg(F.max("_modified")).first()[0]


def test_small_line_delivery_leaves_other_files_unchanged(spark, root, tmp_out):
    lines = Tables(spark, root).invoice_lines.dropDuplicates(["invoice_id", "line_no"])
    low, high = lines.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    part = (high - low) // 6 + 1
    loads.load_lines(lines, tmp_out, invoices_per_part=part)
    before = files(f"{tmp_out}/lines")
    late = lines.filter(F.col("invoice_id") == high).withColumn("quantity", F.lit(7).cast("decimal(22,7)")) \
        .withColumn("_modified", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp"))
    table = loads.load_lines(late, tmp_out, invoices_per_part=part)
    gone = before - files(f"{tmp_out}/lines")
    assert gone and all(f"id_range={high // part}" in name for name in gone)
    assert {r.quantity for r in table.filter(F.col("invoice_id") == high).collect()} == {7}
    assert table.count() == lines.count()


def test_account_deliveries_in_any_order(spark, root, tmp_out):
    raw = Tables(spark, root).accounts_raw.dropDuplicates()
    full = accounts.bronze_accounts(raw)
    late = raw.filter(F.col("_modified") >= F.lit(dt.datetime(2024, 6, 1)).cast("timestamp"))
    early = raw.filter(F.col("_modified") < F.lit(dt.datetime(2024, 6, 1)).cast("timestamp"))
    for name, first, second in (("a", early, late), ("b", late, early)):
        accounts.load_bronze_delivery(first, f"{tmp_out}/{name}")
        assert same(accounts.load_bronze_delivery(second, f"{tmp_out}/{name}"), full)
    before, source = files(f"{tmp_out}/a"), raw.first().source_system
    accounts.load_bronze_delivery(raw.filter(F.col("source_system") == source), f"{tmp_out}/a")
    gone = before - files(f"{tmp_out}/a")
    assert gone and len({os.path.dirname(name) for name in gone}) == 1


def test_key_map_extension_on_account_history(spark, root):
    raw = Tables(spark, root).accounts_raw
    early = raw.filter(F.col("_modified") < F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
    first = keymap.build_key_map(spark, accounts.account_natural_keys(early), "source_system", ["customer_id"])
    extended = keymap.extend_key_map(first, accounts.account_natural_keys(raw), "source_system", ["customer_id"])
    assert same(extended.join(first.select("hash"), "hash", "left_semi"), first)
    assert extended.select("hash").distinct().count() == extended.count()
    per_source = extended.groupBy("source").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    assert per_source.filter("source <> 'default' AND n <> top").count() == 0  # ids stay dense 1..n
