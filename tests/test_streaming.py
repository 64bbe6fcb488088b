"""Streams: stream equals batch, restarts add nothing, late rows and invalid records."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.streaming import clickstream as cs
from ledgerline.streaming import orders as so
from ledgerline.streaming.runner import file_stream, read_update_log, run_until_done, to_parquet, to_update_log


def write_part(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"f{i}"))
    path = os.path.join(folder, f"f{i}")
    part = [p for p in os.listdir(path) if p.endswith(".parquet")][0]
    os.rename(os.path.join(path, part), os.path.join(folder, f"part-{i:03d}.parquet"))
    t = 1_700_000_000 + i
    os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (t, t))


def order_rows(n0, n, received):
    # made-up order records for the test, with a redelivery and a truncated record
    rows = []
    for i in range(n0, n0 + n):
        rec = ('{"customerID": 5, "orderId": %d, "products": [{"productId": "P1", "quantity": 2, "soldPrice": 1.5},'
               ' {"productId": "P2", "quantity": 1, "soldPrice": 3.0}], "salesRepId": "R", '
               '"shippingAddress": {"state": "NY"}, "submittedAt": "2024-01-01T10:%02d:00.000Z"}') % (i, i % 60)
        rows.append((received + dt.timedelta(minutes=i), rec))
    rows.append((received, '{"orderId": 99, "prod'))
    return rows


def test_earliest_delivery_of_a_batch_is_kept(spark, tmp_out):
    src, out, ck = (os.path.join(tmp_out, n) for n in ("src", "out", "ck"))
    late, early = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1)
    write_part(spark, order_rows(1, 5, late) + order_rows(1, 5, early), so.EVENT_SCHEMA, src, 0)
    for day in (3, 4):  # after a restart, later deliveries of stored orders change nothing
        started = so.start_order_ingest(file_stream(spark, src, so.EVENT_SCHEMA), out, ck)
        for q in started["queries"].values():
            run_until_done(q)
        orders = spark.read.parquet(started["paths"]["orders"])
        assert orders.count() == 5 and {r[0] for r in orders.select(F.date_format("received_at", "d")).distinct().collect()} == {
            str(early.astimezone(dt.timezone.utc).day)}
        write_part(spark, order_rows(1, 5, dt.datetime(2025, 1, day)), so.EVENT_SCHEMA, src, day)


def test_order_stream_restart_adds_no_duplicates(spark, tmp_out):
    src, out, ck = (os.path.join(tmp_out, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    base = dt.datetime(2024, 1, 2)
    write_part(spark, order_rows(1, 5, base), so.EVENT_SCHEMA, src, 0)
    started = so.start_order_ingest(file_stream(spark, src, so.EVENT_SCHEMA), out, ck)
    for q in started["queries"].values():
        run_until_done(q)
    # the second file redelivers order 5 and adds orders 6..8
    write_part(spark, order_rows(5, 4, base + dt.timedelta(days=1)), so.EVENT_SCHEMA, src, 1)
    started = so.start_order_ingest(file_stream(spark, src, so.EVENT_SCHEMA), out, ck)
    for q in started["queries"].values():
        run_until_done(q)
    items = spark.read.parquet(started["paths"]["items"])
    assert items.count() == 16 and items.select("order_id", "product_index").distinct().count() == 16
    assert spark.read.parquet(started["paths"]["quarantine"]).count() == 2
    assert spark.read.parquet(started["paths"]["orders"]).count() == 8


def test_stream_equals_batch_and_late_rows(spark, root, tmp_out):
    events = spark.read.parquet(os.path.join(root, "web_events.parquet"))
    src = os.path.join(tmp_out, "ev")
    events.repartitionByRange(4, "received_at").write.parquet(src)
    stream = file_stream(spark, src, cs.EVENT_SCHEMA, files_per_trigger=2)
    out = os.path.join(tmp_out, "coupons")
    run_until_done(to_parquet(cs.coupon_items(stream), out, os.path.join(tmp_out, "ck1")))
    got = spark.read.parquet(out)
    want = cs.coupon_items(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # watermark: counts lie between on-time rows and all rows
    log = os.path.join(tmp_out, "late")
    run_until_done(to_update_log(cs.late_event_windows(file_stream(spark, src, cs.EVENT_SCHEMA)), log,
                                 os.path.join(tmp_out, "ck2")))
    counts = read_update_log(spark, log, ["window_start", "traffic_source"])
    all_rows = cs.with_event_time(events).groupBy(F.window("event_time", "1 hour").alias("w"), "traffic_source") \
        .count().select(F.col("w.start").alias("window_start"), "traffic_source", F.col("count").alias("n"))
    joined = counts.join(all_rows, ["window_start", "traffic_source"], "left")
    assert joined.filter(F.col("n").isNull() | (F.col("events") > F.col("n"))).count() == 0


def test_medallion_restart_matches_batch(spark, root, tmp_out):
    events = spark.read.parquet(os.path.join(root, "web_events.parquet"))
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    cut = events.selectExpr("percentile_approx(unix_micros(received_at), 0.5)").first()[0]
    halves = [events.filter(F.unix_micros("received_at") < cut), events.filter(F.unix_micros("received_at") >= cut)]
    out, ck = os.path.join(tmp_out, "tables"), os.path.join(tmp_out, "ck")
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(os.path.join(tmp_out, f"h{i}"))
        part = [p for p in os.listdir(os.path.join(tmp_out, f"h{i}")) if p.endswith(".parquet")][0]
        os.rename(os.path.join(tmp_out, f"h{i}", part), os.path.join(src, f"part-{i}.parquet"))
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
        paths = cs.run_medallion(spark, src, out, ck)  # the second run resumes from the checkpoints
    got = spark.read.parquet(paths["gold"])
    want = cs.gold(cs.flatten(cs.bronze(events).dropDuplicates()).drop("row_digest"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(paths["silver"]).count() == events.dropDuplicates().count()
