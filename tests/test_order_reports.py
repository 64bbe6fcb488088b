"""Order reports against plain pandas computations over the unified order lines."""

import decimal
import re

import pandas as pd

from ledgerline.plans import orders
from ledgerline.sources.tables import read_table


def test_order_reports_match_pandas(spark, root):
    lines = orders.unified_batch(spark, root).toPandas()
    products = read_table(spark, root, "products").toPandas()

    by_state = lines.groupby(lines["shipping_address_state"].fillna("\0"))["order_id"].nunique()
    got = {(r.shipping_address_state or "\0"): r.order_count for r in orders.orders_by_state(spark, root).collect()}
    assert got == by_state.to_dict()

    price = dict(zip(products["product_id"], products["list_price"]))
    profit = {}
    for _, r in lines.iterrows():
        lp = price.get(r["product_id"])
        if lp is None or pd.isna(lp) or pd.isna(r["product_sold_price"]) or pd.isna(r["product_quantity"]):
            continue
        profit[r["sales_rep_id"]] = profit.get(r["sales_rep_id"], 0) + \
            (decimal.Decimal(r["product_sold_price"]) - decimal.Decimal(lp)) * int(r["product_quantity"])
    best = max(profit.values())
    top = {r.sales_rep_id: r.profit for r in orders.top_rep_by_profit(spark, root).collect()}
    assert set(top) == {k for k, v in profit.items() if v == best}
    assert all(abs(float(v) - float(best)) < 1e-6 for v in top.values())

    surgical = set(products.loc[products["product_line"] == "Surgical", "product_id"])
    kept = lines[(lines["shipping_address_state"] == "NY") & lines["product_id"].isin(surgical)]
    prices = [float(p) for p in kept["product_sold_price"] if p is not None]
    stats = orders.filtered_price_stats(spark, root).first()
    assert stats.line_count == len(kept)
    if prices:
        assert abs(float(stats.avg_price) - round(sum(prices) / len(prices), 2)) < 0.006
        assert float(stats.min_price) == min(prices) and float(stats.max_price) == max(prices)

    reps = {r.sales_rep_id: r for r in orders.sales_rep_dimension(spark, root).collect()}
    assert set(reps) == set(lines["sales_rep_id"].dropna()) | ({None} if lines["sales_rep_id"].isna().any() else set())
    for rep_id, r in reps.items():
        ssn = lines.loc[lines["sales_rep_id"] == rep_id, "sales_rep_ssn"].dropna()
        if len(ssn):
            text = ssn.iloc[0]
            assert r.ssn_format_error == (re.fullmatch(r"\d{3}-\d{2}-\d{4}", text) is None)
            assert r.sales_rep_ssn == int(re.sub(r"\D", "", text))


def test_file_latency_reads_local_times_around_clock_changes(spark, tmp_out):
    # made-up file lines: order id and submission time in the fixed layout, written at the local times in the names
    line = f"{'1710000000':<15}{'7':<40}".ljust(409)
    stamps = {"20240710120000": 17, "20240110120000": 18, "20240310023000": 8, "20241103013000": 7}
    rows = [(f"orders-{stamp}-x.txt", 0, line) for stamp in stamps] + [("orders-20241399000000-x.txt", 0, "null".ljust(409))]
    spark.createDataFrame(rows, "batch_file string, line_no int, line string").write.parquet(f"{tmp_out}/order_batches.parquet")
    got = {r.batch_file[7:21]: r for r in orders.order_file_latency(spark, tmp_out).selectExpr("*", "hour(created_at) as hour", "unix_seconds(created_at) as at").collect()}
    assert {stamp: got[stamp].hour for stamp in stamps} == stamps
    assert all(got[stamp].longest_wait_seconds == got[stamp].at - 1710000000 and got[stamp].orders == 1 for stamp in stamps)
    assert got["20241399000000"].created_at is None and got["20241399000000"].orders == 0
