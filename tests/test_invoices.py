"""Invoice queries choose the newest version of each line in parts of bounded size."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.operators.relational import spread
from ledgerline.plans.sales import sales_tax_report, top_three_products_per_customer

HEADERS = ("invoice_id long, source_system string, customer_id string, ship_to_state string, "
           "settlement_discount decimal(22,7), _deleted boolean")
LINES = ("invoice_id long, line_no int, product_id string, line_type string, quantity decimal(22,7), "
         "line_amount decimal(22,7), _modified timestamp")


@pytest.fixture(scope="module")
def invoices(spark, tmp_path_factory):
    """Ten made-up invoices of three lines; every line comes in an old version of 1 and a new one of 2."""
    root = str(tmp_path_factory.mktemp("invoices"))
    headers = [(i, "erp", "c1", "ny ", Decimal("0.10"), i == 9) for i in range(10)]
    lines = [(i, n, f"p{n}", "SALE", Decimal(v * n), Decimal(v), dt.datetime(2025, 1, v)) for i in range(10) for n in (1, 2, 3) for v in (1, 2)]
    for name, rows, schema in (("invoice_headers", headers, HEADERS), ("invoice_lines", lines, LINES),
                               ("products", [("p1", Decimal(5))], "product_id string, standard_cost decimal(22,7)")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_spread_adds_partitions_as_rows_grow(spark):
    for n in (1000, 5000):
        dealt = spread(spark.range(n), ["id"], rows=100)
        assert dealt.rdd.getNumPartitions() == n // 100 and dealt.count() == n
    assert spread(spark.range(0), ["id"]).count() == 0


QUERIES = [
    (top_three_products_per_customer, 1, ("erp", "c1", "p3", "p2", "p1")),
    (sales_tax_report, 1, ("NY", Decimal(54), Decimal("0.9"), Decimal("53.1"), Decimal(90), Decimal(0))),
]


@pytest.mark.parametrize("query, count, first", QUERIES)
def test_lines_are_dealt_out_before_they_are_sorted(spark, invoices, capsys, query, count, first):
    result = query(spark, invoices)
    capsys.readouterr()
    result.explain()
    below = capsys.readouterr().out.rpartition("Aggregate(")[2]  # what feeds the first aggregation
    assert "Exchange hashpartitioning(invoice_id" in below
    rows = sorted(map(tuple, result.collect()))
    assert len(rows) == count and rows[0] == first
