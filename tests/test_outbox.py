"""What repeated runs send, after changes, pauses and repeats."""

import datetime as dt
import os

from ledgerline.operators.outbox import send_changes

ROWS = "g string, item string, n int"


def test_groups_are_sent_once_and_again_after_a_change(spark, tmp_out):
    path, first = os.path.join(tmp_out, "outbox"), [("a", "x", 1), ("a", None, 2), ("b", "x", 1), ("c", "y", None)]

    def run(day, rows):
        send_changes(spark.createDataFrame(rows, ROWS), "g", ["item", "n"], path, dt.date(2025, 1, day))
        return {tuple(r) for r in spark.read.parquet(path).filter(f"run_date = date'2025-01-{day:02}'").select("g", "item", "n").collect()}

    assert run(1, first) == set(first)
    assert run(1, first) == set(first)  # repeated at once: what was sent stays, nothing is added
    assert run(2, first[::-1]) == set()
    assert run(3, [("a", "x", 1), ("a", None, 3), ("b", "x", 1)]) == {("a", "x", 1), ("a", None, 3)}
    assert run(4, [("a", "x", 1), ("a", None, 3), ("b", None, 1), ("c", "y", None)]) == {("b", None, 1)}
    assert run(5, first) == {("a", "x", 1), ("a", None, 2), ("b", "x", 1)}
    assert spark.read.parquet(path).count() == 4 + 2 + 1 + 3
