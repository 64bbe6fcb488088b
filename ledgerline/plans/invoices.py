"""Shared preparation of invoice facts.

Invoice lines arrive in versions (later corrections and exact repeats). The live fact is
the newest version of each (invoice_id, line_no) whose header is not deleted. Lines are
dealt out by invoice_id once, in parts of bounded size, and joined to the (filtered)
headers *before* the newest version is chosen. Every version of a line carries the same
invoice_id, so the join, the choice and later steps per invoice reuse that partitioning
instead of shuffling the largest table again, and no task sorts more than one part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import spread
from ledgerline.operators.versions import newest_per_key

LINE_KEY = ["invoice_id", "line_no"]
LINE_COLUMNS = ["invoice_id", "line_no", "product_id", "line_type", "quantity", "uom",
                "unit_price", "line_amount", "return_reason", "warehouse", "_modified"]


def newest_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest version of every invoice line."""
    cols = columns or LINE_COLUMNS
    cols = list(dict.fromkeys(LINE_KEY + [c for c in cols if c not in LINE_KEY] + ["_modified"]))
    return newest_per_key(spread(lines.select(*cols), ["invoice_id"]), LINE_KEY)


def live_lines(lines: DataFrame, headers: DataFrame, header_cols: list[str],
               line_cols: list[str] | None = None, header_filter: Column | None = None,
               line_filter: Column | None = None) -> DataFrame:
    """Newest version of each line of a live (not deleted) header, with header columns.

    ``line_filter`` applies to the chosen newest version (it must not be pushed below
    the version choice, or an older version could survive).
    """
    h = headers.filter(~F.col("_deleted"))
    if header_filter is not None:
        h = h.filter(header_filter)
    h = h.select("invoice_id", *[c for c in header_cols if c != "invoice_id"])
    cols = list(dict.fromkeys(LINE_KEY + (line_cols or LINE_COLUMNS) + ["_modified"]))
    joined = spread(lines.select(*cols), ["invoice_id"]).join(h, "invoice_id")
    picked = newest_per_key(joined, LINE_KEY)
    return picked.filter(line_filter) if line_filter is not None else picked


def month_of(c: str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c), "month")


def dec38(c: Column) -> Column:
    """Cast to decimal(38,7), the type of summed amounts."""
    return c.cast("decimal(38,7)")
