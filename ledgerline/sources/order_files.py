"""Order backup files: fixed-width, tab- and comma-separated text lines to one typed table.

Input rows are (batch_file, line_no, line): one text line per row, as a text reader
produces them together with the file name. The format follows the file suffix; line 0
of delimited files is a header that fixes the field order of that file. Header rows are
one per file, so attaching them to the data lines is a small join.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_ws

# Field names in their documented order.
ORDER_FIELDS = ["submitted_at", "order_id", "customer_id", "sales_rep_id", "sales_rep_ssn", "sales_rep_first_name",
                "sales_rep_last_name", "sales_rep_address", "sales_rep_city", "sales_rep_state", "sales_rep_zip",
                "shipping_address_attention", "shipping_address_address", "shipping_address_city",
                "shipping_address_state", "shipping_address_zip", "product_id", "product_quantity",
                "product_sold_price"]
# Fixed-width layout of the same fields: 1-based (start, length).
FIXED_LAYOUT = [(1, 15), (16, 40), (56, 40), (96, 40), (136, 15), (151, 15), (166, 15), (181, 40), (221, 20),
                (241, 2), (243, 5), (248, 30), (278, 40), (318, 20), (338, 2), (340, 5), (345, 40), (385, 5),
                (390, 20)]
ORDER_TYPES = {"submitted_at": "timestamp", "order_id": "bigint", "customer_id": "bigint",
               "product_quantity": "int", "product_sold_price": "decimal(22,2)"}
# Split on commas outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_format(batch_file: str | Column) -> Column:
    """Layout of an order backup file from its suffix: fixed, tab or comma."""
    f = F.col(batch_file) if isinstance(batch_file, str) else batch_file
    return (F.when(f.endswith(".txt"), F.lit("fixed")).when(f.endswith(".tsv"), F.lit("tab"))
            .when(f.endswith(".csv"), F.lit("comma")))


def _unquote(c: Column) -> Column:
    return F.when(c.rlike(r'^\s*".*"\s*$'), F.regexp_replace(F.regexp_extract(c, r'^\s*"(.*)"\s*$', 1), '""', '"')) \
        .otherwise(c)


def _split(line: Column, fmt: Column) -> Column:
    return F.when(fmt == "tab", F.split(line, "\t")).otherwise(
        F.transform(F.split(line, _CSV_SPLIT), _unquote))


def _null_text(c: Column) -> Column:
    t = trim_ws(c)
    return F.when((F.lower(t) == "null") | (t == ""), F.lit(None).cast("string")).otherwise(t)


def unify_order_lines(batches: DataFrame) -> DataFrame:
    """One row per data line with every order field as trimmed text (``null`` -> null),
    plus ``ingest_file`` and ``line_no``."""
    x = batches.withColumn("_fmt", file_format("batch_file"))
    delimited = F.col("_fmt").isin("tab", "comma")
    headers = (x.filter(delimited & (F.col("line_no") == 0))
               .select(F.col("batch_file").alias("_h_file"),
                       F.transform(_split(F.col("line"), F.col("_fmt")), lambda h: F.lower(trim_ws(h))).alias("_names")))
    data = x.filter(F.col("_fmt").isNotNull() & ~(delimited & (F.col("line_no") == 0)))
    data = data.join(headers, data["batch_file"] == headers["_h_file"], "left")
    # Split and map once per line, as columns of their own: Spark does not share a
    # subexpression across the conditional branches of 19 field extractions, and keeps a
    # projection separate when inlining it would repeat an expensive expression.
    data = data.withColumn("_vals", F.when(F.col("_fmt") != "fixed", _split(F.col("line"), F.col("_fmt"))))
    n = F.least(F.size("_names"), F.size("_vals"))
    data = data.withColumn("_map", F.when(F.col("_names").isNotNull(),
                                          F.map_from_arrays(F.slice(F.col("_names"), 1, n), F.slice(F.col("_vals"), 1, n))))
    fields = []
    for name, (start, length) in zip(ORDER_FIELDS, FIXED_LAYOUT):
        raw = F.when(F.col("_fmt") == "fixed", F.substring("line", start, length)).otherwise(
            F.try_element_at(F.col("_map"), F.lit(name)))
        fields.append(_null_text(raw).alias(name))
    return data.select(F.col("batch_file").alias("ingest_file"), "line_no", *fields)


def type_order_lines(text_lines: DataFrame) -> DataFrame:
    """Cast the text fields; a value that does not cast is null."""
    out = []
    for c in text_lines.columns:
        if c == "submitted_at":
            out.append(F.timestamp_seconds(F.col(c).try_cast("bigint")).alias(c))
        elif c in ORDER_TYPES:
            out.append(F.col(c).try_cast(ORDER_TYPES[c]).alias(c))
        else:
            out.append(F.col(c))
    return text_lines.select(*out)


def unify_order_batches(batches: DataFrame) -> DataFrame:
    """Typed order line table from raw backup file lines."""
    return type_order_lines(unify_order_lines(batches))


def file_stamp(batch_file: str | Column) -> Column:
    """The first run of exactly 14 digits in a file name, as a timestamp (yyyyMMddHHmmss)."""
    f = F.col(batch_file) if isinstance(batch_file, str) else batch_file
    digits = F.regexp_extract(f, r"(?<![0-9])([0-9]{14})(?![0-9])", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")))


def read_order_files(spark, folder: str) -> DataFrame:
    """Order backup files read straight from a folder: fixed-width ``*.txt`` through the
    text reader, ``*.tsv`` and ``*.csv`` through the CSV reader with their header lines
    (which handles quoting natively), all fields as text, then unioned by name and typed.
    Each row keeps its source file in ``ingest_file``."""
    present = {os.path.splitext(f)[1] for f in os.listdir(folder)}
    parts = []
    if ".txt" in present:
        fixed = spark.read.text(os.path.join(folder, "*.txt")).select(
            F.col("_metadata.file_name").alias("ingest_file"),
            *[F.substring("value", s, n).alias(name) for name, (s, n) in zip(ORDER_FIELDS, FIXED_LAYOUT)])
        parts.append(fixed)
    for suffix, sep in ((".tsv", "\t"), (".csv", ",")):
        if suffix not in present:
            continue
        d = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
             .csv(os.path.join(folder, f"*{suffix}")))
        d = d.toDF(*[c.strip().lower() for c in d.columns])
        parts.append(d.select(F.col("_metadata.file_name").alias("ingest_file"),
                              *[(F.col(c) if c in d.columns else F.lit(None)).cast("string").alias(c) for c in ORDER_FIELDS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cleaned = out.select("ingest_file", *[_null_text(F.col(c)).alias(c) for c in ORDER_FIELDS])
    return type_order_lines(cleaned)
