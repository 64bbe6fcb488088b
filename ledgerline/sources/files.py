"""File sources and sinks beyond plain Parquet tables.

Readers declare schemas where they can (inference reads the data twice and drifts);
writers choose codec, mode, partitioning and file count. Every function hands Spark one
declarative read or write, so scans stay parallel per file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_instant
from ledgerline.functions.text import trim_ws


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet files, optionally read under a given schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema=None,
             multiline: bool = False, quote: str = '"', escape: str = '"') -> DataFrame:
    """Delimited text; quoted fields may hold the separator and, with ``multiline``, newlines."""
    r = spark.read.option("sep", sep).option("header", header).option("quote", quote).option("escape", escape) \
        .option("multiLine", multiline).option("mode", "PERMISSIVE")
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def scan_json(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """JSON lines, or whole JSON documents with ``multiline``."""
    r = spark.read.option("multiLine", multiline)
    return (r.schema(schema) if schema is not None else r).json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, with the file it came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file_name"))


def slice_fixed_width(lines: DataFrame, layout: list[tuple[str, int, int]], col: str = "value") -> DataFrame:
    """Cut lines by 1-based (name, start, length); fields are trimmed, empty becomes null."""
    fields = []
    for name, start, length in layout:
        v = trim_ws(F.substring(F.col(col), start, length))
        fields.append(F.when(v != "", v).alias(name))
    return lines.select(*fields, *[c for c in lines.columns if c != col])


def scan_fixed_width(spark: SparkSession, path: str, layout: list[tuple[str, int, int]]) -> DataFrame:
    """Fixed-width text files cut by a (name, start, length) layout."""
    return slice_fixed_width(scan_text(spark, path), layout)


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema=None) -> DataFrame:
    """XML records under ``row_tag`` as rows."""
    r = spark.read.format("xml").option("rowTag", row_tag)
    return (r.schema(schema) if schema is not None else r).load(path)


def with_lineage(df: DataFrame, ingested_at) -> DataFrame:
    """Add the source file name (from the scan's metadata column) and the ingest time."""
    return df.withColumn("ingest_file", F.col("_metadata.file_name")) \
        .withColumn("ingested_at", utc_instant(ingested_at))


def promote_header(df: DataFrame, marker_col: str, marker: str) -> DataFrame:
    """Use the one row whose ``marker_col`` equals ``marker`` as column names, and drop it.

    Only that single row reaches the driver (its values become the column names).
    """
    header = df.filter(F.col(marker_col) == marker).limit(1).collect()
    if not header:
        return df
    names = [str(v) if v is not None else c for v, c in zip(header[0], df.columns)]
    return df.filter((F.col(marker_col) != marker) | F.col(marker_col).isNull()).toDF(*names)


def names_from_manifest(df: DataFrame, manifest: list[dict], position_key: str = "position",
                        name_key: str = "name") -> DataFrame:
    """Name positional columns from an ordered manifest of {position, name} entries."""
    ordered = [m[name_key] for m in sorted(manifest, key=lambda m: m[position_key])]
    return df.toDF(*ordered[:len(df.columns)], *df.columns[len(ordered):])


def sheet_rows(sheet: DataFrame) -> DataFrame:
    """A sheet export (``columns[]`` with id and title, ``rows[]`` with ``cells[]`` of
    columnId and value) to one row per sheet row and one column per title.

    Cells are exploded and joined to their column titles, then pivoted; the pivot values
    are the sheet's own titles, which are few.
    """
    cols = sheet.select(F.explode("columns").alias("c")).select(F.col("c.id").alias("column_id"),
                                                                  F.col("c.title").alias("title"))
    cells = sheet.select(F.explode("rows").alias("r")).select(F.col("r.id").alias("row_id"),
                                                                F.explode("r.cells").alias("cell")) \
        .select("row_id", F.col("cell.columnId").alias("column_id"), F.col("cell.value").cast("string").alias("value"))
    titles = [r.title for r in cols.select("title").distinct().orderBy("title").collect()]
    return cells.join(cols, "column_id").groupBy("row_id").pivot("title", titles).agg(F.first("value"))


def flatten_attributes(df: DataFrame) -> DataFrame:
    """Unwrap ``{Value}`` / ``{url}`` structs, serialise arrays and maps to JSON text, and
    merge columns whose names differ only by case (first non-null wins)."""
    out = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if t == "struct":
            names = {s.name.lower(): s.name for s in f.dataType.fields}
            inner = names.get("value") or names.get("url")
            out.append((f.name, c.getField(inner).cast("string") if inner else F.to_json(c)))
        elif t in ("array", "map"):
            out.append((f.name, F.to_json(c)))
        else:
            out.append((f.name, c))
    groups: dict[str, list] = {}
    for name, expr in out:
        groups.setdefault(name.lower(), []).append((name, expr))
    return df.select(*[F.coalesce(*[e.cast("string") if len(v) > 1 else e for _, e in v]).alias(v[0][0])
                       for v in groups.values()])


# ---------------------------------------------------------------- sinks

def sink_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite",
                 partition_by: list[str] | None = None) -> str:
    """Write Parquet with a codec, mode and partition columns."""
    w = df.write.mode(mode).option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, codec: str | None = None,
             mode: str = "overwrite") -> str:
    """Write delimited text, optionally compressed."""
    w = df.write.mode(mode).option("sep", sep).option("header", header)
    if codec:
        w = w.option("compression", codec)
    w.csv(path)
    return path


def sink_json(df: DataFrame, path: str, codec: str | None = None, mode: str = "overwrite") -> str:
    """Write JSON lines, optionally compressed."""
    w = df.write.mode(mode)
    if codec:
        w = w.option("compression", codec)
    w.json(path)
    return path


def sink_table(df: DataFrame, name: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Create or replace a catalog table, optionally partitioned."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return name


def convert_format(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str,
                   read_options: dict | None = None, write_options: dict | None = None) -> str:
    """Read one format, write another (JSON to Parquet, comma to pipe, ...)."""
    df = spark.read.format(src_format).options(**(read_options or {})).load(src)
    df.write.mode("overwrite").format(dst_format).options(**(write_options or {})).save(dst)
    return dst


def compact_files(spark: SparkSession, src: str, dst: str, files: int, by: list[str] | None = None) -> str:
    """Rewrite a Parquet table into ``files`` files: ``coalesce`` when only merging
    partitions, ``repartition`` (a shuffle) when rows should be clustered ``by`` columns."""
    df = spark.read.parquet(src)
    df = df.repartition(files, *by) if by else df.coalesce(files)
    df.write.mode("overwrite").parquet(dst)
    return dst


def scan_table(spark: SparkSession, name: str, sql: str | None = None) -> DataFrame:
    """A catalog table or view by name, or the result of a SQL query over catalog tables."""
    return spark.sql(sql) if sql else spark.table(name)


def from_rows(spark: SparkSession, rows, schema=None) -> DataFrame:
    """A small lookup table from lists, dicts, ``Row`` objects or a pandas frame."""
    return spark.createDataFrame(rows, schema)
