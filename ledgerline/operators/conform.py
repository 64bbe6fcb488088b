"""Conforming tables: column names, schemas, audit columns and value standardization.

Each function builds a single ``select`` over the columns, so a chain of them stays one
projection for Catalyst to prune and fold, instead of a loop of ``withColumn`` calls.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NullType, StringType

from ledgerline.functions.dates import EARLIEST, partition_month, utc_instant
from ledgerline.functions.text import clean_text, trim_ws


def clean_column_names(df: DataFrame) -> DataFrame:
    """Remove characters outside ``[A-Za-z0-9_]`` from column names."""
    return df.toDF(*[re.sub(r"[^A-Za-z0-9_]", "", c) for c in df.columns])


def upper_snake(name: str) -> str:
    """camelCase (or any case) to UPPER_SNAKE, without a trailing ``__c``."""
    name = re.sub(r"__c$", "", name)
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"_+", "_", re.sub(r"[^A-Za-z0-9]", "_", name)).strip("_").upper()


def column_names_upper_snake(df: DataFrame) -> DataFrame:
    """Rename every column to UPPER_SNAKE."""
    return df.toDF(*[upper_snake(c) for c in df.columns])


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of same-named columns (renamed by position, then selected)."""
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    seen: dict[str, int] = {}
    for i, c in enumerate(df.columns):
        seen.setdefault(c, i)
    return positional.select(*[F.col(f"_c{i}").alias(c) for c, i in seen.items()])


def order_columns(df: DataFrame) -> DataFrame:
    """Key columns (``_ID`` and ``*_ID``, sorted) first, then other audit columns starting
    with ``_`` (sorted), then the data columns in their order."""
    keys = sorted(c for c in df.columns if c.upper().endswith("_ID"))
    audit = sorted(c for c in df.columns if c.startswith("_") and c not in keys)
    rest = [c for c in df.columns if c not in keys and c not in audit]
    return df.select(*keys, *audit, *rest)


def conform_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Project to ``schema`` (name -> type): add missing columns as typed nulls, cast with
    ``try_cast`` (a bad value becomes null instead of failing the job), and turn untyped
    null columns into strings."""
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for name, type_text in schema.items():
        if name not in present:
            cols.append(F.lit(None).cast(type_text).alias(name))
        elif isinstance(present[name], NullType):
            cols.append(F.col(name).cast("string").try_cast(type_text).alias(name))
        else:
            cols.append(F.col(name).try_cast(type_text).alias(name))
    return df.select(*cols)


def void_to_string(df: DataFrame) -> DataFrame:
    """Untyped (all-null) columns cast to string, so they can be written."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, NullType) else F.col(f.name)
                       for f in df.schema.fields])


def nullify_nan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN becomes null in floating-point columns (other columns are left as they are)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    chosen = floats if cols is None else floats & set(cols)
    return df.select(*[F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def fix_dates(df: DataFrame, cols: list[str], earliest: dt.date = EARLIEST,
              sentinels: dict | None = None) -> DataFrame:
    """Dates before ``earliest`` become null; known sentinel dates are replaced."""
    out = []
    for c in df.columns:
        if c in cols:
            e = F.col(c)
            for bad, good in (sentinels or {}).items():
                e = F.when(e == F.lit(bad), F.lit(good).cast(df.schema[c].dataType)).otherwise(e)
            out.append(F.when(e >= F.lit(earliest), e).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_values(df: DataFrame) -> DataFrame:
    """The standard chain in one projection: untyped nulls to string, pre-1900 dates to
    null, strings trimmed, blank and placeholder texts to null."""
    df = void_to_string(df)
    out = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if isinstance(f.dataType, StringType):
            out.append(clean_text(f.name).alias(f.name))
        elif t in ("date", "timestamp", "timestamp_ntz"):
            out.append(F.when(F.col(f.name) >= F.lit(EARLIEST), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def replace_text(df: DataFrame, old: str, new: str, cols: list[str]) -> DataFrame:
    """Literal (not pattern) replacement across columns."""
    return df.select(*[F.replace(F.col(c), F.lit(old), F.lit(new)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def standardize_codes(df: DataFrame, lookup: DataFrame, col: str, code_col: str = "code",
                      value_col: str = "standard", active_col: str | None = "active") -> DataFrame:
    """Recode ``col`` from the active rows of a lookup table, else keep the value."""
    lk = lookup.filter(F.col(active_col)) if active_col else lookup
    lk = lk.select(F.col(code_col).alias("_code"), F.col(value_col).alias("_std")).dropDuplicates(["_code"])
    return df.join(lk, F.col(col) == F.col("_code"), "left") \
        .withColumn(col, F.coalesce("_std", F.col(col))).drop("_code", "_std")


def split_hierarchy(df: DataFrame, col: str, names: list[str], sep: str = ">") -> DataFrame:
    """``Region > Country > City`` to one trimmed column per level (null when absent)."""
    parts = F.split(F.col(col), re.escape(sep))
    return df.select("*", *[trim_ws(F.get(parts, i)).alias(n) for i, n in enumerate(names)])


def audit_columns(df: DataFrame, source: str, as_of: dt.datetime, deleted: bool = False,
                  subset: str | None = None) -> DataFrame:
    """Add load-audit columns: source, optional subset, deleted flag, load time and date."""
    cols = {"_SOURCE": F.lit(source), "_DELETED": F.lit(deleted), "_MODIFIED": utc_instant(as_of),
            "_DATE": F.lit(as_of.date())}
    if subset is not None:
        cols["_SUBSET"] = F.lit(subset)
    return df.withColumns(cols)


def with_partition_month(df: DataFrame, date_col: str, name: str = "_PART") -> DataFrame:
    """Month-start partition column, 1900-01-01 when the date is missing."""
    return df.withColumn(name, partition_month(date_col))


def unknown_member(df: DataFrame, key_col: str = "_ID", source_col: str | None = "_SOURCE") -> DataFrame:
    """Add the typed placeholder row: key '0', source 'DEFAULT', strings 'unknown',
    dates and timestamps 1900-01-01, flags false, numbers null."""
    spark = df.sparkSession
    values = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if f.name == key_col:
            v = F.lit("0")
        elif f.name == source_col:
            v = F.lit("DEFAULT")
        elif isinstance(f.dataType, StringType):
            v = F.lit("unknown")
        elif t == "date":
            v = F.lit(EARLIEST)
        elif t in ("timestamp", "timestamp_ntz"):
            v = utc_instant(EARLIEST)
        elif t == "boolean":
            v = F.lit(False)
        else:
            v = F.lit(None)
        values.append(v.cast(f.dataType).alias(f.name))
    return df.unionByName(spark.range(1).select(*values))


def update_rows(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` holds (an UPDATE ... SET ... WHERE as a projection)."""
    return df.select(*[F.when(predicate, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def migrate_table(df: DataFrame, add: dict[str, tuple[str, object]] | None = None,
                  rename: dict[str, str] | None = None, retype: dict[str, str] | None = None,
                  drop: list[str] | None = None) -> DataFrame:
    """Table migration as one projection: add columns with defaults, rename, retype
    (``try_cast``) and drop. The caller writes the result to a new location, with new
    partitioning if wanted."""
    add, rename, retype, drop = add or {}, rename or {}, retype or {}, drop or []
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        e = F.col(c).try_cast(retype[c]) if c in retype else F.col(c)
        cols.append(e.alias(rename.get(c, c)))
    for name, (type_text, default) in add.items():
        cols.append(F.lit(default).cast(type_text).alias(name))
    return df.select(*cols)

