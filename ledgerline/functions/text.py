"""String cleansing expressions.

All functions return Column expressions so they run inside whole-stage code generation;
none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Placeholder texts that stand for "no value" in raw deliveries (compared trimmed and
# lower-cased): empty, null, dash, n/a, not provided, not avail.
PLACEHOLDERS = ("", "null", "-", "n/a", "not provided", "not avail")

# White space characters collapsed by ``collapse_spaces``: blank, tab, newline, carriage
# return, form feed, vertical tab and the no-break space.
_WS = r"[ \t\n\r\f\x0B\u00a0]"


def col_of(c: str | Column) -> Column:
    """A Column from a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def collapse_spaces(c: str | Column) -> Column:
    """Trim, then replace each inner run of white space by one blank."""
    return F.regexp_replace(trim_ws(c), rf"{_WS}+", " ")


def is_placeholder(c: str | Column, tokens=PLACEHOLDERS) -> Column:
    """True when the trimmed, lower-cased value is one of ``tokens``."""
    return F.lower(trim_ws(c)).isin(list(tokens))


def nullify(c: str | Column, tokens=PLACEHOLDERS) -> Column:
    """Null for placeholder values, the value itself otherwise (untrimmed)."""
    c = col_of(c)
    return F.when(is_placeholder(c, tokens), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: str | Column, tokens=PLACEHOLDERS) -> Column:
    """Trimmed value, or null when it is a placeholder."""
    t = trim_ws(c)
    return F.when(F.lower(t).isin(list(tokens)), F.lit(None).cast("string")).otherwise(t)


def title_case(c: str | Column) -> Column:
    """Capitalise each run of letters: first letter upper, the rest lower (``O'Dell``).

    Unlike ``initcap``, which only looks at blanks, every non-letter starts a new word.
    """
    lowered = F.lower(col_of(c))
    # Split into letter runs and separators, upper-case the first letter of each run.
    parts = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.when(p.rlike(r"^\p{L}"),
                                            F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
                    .otherwise(p)),
        "")


def trim_all_strings(df: DataFrame, collapse: bool = False) -> DataFrame:
    """Trim every string column (optionally collapsing inner white space) in one select."""
    fn = collapse_spaces if collapse else trim_ws
    return df.select(*[
        fn(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def nullify_all_strings(df: DataFrame, tokens=PLACEHOLDERS) -> DataFrame:
    """Turn placeholder values of every string column into nulls, others untouched."""
    return df.select(*[
        nullify(f.name, tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def mask(c: str | Column) -> Column:
    """Overwrite every value, null included, with ``***``."""
    return F.lit("***")


def shorten(c: str | Column, abbreviations: list[tuple[str, str]], width: int) -> Column:
    """Clean, abbreviate whole words while longer than ``width``, then truncate.

    Each abbreviation rule is applied in order, only while the text is still too long,
    and replaces every occurrence of that word. Runs as one ``aggregate`` over a rule
    array, so the whole chain stays a single JVM expression.
    """
    cleaned = F.upper(collapse_spaces(c))
    rules = F.array(*[F.struct(F.lit(rf"\b{w}\b").alias("p"), F.lit(r).alias("r")) for w, r in abbreviations])
    abbreviated = F.aggregate(
        rules, cleaned,
        lambda acc, rule: F.when(F.char_length(acc) > width,
                                 F.regexp_replace(acc, rule["p"], rule["r"])).otherwise(acc))
    return F.rtrim(F.substring(abbreviated, 1, width))
