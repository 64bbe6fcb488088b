"""Natural and surrogate key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_of, trim_ws

# Separator between the parts of a natural key before hashing.
KEY_SEPARATOR = "||"
# Surrogate key of the unknown member.
UNKNOWN_KEY = "0"


def normalize_id(c: str | Column) -> Column:
    """Trim an identifier and remove one trailing ``.0`` (``12345.0`` -> ``12345``)."""
    return F.regexp_replace(trim_ws(c), r"\.0$", "")


def natural_key(*parts: str | Column) -> Column:
    """Parts joined by ``||``; null when any part is null."""
    cols = [col_of(p) for p in parts]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.concat_ws(KEY_SEPARATOR, *[c.cast("string") for c in cols]))


def hash_key(*parts: str | Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``||``; ``'0'`` if any part is null.

    Hash only strings, integers and dates: the text of floating values differs between
    engines, so the key would not be reproducible elsewhere.
    """
    return F.coalesce(F.sha2(natural_key(*parts), 256), F.lit(UNKNOWN_KEY))


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of a value's text."""
    return F.sha2(col_of(c).cast("string"), 256)
