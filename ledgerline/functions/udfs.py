"""User-defined functions, for logic the built-in functions cannot express.

Built-in column functions stay inside generated JVM code; a Python UDF sends every row
to a Python worker. When Python is needed, the pandas (Arrow-batched) form is the one to
use: it moves column batches instead of pickled rows. The helpers below wrap the three
forms so a function can be used from the DataFrame API and from SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def python_udf(fn: Callable, return_type: str = "string"):
    """Row-at-a-time UDF (the slow path; prefer ``vectorized``)."""
    return F.udf(fn, return_type)


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str = "string"):
    """Series-to-series pandas UDF, evaluated on Arrow batches."""
    return F.pandas_udf(fn, return_type)


def register_sql_function(spark: SparkSession, name: str, udf) -> None:
    """Make a UDF (plain or pandas) callable from Spark SQL under ``name``."""
    spark.udf.register(name, udf)


def _initials(names: pd.Series) -> pd.Series:
    """First letter of every word, upper-cased (``mary ann lee`` -> ``MAL``)."""
    return names.str.split().map(lambda ws: "".join(w[0] for w in ws).upper() if isinstance(ws, list) else None)


def initials(col):
    """Column of initials, computed by a pandas UDF (built on first use, once a session exists)."""
    return _initials_udf()(col)


@lru_cache(maxsize=1)
def _initials_udf():
    return vectorized(_initials, "string")
