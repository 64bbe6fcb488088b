"""Version history: validity intervals, point-in-time states, snapshots and load metrics."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import OPEN_END, utc_date, utc_instant
from ledgerline.operators.versions import newest_per_key


def effective_dating(versions: DataFrame, keys: list[str], from_col: str, order_col: str = "_modified") -> DataFrame:
    """Validity intervals from a version history.

    Per (keys, ``from_col``) the newest version by ``order_col`` is kept; ``valid_to`` is
    the next ``valid_from`` of the same key minus one day, the newest version ends on
    2999-12-12 and carries ``is_current``. The same key columns partition and join, so
    intervals of one key never overlap and leave no gap.
    """
    v = newest_per_key(versions.withColumnRenamed(from_col, "valid_from"), keys + ["valid_from"], order_col)
    w = Window.partitionBy(*keys).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return v.withColumn("valid_to", F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END))) \
        .withColumn("is_current", nxt.isNull())


def state_as_of(history: DataFrame, keys: list[str], as_of, order_col: str = "_modified",
                inclusive: bool = True, live_only: bool = True, deleted_col: str = "_deleted") -> DataFrame:
    """The table as it stood at ``as_of``, rebuilt from its delivery history."""
    ts = utc_instant(as_of)
    rows = history.filter(F.col(order_col) <= ts if inclusive else F.col(order_col) < ts)
    state = newest_per_key(rows, keys, order_col)
    return state.filter(~F.col(deleted_col)) if live_only else state


def month_end_snapshots(history: DataFrame, keys: list[str], first: dt.date, last: dt.date,
                        order_col: str = "_modified", deleted_col: str = "_deleted") -> DataFrame:
    """Monthly snapshots in one pass over the history.

    The state at month start M is the newest version with ``order_col`` before M. Only a
    month's newest version can be such a state; it is the state for the months M after
    its own month up to the month of the next such version, so each is expanded to
    those months only: the work is proportional to the snapshot rows written, not to
    months x table size. ``_archive`` is the month before M. Deleted states are left out.
    """
    # Only the newest version of each month can be a month-start state, so versions are
    # first reduced per (key, month) by an aggregation; the window below then sorts at
    # most one row per month for a key, however many versions that key has.
    monthly = newest_per_key(history.withColumn("_vmonth", F.trunc(utc_date(order_col), "month")),
                             keys + ["_vmonth"], order_col)
    nxt = F.lead(order_col).over(Window.partitionBy(*keys).orderBy("_vmonth"))
    x = monthly.withColumn("_next", nxt).drop("_vmonth")
    # First month start strictly after the version time.
    start = F.add_months(F.trunc(utc_date(order_col), "month"), 1)
    # Last month start at or before the next version time, capped at the last snapshot.
    end = F.least(F.coalesce(F.trunc(utc_date("_next"), "month"), F.lit(last)), F.lit(last))
    x = x.withColumn("_from", F.greatest(start, F.lit(first))).withColumn("_to", end)
    x = x.filter((F.col("_from") <= F.col("_to")) & ~F.col(deleted_col))
    months = x.withColumn("_m", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    return months.withColumn("_archive", F.add_months("_m", -1)).drop("_next", "_from", "_to", "_m")


def load_metrics(before: DataFrame, after: DataFrame, keys: list[str], group_col: str,
                 deleted_col: str = "_deleted") -> DataFrame:
    """Inserted, updated, deleted and unchanged key counts between two table states.

    inserted: key only after; deleted: live before and flagged deleted after, or gone
    after; unchanged: every column equal; updated: live after, and any column differs. A key that was
    deleted before and after, in another version, counts nowhere.
    """
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    j = b.join(a, keys, "full")
    same = reduce(lambda x, y: x & y, [F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")) for c in cols])
    in_b, in_a = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    deleted = in_b & ~F.col(f"_b.{deleted_col}") & (~in_a | F.col(f"_a.{deleted_col}"))
    kind = (F.when(~in_b, "inserted").when(deleted, "deleted").when(in_a & same, "unchanged")
            .when(in_a & ~F.col(f"_a.{deleted_col}"), "updated").otherwise("gone"))
    g = j.select(*keys, kind.alias("_kind"))
    return g.groupBy(group_col).agg(*[F.count_if(F.col("_kind") == k).cast("bigint").alias(k)
                                      for k in ("inserted", "updated", "deleted", "unchanged")])
