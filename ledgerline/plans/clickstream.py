"""Shop clickstream analytics over the tracking feed.

Event times are epoch microseconds; calendar days are UTC days computed from them.
Per-user aggregations collect at most one entry per shop item, so a very active user
costs a catalogue-sized set, not a volume-sized one; Spark combines those sets before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date_of_micros
from ledgerline.functions.text import trim_ws
from ledgerline.operators.sessions import sessions
from ledgerline.sources.nested import flat_tables, with_row_key
from ledgerline.sources.stored import stored
from ledgerline.sources.tables import Tables

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def clean_email(c: str) -> F.Column:
    """Trimmed, lower-cased address; null when missing or empty."""
    e = F.lower(trim_ws(c))
    return F.when(e != "", e)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).web_events


def revenue_by_traffic_source(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Total and average purchase revenue of the ``k`` sources with the most revenue.

    Exact repeats count once; they are removed after the purchase filter, which keeps
    the de-duplicating shuffle to purchase rows only.
    """
    ev = _events(spark, root)
    purchases = ev.filter(F.col("ecommerce.purchase_revenue_in_usd").isNotNull()).distinct()
    g = purchases.groupBy("traffic_source").agg(
        F.round(F.sum("ecommerce.purchase_revenue_in_usd"), 2).alias("total_rev"),
        F.round(F.avg("ecommerce.purchase_revenue_in_usd"), 2).alias("avg_rev"))
    return g.orderBy(F.desc("total_rev"), F.asc("traffic_source")).limit(k)


def daily_users(ev: DataFrame) -> DataFrame:
    """Exact distinct users per UTC day of the event time."""
    return ev.select(utc_date_of_micros("event_timestamp").alias("day"), "user_id") \
        .groupBy("day").agg(F.count_distinct("user_id").alias("active_users"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per UTC day, in day order."""
    return daily_users(_events(spark, root)).orderBy("day")


def approx_daily_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative standard deviation
    ``rsd``); one fixed-size sketch per day, merged across partitions."""
    ev = _events(spark, root)
    return ev.groupBy(utc_date_of_micros("event_timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))


def active_users_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the daily distinct-user counts per weekday, Mon to Sun."""
    d = daily_users(_events(spark, root))
    g = d.groupBy(F.weekday("day").alias("_wd")).agg(F.avg("active_users").alias("avg_users"))
    names = F.array(*[F.lit(w) for w in WEEKDAYS])
    return g.orderBy("_wd").select(F.element_at(names, F.col("_wd") + 1).alias("weekday"), "avg_users")


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per ISO-8601 week (the week-based year is the year of its Thursday)."""
    ev = _events(spark, root).select(utc_date_of_micros("event_timestamp").alias("day"), "user_id")
    thursday = F.date_add("day", F.lit(3) - F.weekday("day"))
    return ev.groupBy(F.year(thursday).alias("week_year"), F.weekofyear("day").alias("week")) \
        .agg(F.count_distinct("user_id").alias("active_users"))


def _user_emails(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).shop_users.select("user_id", clean_email("email").alias("email"))


def purchase_options(spark: SparkSession, root: str) -> DataFrame:
    """Mattress sizes and qualities bought by each buyer, parsed from item names."""
    ev = _events(spark, root).filter(F.col("event_name") == "finalize")
    items = ev.select("user_id", F.explode("items").alias("i")).select(
        "user_id", F.split(F.col("i.item_name"), " ").alias("w"))
    mattress = items.filter((F.size("w") == 3) & (F.element_at("w", -1) == "Mattress"))
    g = mattress.groupBy("user_id").agg(F.sort_array(F.collect_set(F.element_at("w", 2))).alias("sizes"),
                                        F.sort_array(F.collect_set(F.element_at("w", 1))).alias("qualities"))
    return g.join(_user_emails(spark, root), "user_id", "left").select("user_id", "email", "sizes", "qualities")


def carts(ev: DataFrame) -> DataFrame:
    """Per user: sorted distinct item ids over all their events, and whether they bought."""
    x = ev.select("user_id", "event_name", F.explode_outer("items.item_id").alias("item_id"))
    return x.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("cart"),
                                    F.max(F.col("event_name") == "finalize").alias("converted"))


def abandoned_cart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Shop users with a non-empty cart and no completed purchase, with their normalized e-mail."""
    c = carts(_events(spark, root))
    c = c.filter((F.size("cart") > 0) & ~F.col("converted"))
    return _user_emails(spark, root).join(c, "user_id").select("user_id", "email", "cart")


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Cart contents of shop users who added items but never completed a purchase."""
    return abandoned_cart_rows(spark, root)


def abandoned_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Number of abandoned carts holding each shop item (0 for items in none)."""
    per_item = abandoned_cart_rows(spark, root).select(F.explode("cart").alias("item_id")) \
        .groupBy("item_id").agg(F.count(F.lit(1)).alias("abandoned_count"))
    items = Tables(spark, root).shop_products.select("item_id", "name")
    return items.join(per_item, "item_id", "left").select(
        "item_id", "name", F.coalesce("abandoned_count", F.lit(0)).cast("bigint").alias("abandoned_count"))


def purchase_revenue_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and coupon units per item over completed purchases (repeats once)."""
    ev = _events(spark, root).filter(F.col("event_name") == "finalize").distinct()
    items = ev.select(F.explode("items").alias("i")).select("i.*")
    g = items.groupBy("item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.round(F.sum("item_revenue_in_usd"), 2).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("coupon").isNotNull(), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("coupon_units"))
    names = Tables(spark, root).shop_products.select("item_id", "name")
    return g.join(names, "item_id", "left").select("item_id", "name", "units", "revenue", "coupon_units")


def user_emails_clean(spark: SparkSession, root: str) -> DataFrame:
    """One user per normalized e-mail address: the earliest first touch, then smaller id."""
    u = Tables(spark, root).shop_users.select(clean_email("email").alias("email"), "user_id",
                                              "user_first_touch_timestamp").filter(F.col("email").isNotNull())
    g = u.groupBy("email").agg(F.min(F.struct("user_first_touch_timestamp", "user_id")).alias("_u"))
    return g.select("email", F.col("_u.user_id").alias("user_id"),
                    F.timestamp_micros(F.col("_u.user_first_touch_timestamp")).alias("first_touch"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly cohort of new users that is active in the months after first contact.

    Events are reduced to one row per user and month before the users are joined.
    """
    t = Tables(spark, root)
    cohort, month = (F.trunc(utc_date_of_micros(c), "month") for c in ("user_first_touch_timestamp", "event_timestamp"))
    users = t.shop_users.select("user_id", cohort.alias("cohort"))
    sizes = users.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    months = t.web_events.select("user_id", month.alias("month")).distinct()
    active = (months.join(users, "user_id").filter("month >= cohort")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_users")))
    return active.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active_users",
                                               (F.col("active_users") / F.col("cohort_size")).alias("retention"))


FUNNEL = ["main", "product", "add_item", "cart", "checkout", "finalize"]


def checkout_funnel(spark: SparkSession, root: str, steps: list[str] = FUNNEL) -> DataFrame:
    """Users per traffic source who reach each step in order, and their share of the step before.

    Each step needs one aggregation to a row per user, so a very active user costs no memory.
    """
    events = _events(spark, root).filter("user_id is not null and event_timestamp is not null") \
        .select("user_id", "event_name", "event_timestamp", "traffic_source")
    reached = events.filter(F.col("event_name") == steps[0]).groupBy("user_id") \
        .agg(F.min(F.struct("event_timestamp", "traffic_source")).alias("m")) \
        .select("user_id", "m.traffic_source", F.col("m.event_timestamp").alias("at"), F.lit(1).alias("step"))
    for number, name in enumerate(steps[1:], 2):
        after = events.filter(F.col("event_name") == name).select("user_id", F.col("event_timestamp").alias("next"))
        reached = reached.join(after, "user_id", "left").groupBy("user_id", "traffic_source", "at", "step") \
            .agg(F.min(F.when(F.col("next") >= F.col("at"), F.col("next"))).alias("next")) \
            .select("user_id", "traffic_source", F.when(F.col("step") == number - 1, F.coalesce("next", "at"))
                    .otherwise(F.col("at")).alias("at"),
                    F.when((F.col("step") == number - 1) & F.col("next").isNotNull(), number).otherwise(F.col("step")).alias("step"))
    counts = reached.groupBy("traffic_source").agg(*[F.count_if(F.col("step") >= n).alias(f"s{n}") for n in range(1, len(steps) + 1)])
    rows = [F.struct(F.lit(n).alias("step"), F.lit(name).alias("event_name"), F.col(f"s{n}").alias("users"),
                     (F.try_divide(F.col(f"s{n}"), F.col(f"s{max(n - 1, 1)}"))).alias("step_rate"))
            for n, name in enumerate(steps, 1)]
    return counts.select("traffic_source", F.inline(F.array(*rows)))


# Time zones of the states outside US Eastern time.
STATE_ZONES = {"America/Chicago": ["AL", "IL", "MN", "TX", "WI"], "America/Denver": ["CO"], "America/Phoenix": ["AZ"],
               "America/Los_Angeles": ["CA", "WA"], "America/Anchorage": ["AK"]}


def purchases_by_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers and revenue per weekday and hour of the customer's own local time."""
    bought = _events(spark, root).filter("event_name = 'finalize' and geo.state is not null").distinct()
    zone = F.lit("America/New_York")
    for name, states in STATE_ZONES.items():
        zone = F.when(F.col("geo.state").isin(states), name).otherwise(zone)
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(event_timestamp as decimal(20,0)) / 1000000)")
    local = bought.withColumn("at", F.convert_timezone(F.lit("UTC"), zone, utc))
    return local.groupBy((F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour")).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum(F.coalesce("ecommerce.purchase_revenue_in_usd", F.lit(0.0))).alias("revenue"))


ACTIVITIES = {"main": "main_time", "product": "product_time", "add_item": "add_item_time", "cart": "cart_time", "checkout": "checkout_time"}


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of shop users, cut by pauses of more than 30 minutes, with the microseconds spent on each activity."""
    ev = _events(spark, root)
    seen = ev.select("user_id", "event_timestamp", "event_name", F.md5(F.to_json(F.struct(*ev.columns))).alias("digest")).distinct()
    found = sessions(seen, "user_id", "event_timestamp", "event_name", ACTIVITIES, "other_time")
    return found.select("user_id", "session_start", "session_end", "events", *ACTIVITIES.values(), "other_time")


def flatten_web_events(spark: SparkSession, root: str) -> DataFrame:
    """The nested clickstream written as flat tables, one of events and one of their items; returns the items with their event."""
    tables = {name: stored(rows, name) for name, rows in flat_tables(with_row_key(_events(spark, root), "event_key"), "event_key", "events").items()}
    items = tables["events_items"].drop("element_key", "element_is_present").withColumnRenamed("parent_key", "event_key")
    fields = [c for c in items.columns if c not in ("event_key", "position")]
    return items.join(tables["events"].select("event_key", "user_id", "event_timestamp"), "event_key") \
        .select("event_key", "user_id", "event_timestamp", "position", *fields)
