"""Shopping sessions: delivered session tokens and sessions rebuilt from
inactivity gaps, their summaries, length distribution, daily conversion
and the product-to-product view transitions inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.calendar import MICROS_PER_SECOND, utc_date, whole_seconds_between
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.operators.sequence import hour_bucket, order_key, with_latest_flagged, with_previous
from shoplake.schema import VIEW

SESSION_GAP_SECONDS = 30 * 60


def _sessions(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("user_session").isNotNull())


def session_summary(clean: DataFrame) -> DataFrame:
    """Per delivered session token: users, first and last event, duration,
    events by type, distinct products and revenue."""
    return (
        _sessions(clean)
        .groupBy("user_session")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("event_count"),
            M.views().alias("view_count"),
            M.carts().alias("cart_count"),
            M.purchases().alias("purchase_count"),
            F.count_distinct("product_id").alias("distinct_products"),
            M.round_money(M.spend()).alias("revenue"),
        )
        .select(
            "user_session",
            "user_count",
            "first_event",
            "last_event",
            whole_seconds_between("last_event", "first_event").alias("duration_seconds"),
            "event_count",
            "view_count",
            "cart_count",
            "purchase_count",
            "distinct_products",
            "revenue",
        )
    )


def _per_session(clean: DataFrame) -> DataFrame:
    return _sessions(clean).groupBy("user_session").agg(
        F.count("*").alias("length"),
        F.min("event_time").alias("_start"),
        (M.carts() > 0).alias("_cart"),
        (M.purchases() > 0).alias("_purchase"),
    )


def session_length_distribution(clean: DataFrame) -> DataFrame:
    """Sessions by number of events, with how many of them bought and their
    share of all sessions (4 decimals)."""
    per_length = _per_session(clean).groupBy("length").agg(
        F.count("*").alias("sessions"), F.count_if("_purchase").alias("purchase_sessions")
    )
    total = per_length.agg(F.sum("sessions").alias("_all")).withColumn("_one", F.lit(1))
    return per_length.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "length", "sessions", "purchase_sessions", M.count_pct("sessions", "_all", 4).alias("share_pct")
    )


def session_conversion_daily(clean: DataFrame) -> DataFrame:
    """Per UTC date a session started: sessions, sessions with a cart, with a
    purchase, and the purchase share (2 decimals)."""
    return (
        _per_session(clean)
        .filter(F.col("_start").isNotNull())
        .groupBy(utc_date("_start").alias("session_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("_cart").alias("cart_sessions"),
            F.count_if("_purchase").alias("purchase_sessions"),
        )
        .withColumn("purchase_pct", M.count_pct("purchase_sessions", "sessions", 2))
    )


def gap_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Tag each timed event with ``session_start``: a user's session starts at
    an event more than ``gap_seconds`` after the user's previous event."""
    timed = events.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    order = order_key("event_time", "product_id", "event_type")
    with_prev = with_previous(timed, ["user_id"], order, hour_bucket(), ["event_time"], "_prev")
    gap = F.unix_micros("event_time") - F.unix_micros(F.col("_prev.event_time"))
    starts = F.col("_prev").isNull() | (gap > F.lit(gap_seconds * MICROS_PER_SECOND))
    tagged = with_latest_flagged(with_prev, ["user_id"], order, hour_bucket(), starts, ["event_time"], "_start")
    return tagged.withColumn("session_start", F.col("_start.event_time")).drop("_prev", "_start")


def inactivity_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions rebuilt per user from a 30-minute inactivity gap (a gap of
    exactly 30 minutes continues the session), ignoring session tokens."""
    return (
        gap_sessions(clean, gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            M.purchases().alias("purchase_count"),
            M.round_money(M.spend()).alias("revenue"),
        )
    )


def product_transitions(clean: DataFrame) -> DataFrame:
    """Moves from viewing one product to viewing a different one next, within
    a session ordered by time then product; repeated views of the same
    product are skipped without breaking the chain."""
    views = clean.filter(
        (F.col("event_type") == F.lit(VIEW))
        & F.col("user_session").isNotNull()
        & F.col("event_time").isNotNull()
    )
    order = order_key("event_time", "product_id")
    with_prev = with_previous(views, ["user_session"], order, hour_bucket(), ["product_id"], "_prev")
    moves = with_prev.filter(
        F.col("_prev").isNotNull() & (F.col("_prev.product_id") != F.col("product_id"))
    )
    return moves.groupBy(
        F.col("_prev.product_id").alias("from_product"), F.col("product_id").alias("to_product")
    ).agg(F.count("*").alias("transitions"), F.count_distinct("user_session").alias("sessions"))


def session_windows(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per-user inactivity-gap sessions: start, end, events and purchases."""
    return (
        gap_sessions(clean, gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            M.purchases().alias("purchase_count"),
        )
    )


def hourly_windows(clean: DataFrame) -> DataFrame:
    """Per UTC hour window of event time: events, distinct users, purchases."""
    return (
        clean.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
            M.purchases().alias("purchase_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_count",
            "active_users",
            "purchase_count",
        )
    )


def session_exit_products(clean: DataFrame) -> DataFrame:
    """Where browsing ends without buying: per product, the sessions without
    a purchase whose last view (latest time, then highest product id) was
    this product, its view rows, and exits per hundred views (2 decimals).

    Each session's last view is a ``max_by`` aggregate, combined map-side, so
    a long session is never gathered in one task.
    """
    timed = clean.filter(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
    per_session = timed.groupBy("user_session").agg(
        (M.purchases() > 0).alias("_bought"),
        F.max_by(
            F.when(F.col("event_type") == F.lit(VIEW), F.col("product_id")),
            F.when(F.col("event_type") == F.lit(VIEW), F.struct("event_time", "product_id")),
        ).alias("exit_product"),
    )
    exits = (
        per_session.filter(~F.col("_bought") & F.col("exit_product").isNotNull())
        .groupBy(F.col("exit_product").alias("product_id"))
        .agg(F.count("*").alias("exit_sessions"))
    )
    view_counts = clean.filter(F.col("event_type") == F.lit(VIEW)).groupBy("product_id").agg(
        F.count("*").alias("views")
    )
    return exits.join(view_counts, "product_id").select(
        "product_id", "exit_sessions", "views", M.count_pct("exit_sessions", "views", 2).alias("exit_pct")
    )


# DuckDB references for tests, over a ``shop_events`` view.
SESSION_SUMMARY_SQL = CLEAN_EVENTS_CTE + f"""
SELECT user_session, count(DISTINCT user_id) AS user_count,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
       count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS distinct_products,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS revenue
FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session
"""

_PER_SESSION = """
, per_session AS (
    SELECT user_session, count(*) AS length, min(event_time) AS start,
           count(*) FILTER (WHERE event_type = 'cart') > 0 AS has_cart,
           count(*) FILTER (WHERE event_type = 'purchase') > 0 AS has_purchase
    FROM clean_events WHERE user_session IS NOT NULL GROUP BY user_session
)"""

SESSION_LENGTH_DISTRIBUTION_SQL = CLEAN_EVENTS_CTE + _PER_SESSION + f"""
SELECT length, count(*) AS sessions, count(*) FILTER (WHERE has_purchase) AS purchase_sessions,
       {S.count_pct("count(*)", "(SELECT count(*) FROM per_session)", 4)} AS share_pct
FROM per_session GROUP BY length
"""

SESSION_CONVERSION_DAILY_SQL = CLEAN_EVENTS_CTE + _PER_SESSION + f"""
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE has_cart) AS cart_sessions,
       count(*) FILTER (WHERE has_purchase) AS purchase_sessions,
       {S.count_pct("count(*) FILTER (WHERE has_purchase)", "count(*)", 2)} AS purchase_pct
FROM per_session WHERE start IS NOT NULL GROUP BY 1
"""

INACTIVITY_SESSIONS_SQL = CLEAN_EVENTS_CTE + f"""
, ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, product_id, event_type) AS prev
    FROM clean_events WHERE event_time IS NOT NULL
), flagged AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time, product_id, event_type
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       {S.money_total_or_zero("CASE WHEN event_type = 'purchase' THEN price END")} AS revenue
FROM flagged GROUP BY user_id, session_no
"""

PRODUCT_TRANSITIONS_SQL = CLEAN_EVENTS_CTE + """
, ordered AS (
    SELECT user_session, product_id,
           lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS prev
    FROM clean_events
    WHERE event_type = 'view' AND user_session IS NOT NULL AND event_time IS NOT NULL
)
SELECT prev AS from_product, product_id AS to_product, count(*) AS transitions,
       count(DISTINCT user_session) AS sessions
FROM ordered WHERE prev IS NOT NULL AND prev <> product_id GROUP BY 1, 2
"""

SESSION_EXIT_PRODUCTS_SQL = CLEAN_EVENTS_CTE + f"""
, timed AS (SELECT * FROM clean_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
per_session AS (
    SELECT user_session,
           count(*) FILTER (WHERE event_type = 'purchase') > 0 AS bought,
           arg_max(product_id, (event_time, product_id)) FILTER (WHERE event_type = 'view') AS exit_product
    FROM timed GROUP BY user_session
), exits AS (
    SELECT exit_product AS product_id, count(*) AS exit_sessions FROM per_session
    WHERE NOT bought AND exit_product IS NOT NULL GROUP BY 1
), views AS (
    SELECT product_id, count(*) AS views FROM clean_events WHERE event_type = 'view' GROUP BY 1
)
SELECT product_id, exit_sessions, views, {S.count_pct("exit_sessions", "views", 2)} AS exit_pct
FROM exits JOIN views USING (product_id)
"""
