"""Activity over calendar time: revenue trend, rolling active users, new and
returning users, retention cohorts, weekday-by-hour heatmap and repeat
purchases.

Trailing windows over days are computed on tables with one row per day (or
per user and day), never on raw events, so the rows a window sorts are
bounded by the number of days.  Distinct users over a trailing window are
exact: each user-day opens a stretch of window ends the user is counted in,
and overlapping stretches of one user are trimmed so a user counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import measures as M
from shoplake.functions import sqltext as S
from shoplake.functions.calendar import iso_weekday, utc_hour, utc_month_start
from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.operators.reports import tier_counts
from shoplake.schema import PURCHASE

WEEK_DAYS = 7
MONTH_DAYS = 30


def _day_number(date_col: str = "event_date"):
    return F.unix_date(F.col(date_col))


def daily_revenue_trend(clean: DataFrame) -> DataFrame:
    """Per date: purchases, revenue and revenue over the trailing seven
    calendar days (days without rows count 0); exact sums, rounded once.

    Each day's exact revenue is sent to the seven window ends it belongs to
    and summed there: an equi-join on the day, not a window over all days
    in one task.
    """
    daily = clean.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        M.purchases().alias("purchases"), M.spend().alias("_revenue")
    )
    spread = daily.select(
        F.explode(F.sequence(_day_number(), _day_number() + F.lit(WEEK_DAYS - 1))).alias("_end"),
        "_revenue",
    )
    trailing = spread.groupBy("_end").agg(F.sum("_revenue").alias("_revenue_7d"))
    return daily.join(trailing, _day_number() == F.col("_end")).select(
        "event_date",
        "purchases",
        M.round_money(F.col("_revenue")).alias("revenue"),
        M.round_money(F.col("_revenue_7d")).alias("revenue_7d"),
    )


def _active_user_days(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()


def trailing_distinct_users(user_days: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Exact distinct users over trailing windows of each width, per day present.

    A user active on day d is in every window ending on d .. d + w - 1.  With
    the user's previous active day p, the days not already covered by p
    start at max(d, p + w); a +1 there and a -1 after d + w - 1 make a
    running sum over days equal to the distinct users.
    """
    days = user_days.withColumn("_d", _day_number())
    prev = F.lag("_d").over(Window.partitionBy("user_id").orderBy("_d"))
    stretches = days.withColumn("_p", prev)
    deltas = []
    for name, w in widths.items():
        start = F.when(F.col("_p").isNull(), F.col("_d")).otherwise(F.greatest(F.col("_d"), F.col("_p") + w))
        end = F.col("_d") + (w - 1)
        opened = stretches.filter(start <= end)
        deltas.append(opened.select(F.lit(name).alias("_w"), start.alias("_day"), F.lit(1).alias("_delta")))
        deltas.append(opened.select(F.lit(name).alias("_w"), (end + 1).alias("_day"), F.lit(-1).alias("_delta")))
    present = days.select(F.col("_d").alias("_day")).distinct()
    for name in widths:
        # A zero on every day present, so each has a running value.
        deltas.append(present.select(F.lit(name).alias("_w"), "_day", F.lit(0).alias("_delta")))
    per_day = reduce(DataFrame.unionByName, deltas).groupBy("_w", "_day").agg(F.sum("_delta").alias("_delta"))
    running = per_day.withColumn(
        "_users",
        F.sum("_delta").over(Window.partitionBy("_w").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)),
    )
    wide = running.join(present, "_day", "left_semi").groupBy("_day").pivot("_w", list(widths)).agg(
        F.first("_users")
    )
    return wide.select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("event_date"),
        *[F.col(n).cast("long").alias(n) for n in widths],
    )


def active_users_rolling(clean: DataFrame) -> DataFrame:
    """Daily, weekly (d-6..d) and monthly (d-29..d) active users per date,
    as exact distinct counts."""
    return trailing_distinct_users(
        _active_user_days(clean), {"dau": 1, "wau": WEEK_DAYS, "mau": MONTH_DAYS}
    )


def new_vs_returning_daily(clean: DataFrame) -> DataFrame:
    """Per date: active users, users seen for the first time that day, and the rest."""
    user_days = _active_user_days(clean)
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    return (
        user_days.withColumn("_first", first)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("event_date") == F.col("_first")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def monthly_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Users grouped by the UTC month of their first event, and the share of
    each cohort active in each later month (offset 0 is the cohort month)."""
    user_months = (
        clean.filter(F.col("event_time").isNotNull())
        .select("user_id", utc_month_start("event_time").alias("_month"))
        .distinct()
    )
    cohort = F.min("_month").over(Window.partitionBy("user_id"))
    active = (
        user_months.withColumn("cohort_month", cohort)
        .withColumn("month_offset", F.months_between("_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_users"))
    )
    sizes = active.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_users").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_users",
        M.count_pct("active_users", "cohort_size", 2).alias("retention_pct"),
    )


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Events, distinct users and purchases per (ISO weekday, UTC hour)."""
    return (
        clean.filter(F.col("event_time").isNotNull())
        .groupBy(iso_weekday("event_date").alias("weekday"), utc_hour("event_time").alias("event_hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
            M.purchases().alias("purchase_count"),
        )
    )


def _buyer_months(clean: DataFrame, timed_only: bool) -> DataFrame:
    rows = clean.filter(F.col("event_type") == F.lit(PURCHASE))
    if timed_only:
        rows = rows.filter(F.col("event_time").isNotNull())
    return rows.groupBy("event_year", "event_month", "user_id").agg(
        F.count("*").alias("frequency"), M.round_money(M.money_sum()).alias("monetary")
    )


def repeat_purchase_rate(clean: DataFrame) -> DataFrame:
    """Per month: buyers, buyers with two or more purchases, and their share."""
    return (
        _buyer_months(clean, timed_only=True)
        .groupBy("event_year", "event_month")
        .agg(F.count("*").alias("buyers"), F.count_if(F.col("frequency") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_pct", M.count_pct("repeat_buyers", "buyers", 2))
    )


def value_tiers_by_month(clean: DataFrame) -> DataFrame:
    """Value tiers of each month's buyers, the NULL month included."""
    return _buyer_months(clean, timed_only=False).groupBy("event_year", "event_month").agg(*tier_counts())


# DuckDB references for tests, over a ``shop_events`` view.
DAILY_REVENUE_TREND_SQL = CLEAN_EVENTS_CTE + """
, daily AS (
    SELECT event_date, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           coalesce(sum(CAST(price AS DECIMAL(30, 9))) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
    FROM clean_events WHERE event_date IS NOT NULL GROUP BY event_date
)
SELECT d.event_date, d.purchases, CAST(round(d.revenue, 2) AS DOUBLE) AS revenue,
       CAST(round((SELECT sum(x.revenue) FROM daily x
                   WHERE x.event_date BETWEEN d.event_date - 6 AND d.event_date), 2) AS DOUBLE) AS revenue_7d
FROM daily d
"""

ACTIVE_USERS_ROLLING_SQL = CLEAN_EVENTS_CTE + """
, user_days AS (SELECT DISTINCT user_id, event_date FROM clean_events WHERE event_date IS NOT NULL),
days AS (SELECT DISTINCT event_date FROM user_days)
SELECT d.event_date,
       (SELECT count(DISTINCT user_id) FROM user_days u WHERE u.event_date = d.event_date) AS dau,
       (SELECT count(DISTINCT user_id) FROM user_days u
         WHERE u.event_date BETWEEN d.event_date - 6 AND d.event_date) AS wau,
       (SELECT count(DISTINCT user_id) FROM user_days u
         WHERE u.event_date BETWEEN d.event_date - 29 AND d.event_date) AS mau
FROM days d
"""

NEW_VS_RETURNING_DAILY_SQL = CLEAN_EVENTS_CTE + """
, user_days AS (SELECT DISTINCT user_id, event_date FROM clean_events WHERE event_date IS NOT NULL),
firsts AS (SELECT user_id, min(event_date) AS first_date FROM user_days GROUP BY user_id)
SELECT event_date, count(*) AS active_users,
       count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) FILTER (WHERE event_date <> first_date) AS returning_users
FROM user_days JOIN firsts USING (user_id) GROUP BY event_date
"""

MONTHLY_RETENTION_COHORTS_SQL = CLEAN_EVENTS_CTE + f"""
, user_months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS m
    FROM clean_events WHERE event_time IS NOT NULL
), cohorts AS (SELECT user_id, min(m) AS cohort_month FROM user_months GROUP BY user_id),
active AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_offset,
           count(*) AS active_users
    FROM user_months JOIN cohorts USING (user_id) GROUP BY ALL
), sizes AS (SELECT cohort_month, active_users AS cohort_size FROM active WHERE month_offset = 0)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_users,
       {S.count_pct("a.active_users", "s.cohort_size", 2)} AS retention_pct
FROM active a JOIN sizes s USING (cohort_month)
"""

WEEKDAY_HOUR_HEATMAP_SQL = CLEAN_EVENTS_CTE + """
SELECT CAST(isodow(event_date) AS INTEGER) AS weekday, event_hour,
       count(*) AS event_count, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM clean_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

REPEAT_PURCHASE_RATE_SQL = CLEAN_EVENTS_CTE + f"""
, buyers AS (
    SELECT event_year, event_month, user_id, count(*) AS n FROM clean_events
    WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT event_year, event_month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       {S.count_pct("count(*) FILTER (WHERE n >= 2)", "count(*)", 2)} AS repeat_pct
FROM buyers GROUP BY ALL
"""

VALUE_TIERS_BY_MONTH_SQL = CLEAN_EVENTS_CTE + f"""
, buyers AS (
    SELECT event_year, event_month, user_id, count(*) AS frequency, {S.money_total("price")} AS monetary
    FROM clean_events WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT event_year, event_month,
       count(*) FILTER (WHERE frequency >= 5 AND monetary >= 500) AS high_value,
       count(*) FILTER (WHERE frequency BETWEEN 2 AND 4) AS mid_value,
       count(*) FILTER (WHERE frequency = 1) AS low_value,
       count(*) FILTER (WHERE frequency >= 5 AND monetary < 500) AS unclassified
FROM buyers GROUP BY ALL
"""
