"""Schemas and names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The four event types a clean row may carry, exactly as written (case and
# spaces matter).
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVE = "remove_from_cart"
EVENT_TYPES = (VIEW, CART, PURCHASE, REMOVE)

# The nine event columns, in the order of a delivered CSV header.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Calendar columns and flags that cleaning appends, in output order.
CALENDAR_COLUMNS = ("event_date", "event_year", "event_month", "event_day", "event_hour")
FLAG_COLUMNS = ("is_purchase", "is_cart")
CLEAN_COLUMNS = EVENT_COLUMNS + CALENDAR_COLUMNS + FLAG_COLUMNS

CLEAN_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("event_year", T.IntegerType(), True),
        T.StructField("event_month", T.IntegerType(), True),
        T.StructField("event_day", T.IntegerType(), True),
        T.StructField("event_hour", T.IntegerType(), True),
        T.StructField("is_purchase", T.IntegerType(), False),
        T.StructField("is_cart", T.IntegerType(), False),
    ]
)

# The key that makes a clean row unique.
EVENT_KEY = ("user_id", "product_id", "event_time", "event_type")

# Partition columns of the stored clean table.
MONTH_PARTITION = ("event_year", "event_month")

# Arrival-stream columns: a stream position and arrival instant, then the
# nine event columns.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("stream_offset", T.LongType(), True),
        T.StructField("arrival_time", T.TimestampType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)
