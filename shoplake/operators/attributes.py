"""Missing brands and category codes, filled from other rows that know them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CLEAN_EVENTS_CTE


def most_frequent(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per non-NULL ``key``, its most frequent non-NULL ``value``; of equally
    frequent ones, the smallest."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count("*").alias("_n"))
        .groupBy(key)
        .agg(F.min(F.struct(-F.col("_n"), F.col(value)))[value].alias(name))
    )


def fill_missing_attributes(clean: DataFrame) -> DataFrame:
    """The clean rows with NULL brands taken from the product's other rows and
    NULL category codes from those of the category, and whether each was filled.
    What no other row knows stays NULL."""
    brands = most_frequent(clean, "product_id", "brand", "_brand")
    codes = most_frequent(clean, "category_id", "category_code", "_category_code")
    known = {c: F.coalesce(c, f"_{c}").alias(c) for c in ("brand", "category_code")}
    return (
        clean.join(brands, "product_id", "left")
        .join(codes, "category_id", "left")
        .select(
            *[known.get(c, F.col(c)) for c in clean.columns],
            *[(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).alias(f"{c}_filled") for c in known],
        )
    )


# DuckDB reference for tests, over a ``shop_events`` view.
FILL_MISSING_ATTRIBUTES_SQL = CLEAN_EVENTS_CTE + """
, brands AS (
    SELECT product_id, brand AS known_brand FROM clean_events WHERE brand IS NOT NULL GROUP BY product_id, brand
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) = 1
), codes AS (
    SELECT category_id, category_code AS known_code FROM clean_events
    WHERE category_code IS NOT NULL AND category_id IS NOT NULL
    GROUP BY category_id, category_code
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT e.* REPLACE (coalesce(brand, known_brand) AS brand, coalesce(category_code, known_code) AS category_code),
       brand IS NULL AND known_brand IS NOT NULL AS brand_filled,
       category_code IS NULL AND known_code IS NOT NULL AS category_code_filled
FROM clean_events e
LEFT JOIN brands b ON b.product_id = e.product_id
LEFT JOIN codes c ON c.category_id = e.category_id
"""
