"""Accounts that belong to one person, as far as shared sessions tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CLEAN_EVENTS_CTE
from shoplake.sources.workspace import shared_root


def groups_of_links(links: DataFrame) -> DataFrame:
    """node and first: for every linked node the smallest that links lead to.

    ``links`` has the columns a and b, in any direction and any number of times.
    In turns, every node hands its larger and then its smaller neighbours to the
    smallest of them.  Chains shrink by about half per round, and in the end
    each group is a star around its smallest node."""
    shared_root(links.sparkSession)
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = pairs.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("first"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()


def linked_accounts(clean: DataFrame) -> DataFrame:
    """user_id, person_id and account_count for every user.

    Accounts with a session in common belong to one person, and so do accounts
    linked through others.  person_id is the smallest of a person's accounts."""
    seen = clean.select("user_id", "user_session").distinct()
    session = (
        seen.filter("user_session IS NOT NULL").groupBy("user_session")
        .agg(F.min("user_id").alias("b"), F.max("user_id").alias("_last")).filter("b < _last")
    )
    groups = groups_of_links(seen.join(session, "user_session").select(F.col("user_id").alias("a"), "b"))
    people = (
        clean.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
        .select("user_id", F.coalesce("first", "user_id").alias("person_id"))
    )
    counts = people.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return people.join(counts, "person_id").select("user_id", "person_id", "account_count")


LINKED_ACCOUNTS_SQL = CLEAN_EVENTS_CTE + """
, seen AS (SELECT DISTINCT user_id, user_session FROM clean_events)
, reached AS (
    SELECT * FROM (
        WITH RECURSIVE steps AS (
            SELECT DISTINCT user_id, user_id AS other FROM seen
            UNION
            SELECT s.user_id, b.user_id
            FROM steps s JOIN seen a ON a.user_id = s.other JOIN seen b ON b.user_session = a.user_session
        )
        SELECT * FROM steps
    )
)
SELECT user_id, min(other) AS person_id, count(*) AS account_count FROM reached GROUP BY user_id
"""
