"""Frequent view paths and linked accounts."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from shoplake import catalog
from shoplake.operators import accounts, paths
from tests.compare import assert_matches_sql

START = datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = "user_session string, event_time timestamp, event_type string, product_id long"


def brute_paths(trails, least):
    """Every sequence within every trail, counted once per trail."""
    found = Counter()
    for trail in trails:
        found.update({c for n in range(2, len(trail) + 1) for c in itertools.combinations(trail, n)})
    return {path: n for path, n in found.items() if n >= least}


def views(sessions):
    # Made-up view rows, one per minute.
    return [(s, START + timedelta(minutes=i), "view", p) for s, viewed in sessions.items() for i, p in enumerate(viewed)]


@pytest.mark.parametrize(("one_in", "sessions"), [(1000, 30), (7, 60)])
def test_paths_match_brute_force(spark, one_in, sessions):
    pick = random.Random(sessions)
    viewed = {f"s{i}": [pick.randint(1, 5) for _ in range(pick.randint(1, 9))] for i in range(sessions)}
    events = spark.createDataFrame(views(viewed), SCHEMA)
    trails = [[p for p, _ in itertools.groupby(v)] for v in viewed.values()]
    found = [(tuple(r.path), r.sessions) for r in paths.frequent_paths(events, one_in=one_in).collect()]
    assert len(dict(found)) == len(found)
    assert dict(found) == brute_paths(trails, max(2, -(-sessions // one_in)))


def test_rows_without_a_place_in_a_trail(spark):
    rows = [
        *views({"a": [1, 1, 2, 1], "b": [1, 2, 1]}), ("a", START, "cart", 7), ("b", START, "cart", 7),
        ("a", None, "view", 8), ("b", None, "view", 8), (None, START, "view", 1), (None, START, "view", 2),
    ]
    found = {tuple(r.path): r.sessions for r in paths.frequent_paths(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 2): 2, (2, 1): 2, (1, 1): 2, (1, 2, 1): 2}
    for few in ([], rows[:1]):
        assert paths.frequent_paths(spark.createDataFrame(few, SCHEMA)).collect() == []


def test_paths_of_paths_are_listed(spark, sf_mid):
    found = {tuple(r.path): r.sessions for r in catalog.frequent_paths(spark, sf_mid).collect()}
    assert found
    for path, sessions in found.items():
        for i in range(len(path) if len(path) > 2 else 0):
            assert found[path[:i] + path[i + 1 :]] >= sessions


def test_linked_accounts_match_reference_sql(spark, sf_mid):
    assert_matches_sql(catalog.linked_accounts(spark, sf_mid), accounts.LINKED_ACCOUNTS_SQL, sf_mid)


def test_accounts_linked_through_long_chains(spark):
    chain = list(range(100, 140))
    random.Random(2).shuffle(chain)
    rows = [(u, f"c{i}") for i, pair in enumerate(itertools.pairwise(chain)) for u in pair]
    rows += [(u, "hub") for u in range(200, 230)] + [(1, None), (2, None), (3, "own"), (3, "own")]
    clean = spark.createDataFrame(rows, "user_id long, user_session string")
    found = {r.user_id: (r.person_id, r.account_count) for r in accounts.linked_accounts(clean).collect()}
    want = dict.fromkeys(chain, (100, 40)) | dict.fromkeys(range(200, 230), (200, 30)) | {u: (u, 1) for u in (1, 2, 3)}
    assert found == want
