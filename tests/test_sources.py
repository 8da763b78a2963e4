"""Round trips and strict reads of the history CSV, and validation of fixture feeds."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from formcast.operators import fixtures as fx
from formcast.schemas import FIXTURE_FEEDS
from formcast.sources.responses import ResponseStore

# Invented names that stress CSV quoting: quotes, commas, apostrophes, accents, spaces.
# A display name always holds the separating space, so the shortest one is " ".
ODD_NAMES = ['Cy "C" Three', "O'Neil, Jr.", "  Ünal  Çelik ", " Solo", "Zoë-Ann  D'Arcy", " "]


def history_rows():
    rows = []
    for i, name in enumerate(ODD_NAMES):
        rows.append((10 + i, name, 1 + i % 5, 100 + i, i or None, 3 - i, 90 if i % 2 else 0, [True, False, None][i % 3], None if i == 2 else 101, 0, 1, 0, i))
    return rows


# Fixture-list responses made up for the test: a valid list, text cut short, an HTML
# error page, a failed fetch, an empty list, a lone object, a non-object element,
# a null body and a list with an unscheduled fixture.
FEEDS = [
    (1, 1, dt.datetime(2026, 9, 1), 200, '[{"id":1,"event":1,"finished":true,"kickoff_time":"2026-08-15T15:00:00Z","team_h":1,"team_a":2}]'),
    (2, 1, dt.datetime(2026, 9, 8), 200, '[{"id":1,"event":1,"finished":true'),
    (3, 1, dt.datetime(2026, 9, 9), 503, "<html>Service Unavailable</html>"),
    (4, 1, dt.datetime(2026, 9, 10), 504, None),
    (5, 2, dt.datetime(2026, 9, 1), 200, "[]"),
    (6, 2, dt.datetime(2026, 9, 2), 200, '{"id":1}'),
    (7, 2, dt.datetime(2026, 9, 3), 200, '[{"id":1}, 3]'),
    (10, 2, dt.datetime(2026, 9, 4), 200, '[{"id":1}] junk'),
    (11, 2, dt.datetime(2026, 9, 4), 200, '[{"id":1}], [{"id":2}]'),
    (8, 3, dt.datetime(2026, 9, 3), 200, None),
    (9, 3, dt.datetime(2026, 9, 3), 200, '[{"id":9,"event":null,"finished":false,"kickoff_time":null,"team_h":5,"team_a":6}]'),
]


def test_feed_reasons(spark):
    feeds = spark.createDataFrame(FEEDS, FIXTURE_FEEDS)
    reasons = {r.feed_id: r.reason for r in fx.invalid_fixture_feeds(feeds).collect()}
    assert reasons == {2: "malformed", 3: "status", 4: "status", 6: "malformed", 7: "malformed", 8: "empty", 10: "malformed", 11: "malformed"}


def test_latest_valid_feed_per_league(spark):
    feeds = spark.createDataFrame(FEEDS, FIXTURE_FEEDS)
    rows = fx.parse_fixture_feeds(feeds).collect()
    by_league = {}
    for r in rows:
        by_league.setdefault(r.league_id, []).append(r)
    assert sorted(by_league) == [1, 3]  # league 2's newest valid list is empty
    assert [r.feed_id for r in by_league[1]] == [1]
    assert by_league[1][0].kickoff_time == dt.datetime(2026, 8, 15, 15, 0)
    assert by_league[3][0].event is None


def test_store_reads_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = spark.createDataFrame(FEEDS, FIXTURE_FEEDS)
    feeds.write.json(f"{folder}/fixture_feeds.json")
    spark.createDataFrame([], "snapshot_id BIGINT").write.json(f"{folder}/bootstrap_snapshots.json")
    spark.createDataFrame([], "player_id BIGINT").write.json(f"{folder}/element_summaries.json")
    store = ResponseStore.open(spark, folder, fmt="json")
    assert store.feeds.schema == FIXTURE_FEEDS
    assert sorted(r.feed_id for r in store.feeds.collect()) == list(range(1, 12))
    assert store.feeds.where(F.col("body").isNull()).count() == 2


HEADER = "player_id,player_name,position,team_id,gameweek,total_points,minutes,was_home,opponent_team,goals_scored,assists,clean_sheets"
