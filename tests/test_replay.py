"""Replaying past gameweeks against computing each from the responses of its time."""

import pytest
from pyspark.sql import functions as F

from formcast.operators import bootstrap, fixtures, scoring
from formcast.operators.replay import replay_scoring_rows
from formcast.operators.summaries import build_history
from formcast.plans.features import feature_table
from formcast.sources.responses import ResponseStore
from tests.compare import normalize


def rows_of(df, columns):
    return {(r["player_id"]): tuple(normalize(r[c]) for c in columns) for r in df.collect()}


@pytest.mark.parametrize("gameweek", [1, 2, 9, 21])
def test_a_gameweek_equals_the_scoring_rows_of_its_deadline(spark, small_store, replayed, gameweek):
    store = ResponseStore.open(spark, small_store)
    deadline = bootstrap.bootstrap_gameweeks(store.snapshots).where(F.col("gameweek") == gameweek).first().deadline_time
    responses, snapshots, feeds = (t.where(F.col("fetched_at") < F.lit(deadline)).cache() for t in (store.summaries, store.snapshots, store.feeds))
    players = bootstrap.current_players(snapshots).cache()
    history = build_history(responses, players).cache()
    frame = feature_table(history, players).cache()
    upcoming = fixtures.upcoming_fixtures(fixtures.parse_fixture_feeds(feeds)).where(F.col("event") == gameweek)
    want = scoring.scoring_rows(frame, fixtures.next_fixture_map(upcoming), players, history)
    found = replayed.where(F.col("gameweek") == gameweek)
    assert rows_of(found, want.columns) == rows_of(want, want.columns)
    baseline = scoring.baseline_expected_points(scoring.latest_state_per_player(frame))
    assert rows_of(found, ["expected_points_baseline"]) == rows_of(baseline, ["expected_points_baseline"])


@pytest.fixture(scope="module")
def replayed(spark, small_store):
    store = ResponseStore.open(spark, small_store)
    return replay_scoring_rows(store.summaries, store.snapshots, store.feeds).cache()


def test_later_responses_change_only_the_points_scored(spark, small_store, replayed):
    store = ResponseStore.open(spark, small_store)
    deadline = bootstrap.bootstrap_gameweeks(store.snapshots).where("gameweek = 12").first().deadline_time
    # Made-up later responses: every match scores 50 points, every player has moved to one club.
    later = F.col("fetched_at") >= F.lit(deadline)
    scored = F.transform("history", lambda m: m.withField("total_points", F.lit(50)))
    moved = F.transform("elements", lambda e: e.withField("team", F.lit(1).cast("long")))
    changed = replay_scoring_rows(
        store.summaries.withColumn("history", F.when(later, scored).otherwise(F.col("history"))),
        store.snapshots.withColumn("elements", F.when(later, moved).otherwise(F.col("elements"))),
        store.feeds.where(~later),
    )
    columns = [c for c in replayed.columns if c != "actual_points"]
    known = lambda df: sorted(tuple(normalize(x) for x in r) for r in df.where("gameweek <= 12").select(*columns).collect())
    assert len(known(replayed)) > 0 and known(changed) == known(replayed)
    points = {r.actual_points for r in changed.where("gameweek = 12").collect()}
    assert points <= {None, 50, 100}
