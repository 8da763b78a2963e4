"""Workload before each match, against hand-computed values on made-up matches."""

from datetime import datetime

from formcast.operators.workload import match_workload


def test_period_edges_and_missing_values(spark):
    at = lambda day, hour=15: datetime(2026, 9, day, hour)
    rows = [
        (1, 10, 1, at(1), 90), (1, 11, 2, at(8), 0), (1, 12, 3, at(15), 30), (1, 13, 4, at(15, 16), None),
        (1, 14, 5, at(29, 16), 45), (1, 15, 6, None, 90), (2, 10, 1, at(1), 60), (2, 11, 2, at(1), 20),
    ]
    matches = spark.createDataFrame(rows, "player_id long, fixture long, gameweek int, kickoff_time timestamp, minutes int")
    found = {(r.player_id, r.fixture): (r.recent_minutes, r.recent_appearances, r.rest_days) for r in match_workload(matches).collect()}
    assert found == {
        (1, 10): (0, 0, None), (1, 11): (90, 1, 7.0), (1, 12): (90, 1, 14.0), (1, 13): (30, 1, 1 / 24),
        (1, 14): (0, 0, 14 + 1 / 24), (2, 10): (0, 0, None), (2, 11): (0, 0, None),
    }
    assert match_workload(matches.limit(0)).count() == 0
