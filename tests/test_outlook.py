"""Point ranges, transfers, fixture forecasts and changes against plain Python on made-up rows."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from formcast import schemas
from formcast.operators import changes, ratings


def test_ratings_reproduce_a_planted_order():
    rng = np.random.default_rng(4)
    strength = np.linspace(-0.6, 0.6, 8)
    pairs = np.array([(h, a) for _ in range(20) for h in range(8) for a in range(8) if h != a])
    rates = np.exp(np.column_stack([0.5 + strength[pairs[:, 0]] - strength[pairs[:, 1]], 0.2 + strength[pairs[:, 1]] - strength[pairs[:, 0]]]))
    base, advantage, attack, defence = ratings.fit_ratings(pairs[:, 0], pairs[:, 1], rng.poisson(rates), 8)
    assert np.argsort(attack + defence).tolist() == list(range(8))
    assert base == pytest.approx(0.2, abs=0.1) and advantage == pytest.approx(0.3, abs=0.1)


def test_result_chances_add_up():
    win_h, draw, win_a = ratings.result_chances(1.7, 0.6)
    poisson = lambda rate, n: math.exp(-rate) * rate**n / math.factorial(n)
    assert draw == pytest.approx(sum(poisson(1.7, n) * poisson(0.6, n) for n in range(40)))
    assert win_a == pytest.approx(sum(poisson(1.7, n) * poisson(0.6, m) for m in range(40) for n in range(m)))
    assert win_h + draw + win_a == pytest.approx(1)


def test_fixture_forecasts(spark):
    rows = [
        (1, 0, 10, 1, True, 1, 2, 9, 0), (1, 1, 10, 1, True, 1, 2, 3, 1), (1, 2, 11, 1, True, 2, 1, None, 0),
        (1, 3, 12, 2, False, 1, 2, None, None), (1, 4, 13, 2, None, 3, 4, None, None), (1, 5, 14, 2, False, None, 1, None, None),
        (2, 0, 20, 2, False, 7, 8, None, None),
    ]
    columns = "league_id long, fixture_seq int, fixture_id long, event int, finished boolean, team_h long, team_a long, team_h_score int, team_a_score int"
    found = {r.fixture_id: r for r in ratings.forecast_fixtures(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == {12, 13, 14, 20}
    base, advantage, attack, defence = ratings.fit_ratings(np.array([0]), np.array([1]), np.array([[3, 1]]), 2)
    assert found[12].goals_h == pytest.approx(math.exp(base + advantage + attack[0] - defence[1]))
    assert found[13].goals_a == pytest.approx(math.exp(base)) and found[13].clean_sheet_h == pytest.approx(math.exp(-math.exp(base)))
    assert found[14].goals_h is None and found[14].draw is None
    assert found[20].goals_h == found[20].goals_a == pytest.approx(1)


def test_a_value_that_changes_back_is_corrected_twice(spark):
    at = lambda day, hour: datetime(2026, 9, day, hour)
    match = lambda points: {"fixture": 5, "total_points": points, "round": 2}
    rows = [(1, at(1, 8), 200, [match(2)]), (1, at(1, 9), 200, [match(3)]), (1, at(1, 10), 200, []), (1, at(4, 9), 200, [match(1), match(2)]), (1, at(4, 9), 200, [match(1), match(2)])]
    found = changes.points_corrections(spark.createDataFrame(rows, schemas.ELEMENT_SUMMARIES)).orderBy("corrected_at").collect()
    assert [(r.old_points, r.new_points) for r in found] == [(2, 3), (3, 2)]
    assert (found[1].previous_at, found[1].corrected_at) == (at(1, 9), at(4, 9))


def test_a_returning_player_starts_a_new_period(spark):
    at = lambda day: datetime(2026, 9, day)
    player = lambda cost: {"id": 7, "team": 1, "element_type": 2, "now_cost": cost, "status": "a"}
    listings = [[player(50)], [player(50), player(99)], [], [player(50)], [player(51)]]
    rows = [(i, 1, at(i + 1), listed, [], []) for i, listed in enumerate(listings)]
    found = changes.player_timeline(spark.createDataFrame(rows, schemas.BOOTSTRAP_SNAPSHOTS)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.now_cost) for r in found] == [(at(1), at(3), 50), (at(4), at(5), 50), (at(5), None, 51)]


def test_corrections_across_weeks_are_found_with_one_division_of_the_listed_matches(spark):
    at = lambda days, hour: datetime(2026, 9, 1, hour) + timedelta(days=days)
    points = {(days, hour): (days // 20 + hour // 12) % 3 for days in range(0, 90, 6) for hour in (3, 9, 15)}
    rows = [(1, at(*when), 200, [{"fixture": 5, "total_points": value, "round": 2}]) for when, value in points.items()]
    corrections = changes.points_corrections(spark.createDataFrame(rows, schemas.ELEMENT_SUMMARIES))
    times = sorted(points)
    expected = [(at(*a), at(*b), points[a], points[b]) for a, b in zip(times, times[1:]) if points[a] != points[b]]
    found = corrections.orderBy("corrected_at").select("previous_at", "corrected_at", "old_points", "new_points").collect()
    assert [tuple(r) for r in found] == expected
    plan = corrections._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # two readers share the first; the periods take another
