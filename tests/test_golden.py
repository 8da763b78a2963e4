"""Hand-computed features on a small invented history.

Player 1 has a gap at gameweek 3 and two rows in gameweek 4; player 2 never plays
and scores -1; player 3 has left the feed; player 4 is listed but has no history.
Team 1 plays twice in gameweek 7, team 3 does not play.
"""

import pytest
from pyspark.sql import functions as F

from formcast.operators import fixtures as fx
from formcast.operators.model import complete_cases
from formcast.operators.scoring import baseline_expected_points, evaluate_baseline, scoring_rows
from formcast.plans.features import feature_table
from formcast.schemas import HISTORY

HISTORY_ROWS = [
    (1, "Ada One", 4, 1, 1, 2, 90, True, 2, 0, 0, 0, 0),
    (1, "Ada One", 4, 1, 2, 9, 60, False, 3, 1, 1, 0, 1),
    (1, "Ada One", 4, 1, 4, 0, 0, True, 2, 0, 0, 0, 2),
    (1, "Ada One", 4, 1, 4, 13, 90, False, 3, 2, 0, 1, 3),
    (1, "Ada One", 4, 1, 5, 1, 59, True, 4, 0, 0, 0, 4),
    (1, "Ada One", 4, 1, 6, 5, 45, False, 2, 0, 1, 0, 5),
    (2, "Bo Two", 1, 2, 1, 0, 0, False, 1, 0, 0, 0, 0),
    (2, "Bo Two", 1, 2, 2, -1, 0, True, 3, 0, 0, 0, 1),
    (3, 'Cy "C" Three', 2, 3, 2, 6, 90, True, 1, 2, 0, 0, 0),
]

PLAYERS = [(1, "Ada", "One", 4, 1, 125), (2, "Bo", "Two", 1, 2, 45), (4, "Di", "Four", 3, 1, 60)]

# (fixture_seq, event, finished, team_h, team_a)
FIXTURES = [(0, 6, True, 2, 1), (1, None, False, 3, 4), (2, 7, False, 1, 2), (3, 7, False, 4, 1), (4, 8, False, 3, 1)]

EXPECTED_ROWS = {
    # (player, match_seq): last_points, form_last3, form_last5, minutes_last5, starts_last5, goals_last3,
    # goals_last5, assists_last3, assists_last5, home_avg, points_per_90, opp_att, opp_def, target, baseline
    (1, 0): (None, 2, 2, 90, 1, 0, 0, 0, 0, 1, 2, 0, 0.3333, 9, 2),
    (1, 1): (2, 5.5, 5.5, 75, 2, 1, 1, 1, 1, 0, 13.5, 2, 1, 0, 4.5833),
    (1, 2): (9, 3.6667, 3.6667, 50, 2, 1, 1, 1, 1, 1, 0, 0, 0.3333, 13, 2.0370),
    (1, 3): (0, 7.3333, 6, 60, 3, 3, 3, 1, 1, 0, 13, 2, 1, 1, 4.8889),
    (1, 4): (13, 4.6667, 5, 59.8, 3, 2, 3, 0, 1, 1, 1.5254, 0.875, 0.1429, 5, 3.1007),
    (1, 5): (1, 6.3333, 5.6, 50.8, 2, 2, 3, 1, 2, 0, 10, 0, 0.3333, None, 3.5748),
    (2, 0): (None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.5, 0.4286, -1, 0),
    (2, 1): (0, -0.5, -0.5, 0, 0, 0, 0, 0, 0, -1, 0, 2, 1, None, 0),
    (3, 0): (None, 6, 6, 90, 1, 2, 2, 0, 0, 6, 6, 0.5, 0.4286, None, 6),
}
ROW_COLUMNS = [
    "last_points", "form_last3", "form_last5", "minutes_last5", "starts_last5", "goals_last3", "goals_last5",
    "assists_last3", "assists_last5", "home_avg", "points_per_90", "opp_att_strength", "opp_def_strength",
    "target_next_points", "expected_points_baseline",
]

EXPECTED_PLAYERS = {
    # season_avg, season_points_total, per_appearance, goal_rate, assist_rate, is_gk, is_def, is_mid, is_fwd, premium
    1: (5, 30, 6, 0.6, 0.4, 0, 0, 0, 1, 1),
    2: (-0.5, -1, -1, 0, 0, 1, 0, 0, 0, 1),
    3: (6, 6, 6, 2, 0, 0, 1, 0, 0, 0),
}
PLAYER_COLUMNS = [
    "season_avg", "season_points_total", "season_points_per_appearance", "season_goal_rate", "season_assist_rate",
    "is_gk", "is_def", "is_mid", "is_fwd", "premium_tag",
]

EXPECTED_SCORING = {
    # opponent_team, was_home, fixture_difficulty, opp_att, opp_def, home_avg, last_points, now_cost
    1: (4, 0, 1, 0.5, 0.1429, 0, 1, 12.5),
    2: (1, 0, 3, 0.5, 0.4286, -1, 0, 4.5),
    3: (None, 0, None, 0.5, 0.2857, 6, 0, None),
}


def close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol


@pytest.fixture(scope="module")
def golden(spark):
    history = spark.createDataFrame(HISTORY_ROWS, HISTORY)
    players = spark.createDataFrame(
        PLAYERS, "id BIGINT, first_name STRING, second_name STRING, element_type INT, team BIGINT, now_cost INT"
    )
    fixtures = spark.createDataFrame(FIXTURES, "fixture_seq INT, event INT, finished BOOLEAN, team_h BIGINT, team_a BIGINT")
    fixtures = fixtures.withColumns({"league_id": F.lit(1).cast("long"), "fixture_id": F.col("fixture_seq").cast("long")})
    ft = baseline_expected_points(feature_table(history, players))
    return history, players, fixtures, ft


def test_per_row_features(golden):
    _, _, _, ft = golden
    rows = {(r.player_id, r.match_seq): r for r in ft.collect()}
    assert set(rows) == set(EXPECTED_ROWS)
    for key, want in EXPECTED_ROWS.items():
        for col, value in zip(ROW_COLUMNS, want):
            assert close(rows[key][col], value), (key, col, rows[key][col], value)


def test_per_player_features(golden):
    _, _, _, ft = golden
    for r in ft.collect():
        want = EXPECTED_PLAYERS[r.player_id]
        for col, value in zip(PLAYER_COLUMNS, want):
            assert close(r[col], value), (r.player_id, col, r[col], value)


def test_baseline_error_and_complete_rows(golden):
    _, _, _, ft = golden
    row = evaluate_baseline(ft).first()
    assert row.n_rows == 6
    assert close(row.baseline_mae, 4.8891)
    assert complete_cases(ft).count() == 4


def test_scoring_rows_for_next_gameweek(golden):
    history, players, fixtures, ft = golden
    fixture_map = fx.next_fixture_map(fx.next_gameweek_fixtures(fx.upcoming_fixtures(fixtures)))
    rows = {r.player_id: r for r in scoring_rows(ft, fixture_map, players, history).collect()}
    assert set(rows) == {1, 2, 3}
    cols = ["opponent_team", "was_home", "fixture_difficulty", "opp_att_strength", "opp_def_strength", "home_avg", "last_points", "now_cost"]
    for pid, want in EXPECTED_SCORING.items():
        for col, value in zip(cols, want):
            assert close(rows[pid][col], value), (pid, col, rows[pid][col], value)


def test_no_upcoming_fixture_fails(spark):
    done = spark.createDataFrame([(0, 6, True, 2, 1)], "fixture_seq INT, event INT, finished BOOLEAN, team_h BIGINT, team_a BIGINT")
    with pytest.raises(RuntimeError):
        fx.require_rows(fx.upcoming_fixtures(done), "upcoming fixtures")


def test_premium_threshold_in_millions(golden):
    from formcast.operators.strength import add_cost, premium_tag

    history, players, _, _ = golden
    tagged = {r.player_id: r.premium_tag for r in premium_tag(add_cost(history, players), threshold=110).collect()}
    assert tagged == {1: 1, 2: 0, 3: 0}


def test_price_changes_against_brute_force(spark):
    import datetime as dt

    from formcast.operators.bootstrap import price_changes
    from formcast.schemas import BOOTSTRAP_SNAPSHOTS

    def el(pid, cost):
        return (pid, "F", "S", "S", 3, 1, cost, "a", "1.0")

    t = [dt.datetime(2026, 9, d) for d in (1, 8, 8, 15, 22)]
    # Invented snapshots: a repeated response (ids 2 and 3), a null price, a player
    # listed twice in one response, and a player who leaves and returns.
    snaps = [
        (1, 1, t[0], [el(1, 50), el(2, 60)], [], []),
        (2, 1, t[1], [el(1, 51), el(2, None)], [], []),
        (3, 1, t[2], [el(1, 51), el(2, None)], [], []),
        (4, 1, t[3], [el(1, 49), el(1, 70), el(2, 61)], [], []),
        (5, 1, t[4], [el(2, 61)], [], []),
        (6, 1, t[4] + dt.timedelta(days=7), [el(1, 49), el(2, 59)], [], []),
    ]
    df = spark.createDataFrame(snaps, BOOTSTRAP_SNAPSHOTS)
    got = sorted((r.player_id, r.snapshot_id, r.previous_cost, r.now_cost, r.change) for r in price_changes(df).collect())
    want = []
    for pid in (1, 2):
        series = []
        for sid, _, ts, elements, _, _ in sorted(snaps, key=lambda s: (s[2], s[0])):
            first = next((e for e in elements if e[0] == pid), None)
            if first is not None and first[6] is not None:
                series.append((sid, first[6]))
        for (_, a), (sid, b) in zip(series, series[1:]):
            if a != b:
                want.append((pid, sid, a, b, b - a))
    assert got == sorted(want)
    assert (1, 4, 51, 49, -2) in got
