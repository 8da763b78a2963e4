"""Each report equals its DuckDB statement over the same stored responses."""

import pytest

from formcast.operators import bootstrap_sql as B
from formcast.operators import changes_sql as C
from formcast.operators import fixtures_sql as X
from formcast.operators import form_sql as F
from formcast.operators import model_sql as M
from formcast.operators import scoring_sql as S
from formcast.operators import strength_sql as T
from formcast.operators import summaries_sql as U
from formcast.operators import workload_sql as W
from formcast.plans import features_sql as FT
from formcast.plans import jobs
from formcast.plans import jobs_sql as J
from formcast.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

CASES = {
    "scan_bootstrap": (jobs.scan_bootstrap, B.SCAN_BOOTSTRAP_SQL),
    "current_players": (jobs.current_players, B.CURRENT_PLAYERS_SQL),
    "project_players": (jobs.project_players, B.PROJECT_PLAYERS_SQL),
    "bootstrap_teams": (jobs.bootstrap_teams, B.BOOTSTRAP_TEAMS_SQL),
    "bootstrap_gameweeks": (jobs.bootstrap_gameweeks, B.BOOTSTRAP_GAMEWEEKS_SQL),
    "dataset_overview": (jobs.dataset_overview, J.DATASET_OVERVIEW_SQL),
    "price_changes": (jobs.price_changes, B.PRICE_CHANGES_SQL),
    "player_history_preview": (jobs.player_history_preview, U.PLAYER_HISTORY_PREVIEW_SQL),
    "failed_summary_fetches": (jobs.failed_summary_fetches, U.FAILED_SUMMARY_FETCHES_SQL),
    "fetch_health": (jobs.fetch_health, U.FETCH_HEALTH_SQL),
    "latest_player_summaries": (jobs.latest_player_summaries, U.LATEST_PLAYER_SUMMARIES_SQL),
    "scan_player_history": (jobs.scan_player_history, U.SCAN_PLAYER_HISTORY_SQL),
    "flatten_history": (jobs.flatten_history, U.FLATTEN_HISTORY_SQL),
    "build_history_dataset": (jobs.build_history_dataset, U.HISTORY_SQL),
    "read_history_csv": (jobs.read_history_csv, U.HISTORY_SQL),
    "scan_fixtures": (jobs.scan_fixtures, X.SCAN_FIXTURES_SQL),
    "parse_fixture_feeds": (jobs.parse_fixture_feeds, X.PARSE_FIXTURE_FEEDS_SQL),
    "invalid_fixture_feeds": (jobs.invalid_fixture_feeds, X.INVALID_FIXTURE_FEEDS_SQL),
    "upcoming_fixtures": (jobs.upcoming_fixtures, X.UPCOMING_FIXTURES_SQL),
    "next_gameweek_fixtures": (jobs.next_gameweek_fixtures, X.NEXT_GAMEWEEK_FIXTURES_SQL),
    "next_fixture_map": (jobs.next_fixture_map, X.NEXT_FIXTURE_MAP_SQL),
    "form_features": (jobs.form_features, F.FORM_FEATURES_SQL),
    "feature_table": (jobs.feature_table, FT.FEATURE_TABLE_SQL),
    "sort_history": (jobs.sort_history, F.SORT_HISTORY_SQL),
    "participation_flags": (jobs.participation_flags, F.PARTICIPATION_FLAGS_SQL),
    "points_per_90": (jobs.points_per_90, F.POINTS_PER_90_SQL),
    "position_one_hot": (jobs.position_one_hot, T.POSITION_ONE_HOT_SQL),
    "premium_tag": (jobs.premium_tag, T.PREMIUM_TAG_SQL),
    "last_points": (jobs.last_points, F.LAST_POINTS_SQL),
    "rolling_form": (jobs.rolling_form, F.ROLLING_FORM_SQL),
    "rolling_minutes": (jobs.rolling_minutes, F.ROLLING_MINUTES_SQL),
    "rolling_starts": (jobs.rolling_starts, F.ROLLING_STARTS_SQL),
    "rolling_goals": (jobs.rolling_goals, F.ROLLING_GOALS_SQL),
    "rolling_assists": (jobs.rolling_assists, F.ROLLING_ASSISTS_SQL),
    "season_avg": (jobs.season_avg, F.SEASON_AVG_SQL),
    "home_avg": (jobs.home_avg, F.HOME_AVG_SQL),
    "season_points_total": (jobs.season_points_total, F.SEASON_POINTS_TOTAL_SQL),
    "per_appearance_rates": (jobs.per_appearance_rates, F.PER_APPEARANCE_RATES_SQL),
    "future_target": (jobs.future_target, F.FUTURE_TARGET_SQL),
    "add_cost": (jobs.add_cost, T.ADD_COST_SQL),
    "team_attack_strength": (jobs.team_attack_strength, T.TEAM_ATTACK_STRENGTH_SQL),
    "team_defence_strength": (jobs.team_defence_strength, T.TEAM_DEFENCE_STRENGTH_SQL),
    "add_opponent_strength": (jobs.add_opponent_strength, T.ADD_OPPONENT_STRENGTH_SQL),
    "impute_opponent_strength": (jobs.impute_opponent_strength, T.IMPUTE_OPPONENT_STRENGTH_SQL),
    "add_fixture_difficulty": (jobs.add_fixture_difficulty, T.ADD_FIXTURE_DIFFICULTY_SQL),
    "baseline_expected_points": (jobs.baseline_expected_points, S.BASELINE_EXPECTED_POINTS_SQL),
    "evaluate_baseline": (jobs.evaluate_baseline, S.EVALUATE_BASELINE_SQL),
    "complete_cases": (jobs.complete_cases, M.COMPLETE_CASES_SQL),
    "latest_state_per_player": (jobs.latest_state_per_player, S.LATEST_STATE_PER_PLAYER_SQL),
    "apply_next_fixture_context": (jobs.apply_next_fixture_context, S.APPLY_NEXT_FIXTURE_CONTEXT_SQL),
    "add_current_cost": (jobs.add_current_cost, S.ADD_CURRENT_COST_SQL),
    "fill_missing_features": (jobs.fill_missing_features, S.FILL_MISSING_FEATURES_SQL),
    "scoring_rows": (jobs.scoring_rows, S.SCORING_ROWS_SQL),
    "baseline_top_form": (jobs.baseline_top_form, S.BASELINE_TOP_FORM_SQL),
    "assemble_features": (jobs.assemble_features, M.ASSEMBLE_FEATURES_SQL),
    "train_test_split": (jobs.train_test_split, M.TRAIN_TEST_SPLIT_SQL),
    "walk_forward_folds": (jobs.walk_forward_folds, M.WALK_FORWARD_FOLDS_SQL),
    "player_timeline": (jobs.player_timeline, C.PLAYER_TIMELINE_SQL),
    "points_corrections": (jobs.points_corrections, C.POINTS_CORRECTIONS_SQL),
    "stream_price_alerts": (stream_jobs.stream_price_alerts, B.PRICE_CHANGES_SQL),
    "match_workload": (jobs.match_workload, W.MATCH_WORKLOAD_SQL),
    "stream_fixture_feeds": (stream_jobs.stream_fixture_feeds, X.PARSE_FIXTURE_FEEDS_SQL),
    "stream_bootstrap_snapshots": (stream_jobs.stream_bootstrap_snapshots, B.CURRENT_PLAYERS_SQL),
    "stream_player_summaries": (stream_jobs.stream_player_summaries, U.CURRENT_MATCH_ROWS_SQL),
    "upsert_player_history": (stream_jobs.upsert_player_history, U.CURRENT_MATCH_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_sample(spark, small_store, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, small_store), small_store, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd_store, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_store), odd_store, sql)
