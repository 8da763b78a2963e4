"""Jobs over a response store, one per report.

Every function takes a session and the folder of stored responses
(``element_summaries``, ``bootstrap_snapshots``, ``fixture_feeds``) and returns a
DataFrame computed from the whole tables. The history, which feeds several
branches, is stored in the shared folder once per call; model fits
store their training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators import bootstrap as boot
from formcast.operators import fixtures as fx
from formcast.operators import form
from formcast.operators import model as mdl
from formcast.operators import changes, outlook, ratings, replay, scoring, squads, strength, summaries, workload
from formcast.plans import evaluate as evaluation
from formcast.plans import predict as prediction
from formcast.plans import season
from formcast.plans.features import feature_table as build_feature_table
from formcast.plans.history import history_from_store, load_history, run_build_history, stored_history
from formcast.plans.models import holdout_model
from formcast.schemas import FEATURE_TABLE_COLUMNS, HISTORY_COLUMNS
from formcast.session import scratch_path, store_columns
from formcast.sources import history_csv
from formcast.sources.responses import ResponseStore


def _store(spark: SparkSession, source_dir: str) -> ResponseStore:
    return ResponseStore.open(spark, source_dir)


def _features(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(feature table, history, current players).

    The history is stored, since the feature table reads it several times.
    The feature table stays lazy; model fits store their training rows.
    """
    store = _store(spark, source_dir)
    history = stored_history(spark, source_dir)
    players = boot.current_players(store.snapshots)
    return build_feature_table(history, players), history, players


# --- game-state snapshots -------------------------------------------------------

def scan_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.scan_bootstrap(_store(spark, source_dir).snapshots)


def current_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.current_players(_store(spark, source_dir).snapshots)


def project_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.project_players(boot.current_players(_store(spark, source_dir).snapshots))


def bootstrap_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.bootstrap_teams(_store(spark, source_dir).snapshots)


def bootstrap_gameweeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.bootstrap_gameweeks(_store(spark, source_dir).snapshots)


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return boot.price_changes(_store(spark, source_dir).snapshots)


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts in one row; each count is a scalar subquery."""
    store = _store(spark, source_dir)
    players = boot.current_players(store.snapshots)

    def n(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        n(boot.bootstrap_teams(store.snapshots)).alias("n_teams"),
        n(players).alias("n_players"),
        n(boot.bootstrap_gameweeks(store.snapshots)).alias("n_gameweeks"),
        n(history_from_store(store)).alias("n_history_rows"),
    )


def player_history_preview(spark: SparkSession, source_dir: str, player_id: int | None = None) -> DataFrame:
    store = _store(spark, source_dir)
    pid = player_id if player_id is not None else summaries.first_listed_player(store.snapshots)
    return summaries.player_history_preview(store.summaries, boot.current_players(store.snapshots), pid)


# --- player summaries and the history ---------------------------------------------

def failed_summary_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.failed_summary_fetches(_store(spark, source_dir).summaries)


def fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.fetch_health(_store(spark, source_dir).summaries)


def latest_player_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.latest_player_summaries(_store(spark, source_dir).summaries)


def scan_player_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.scan_player_history(_store(spark, source_dir).summaries)


def flatten_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.flatten_history(_store(spark, source_dir).summaries)


def build_history_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole build job: saves the history as a table and as CSV, prints the row count, reads the table."""
    path = scratch_path(spark, "history")
    print(f"history rows: {run_build_history(spark, source_dir, path)}")
    return load_history(spark, source_dir, f"{path}/player_history")


def write_history_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history CSV to a fresh shared folder; describe what was written."""
    path = scratch_path(spark, "history-csv")
    history_csv.write_history_csv(history_from_store(_store(spark, source_dir)), path)
    return history_csv.csv_summary(spark, path, HISTORY_COLUMNS)


def read_history_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history as CSV to a fresh shared folder and read it back strictly."""
    path = scratch_path(spark, "history-csv")
    history_csv.write_history_csv(history_from_store(_store(spark, source_dir)), path)
    return history_csv.read_history_csv(spark, path)


# --- fixture lists --------------------------------------------------------------

def scan_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.scan_fixtures(_store(spark, source_dir).feeds)


def parse_fixture_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.parse_fixture_feeds(_store(spark, source_dir).feeds)


def invalid_fixture_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.invalid_fixture_feeds(_store(spark, source_dir).feeds)


def upcoming_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    up = fx.upcoming_fixtures(fx.parse_fixture_feeds(_store(spark, source_dir).feeds))
    return fx.require_rows(up, "upcoming fixtures")


def next_gameweek_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.next_gameweek_fixtures(upcoming_fixtures(spark, source_dir))


def next_fixture_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.next_fixture_map(next_gameweek_fixtures(spark, source_dir))


# --- per-row and per-player features ----------------------------------------------

def _history_features(spark: SparkSession, source_dir: str, names: list[str]) -> DataFrame:
    return form.feature_subset(history_from_store(_store(spark, source_dir)), names)


def form_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.add_form_features(history_from_store(_store(spark, source_dir)))


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole feature job: reads the saved history and stores the frame."""
    players = boot.current_players(_store(spark, source_dir).snapshots)
    return store_columns(build_feature_table(build_history_dataset(spark, source_dir), players))


def sort_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return form.sort_history(history_from_store(_store(spark, source_dir)))


def participation_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["start_flag", "appearances"])


def points_per_90(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["points_per_90"])


def last_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["last_points"])


def rolling_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["form_last3", "form_last5"])


def rolling_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["minutes_last5"])


def rolling_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["starts_last5"])


def rolling_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["goals_last3", "goals_last5"])


def rolling_assists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["assists_last3", "assists_last5"])


def season_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["season_avg"])


def home_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["home_avg"])


def season_points_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["season_points_total"])


def per_appearance_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(
        spark, source_dir, ["season_points_per_appearance", "season_goal_rate", "season_assist_rate"]
    )


def future_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history_features(spark, source_dir, ["target_next_points"])


def position_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    h = history_from_store(_store(spark, source_dir))
    return strength.position_one_hot(h).select("player_id", "match_seq", "is_gk", "is_def", "is_mid", "is_fwd")


def add_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    h = history_from_store(store)
    return strength.add_cost(h, boot.current_players(store.snapshots)).select("player_id", "match_seq", "now_cost")


def premium_tag(spark: SparkSession, source_dir: str, threshold: float = 11.0) -> DataFrame:
    store = _store(spark, source_dir)
    h = history_from_store(store)
    priced = strength.add_cost(h, boot.current_players(store.snapshots))
    return strength.premium_tag(priced, threshold).select("player_id", "match_seq", "now_cost", "premium_tag")


def team_attack_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    return strength.team_attack_strength(history_from_store(_store(spark, source_dir)))


def team_defence_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    return strength.team_defence_strength(history_from_store(_store(spark, source_dir)))


def add_opponent_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_history(spark, source_dir)
    return strength.add_opponent_strength(h, h).select(
        "player_id", "match_seq", "opponent_team", "opp_att_strength", "opp_def_strength"
    )


def impute_opponent_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_history(spark, source_dir)
    filled = strength.impute_opponent_strength(strength.opponent_strength_lookup(h, h))
    return filled.select(
        "player_id", "match_seq", "opponent_team", "opp_att_strength", "opp_def_strength", "att_imputed", "def_imputed"
    )


def add_fixture_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    h = stored_history(spark, source_dir)
    return strength.add_fixture_difficulty(h, h).select("player_id", "match_seq", "opponent_team", "fixture_difficulty")


# --- baseline and scoring frame ----------------------------------------------------

def baseline_expected_points(spark: SparkSession, source_dir: str) -> DataFrame:
    ft = _features(spark, source_dir)[0]
    return scoring.baseline_expected_points(ft).select("player_id", "match_seq", "expected_points_baseline")


def evaluate_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.evaluate_baseline(scoring.baseline_expected_points(_features(spark, source_dir)[0]))


def complete_cases(spark: SparkSession, source_dir: str, label: str = "target_next_points") -> DataFrame:
    return mdl.complete_case_keys(_features(spark, source_dir)[0], label)


def latest_state_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.latest_state_per_player(_features(spark, source_dir)[0]).select(*FEATURE_TABLE_COLUMNS)


def apply_next_fixture_context(spark: SparkSession, source_dir: str) -> DataFrame:
    ft, history, _ = _features(spark, source_dir)
    latest = scoring.latest_state_per_player(ft)
    ctx = scoring.apply_next_fixture_context(latest, next_fixture_map(spark, source_dir), history)
    return ctx.select("player_id", "team_id", "opponent_team", "was_home", "fixture_difficulty")


def add_current_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    ft, _, players = _features(spark, source_dir)
    latest = scoring.latest_state_per_player(ft)
    return scoring.add_current_cost(latest, players).select("player_id", "now_cost")


def fill_missing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.fill_missing_features(_features(spark, source_dir)[0])


def scoring_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    ft, history, players = _features(spark, source_dir)
    return scoring.scoring_rows(ft, next_fixture_map(spark, source_dir), players, history)


def baseline_top_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.baseline_top_form(_features(spark, source_dir)[0])


# --- model ------------------------------------------------------------------------

def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return mdl.assemble_features(_features(spark, source_dir)[0])


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return mdl.train_test_split(_features(spark, source_dir)[0]).select("player_id", "match_seq", "is_test")


def _holdout(spark: SparkSession, source_dir: str, settings: mdl.GBTSettings = mdl.GBTSettings()):
    """(model, split, feature table, history, players) for the holdout reports."""
    ft, history, players = _features(spark, source_dir)
    model, split = holdout_model(ft, settings=settings)
    return model, split, ft, history, players


def train_model(spark: SparkSession, source_dir: str, settings: mdl.GBTSettings = mdl.GBTSettings()) -> DataFrame:
    """A one-row description of the fitted holdout model and its training error."""
    model, split = _holdout(spark, source_dir, settings)[:2]
    train = split.where(~F.col("is_test"))
    scored = mdl.predict_points(model, train)
    return scored.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(F.abs(F.col("target_next_points") - F.col("predicted_points"))).alias("train_mae"),
    ).select(
        F.lit(len(model.trees)).cast("int").alias("n_trees"),
        F.lit(sum(2 * len(t.leaves) - 1 for t in model.trees)).cast("int").alias("total_nodes"),
        F.lit(settings.depth).cast("int").alias("max_depth"),
        F.lit(settings.learning_rate).alias("learning_rate"),
        F.lit(settings.subsample).alias("subsample"),
        F.lit(settings.seed).cast("int").alias("seed"),
        "n_train",
        "train_mae",
    )


def predict_points(spark: SparkSession, source_dir: str) -> DataFrame:
    model, split = _holdout(spark, source_dir)[:2]
    test = split.where(F.col("is_test"))
    return mdl.predict_points(model, test).select(
        "player_id", "match_seq", F.col("target_next_points").alias("label"), "predicted_points"
    )


def holdout_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    model, split = _holdout(spark, source_dir)[:2]
    return evaluation.holdout_error(model, split)


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _holdout(spark, source_dir)[0]
    return mdl.feature_importances(spark, model)


def walk_forward_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return mdl.walk_forward_folds(_features(spark, source_dir)[0])


def walk_forward_validation(spark: SparkSession, source_dir: str, settings: mdl.GBTSettings = mdl.GBTSettings()) -> DataFrame:
    return mdl.walk_forward_validation(_features(spark, source_dir)[0], settings=settings)


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    fixtures = store_columns(next_fixture_map(spark, source_dir))  # fails here, before the fit, without an upcoming fixture
    model, _, ft, history, players = _holdout(spark, source_dir)
    rows = scoring.scoring_rows(ft, fixtures, players, history)
    return mdl.predict_points(model, rows)


def rank_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.rank_predictions(_scored(spark, source_dir))


def top_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.top_predictions(_scored(spark, source_dir))


def forecast_remaining_gameweeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player's predicted points in each remaining gameweek of the season."""
    upcoming = store_columns(upcoming_fixtures(spark, source_dir))
    model, _, ft, history, players = _holdout(spark, source_dir)
    rows = store_columns(scoring.scoring_rows(ft, fx.next_fixture_map(fx.next_gameweek_fixtures(upcoming)), players, history))
    return prediction.forecast_gameweeks(rows, upcoming, history, model)


def write_predictions_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the ranked predictions as CSV in rank order and read the file back."""
    path = scratch_path(spark, "predictions-csv")
    history_csv.write_predictions_csv(rank_predictions(spark, source_dir), path)
    return history_csv.read_predictions_csv(spark, path)


def predict_next_gameweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole prediction job: the ranked predictions are saved as CSV and the top 15 printed."""
    return prediction.run_predict(spark, source_dir, scratch_path(spark, "predictions"))


def evaluate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole evaluation job; metrics, folds and importances are also saved."""
    return evaluation.run_evaluate(spark, source_dir, output_dir=scratch_path(spark, "evaluation"))


# --- past gameweeks and squads ------------------------------------------------------

def _replayed(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    return store_columns(replay.replay_scoring_rows(store.summaries, store.snapshots, store.feeds))


def replay_scoring_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model inputs at each past deadline, with the points then scored."""
    store = _store(spark, source_dir)
    return replay.replay_scoring_rows(store.summaries, store.snapshots, store.feeds).drop("league_id")


def replay_season_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of honest forecasts of each past gameweek."""
    return season.forecast_errors(store_columns(season.forecast_season(_replayed(spark, source_dir))))


def backtest_squads(spark: SparkSession, source_dir: str, budget: float = 70.0) -> DataFrame:
    """What each league's picked squad scored in each past gameweek."""
    return season.squad_results(store_columns(season.forecast_season(_replayed(spark, source_dir))), budget)


def pick_squad(spark: SparkSession, source_dir: str, budget: float = 70.0) -> DataFrame:
    """Each league's best affordable squad for the next gameweek."""
    leagues = current_players(spark, source_dir).select(F.col("id").alias("player_id"), "league_id")
    ranked = rank_predictions(spark, source_dir).drop("rank").join(leagues, "player_id")
    picked = squads.pick_squads(ranked, ["league_id"], budget=budget)
    return picked.select("league_id", "player_id", "player_name", "position", "team_id", "now_cost", "predicted_points")


# --- changes, ranges and transfers ---------------------------------------------------

def player_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.player_timeline(_store(spark, source_dir).snapshots)


def points_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.points_corrections(_store(spark, source_dir).summaries)


def match_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload.match_workload(summaries.flatten_history(_store(spark, source_dir).summaries))


def forecast_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals, clean sheets and result of every upcoming fixture; fails when there are none."""
    listed = store_columns(fx.parse_fixture_feeds(_store(spark, source_dir).feeds))
    fx.require_rows(fx.upcoming_fixtures(listed), "upcoming fixtures")
    return ratings.forecast_fixtures(listed)


def forecast_point_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player's next-match forecast with the range that its points should fall in."""
    fixtures = store_columns(next_fixture_map(spark, source_dir))
    model, split, ft, history, players = _holdout(spark, source_dir)
    forecasts = mdl.predict_points(model, scoring.scoring_rows(ft, fixtures, players, history))
    tested = mdl.predict_points(model, split.where("is_test")).select(
        "player_id", "match_seq", F.col("target_next_points").alias("label"), "predicted_points"
    )
    return outlook.forecast_point_ranges(forecasts, tested)


def suggest_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every player, the affordable replacement who promises the most points this season."""
    totals = forecast_remaining_gameweeks(spark, source_dir).groupBy("player_id", "player_name").agg(F.sum("predicted_points").alias("predicted_points"))
    return outlook.suggest_transfers(totals, current_players(spark, source_dir))
