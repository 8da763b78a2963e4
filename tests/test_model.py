"""Model invariants. Fits here use 20 trees instead of 300 to keep the suite quick;
the laws checked do not depend on the tree count."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from formcast.operators import model as mdl
from formcast.operators.scoring import rank_predictions
from formcast.plans import jobs
from formcast.schemas import FEATURE_COLUMNS

REDUCED = mdl.GBTSettings(trees=20)


def planted_frame(spark, n=600):
    """Invented rows whose label is driven by two inputs plus noise."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        values = {c: float(rng.randint(0, 5)) for c in FEATURE_COLUMNS}
        values["was_home"] = bool(i % 2)
        label = int(2 * values["form_last3"] + values["minutes"] + rng.randint(-1, 1))
        rows.append({"player_id": i // 6, "match_seq": i % 6, "gameweek": 1 + i % 20, "target_next_points": label, **values})
    cols = ["player_id", "match_seq", "gameweek", "target_next_points"] + FEATURE_COLUMNS
    schema = "player_id BIGINT, match_seq BIGINT, gameweek INT, target_next_points INT, " + ", ".join(
        f"{c} {'BOOLEAN' if c == 'was_home' else 'DOUBLE'}" for c in FEATURE_COLUMNS
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_split_is_deterministic_disjoint_and_near_a_quarter(spark):
    frame = planted_frame(spark)
    a = {(r.player_id, r.match_seq): r.is_test for r in mdl.train_test_split(frame).collect()}
    b = {(r.player_id, r.match_seq): r.is_test for r in mdl.train_test_split(frame.repartition(5).orderBy(F.rand())).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.25) <= max(0.01, 3 * math.sqrt(0.1875 / len(a)))


def test_model_beats_mean_predictor_and_importances_sum_to_one(spark):
    frame = planted_frame(spark)
    split = mdl.train_test_split(frame)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = mdl.train_model(train, settings=REDUCED)
    mae = mdl.mean_absolute_error(mdl.predict_points(model, test), "target_next_points").first().mae
    mean_label = train.agg(F.avg("target_next_points")).first()[0]
    mean_mae = test.agg(F.avg(F.abs(F.col("target_next_points") - F.lit(mean_label)))).first()[0]
    assert mae < mean_mae
    imp = mdl.feature_importances(spark, model).collect()
    assert len(imp) == 27 and abs(sum(r.importance for r in imp) - 1.0) < 1e-6
    assert [r.rank for r in imp] == list(range(1, 28))
    assert all(imp[i].importance >= imp[i + 1].importance for i in range(26))


def test_model_reports_agree(spark, small_store):
    split = jobs.train_test_split(spark, small_store)
    n_rows, n_test = split.count(), split.where("is_test").count()
    fitted = jobs.train_model(spark, small_store).first()
    assert (fitted.n_trees, fitted.n_train) == (300, n_rows - n_test)
    scored = jobs.predict_points(spark, small_store)
    error = jobs.holdout_mae(spark, small_store).first()
    assert (error.n_test, error.n_rows) == (n_test, n_rows)
    assert abs(error.mae - scored.agg(F.avg(F.abs(F.col("label") - F.col("predicted_points")))).first()[0]) < 1e-9
    importance = jobs.feature_importances(spark, small_store).collect()
    assert len(importance) == 27 and abs(sum(r.importance for r in importance) - 1) < 1e-6
    top = [r.player_id for r in jobs.top_predictions(spark, small_store).orderBy("rank").collect()]
    assert top == [r.player_id for r in jobs.rank_predictions(spark, small_store).orderBy("rank").limit(15).collect()]


def test_walk_forward_trains_on_earlier_weeks_only(spark):
    frame = planted_frame(spark).withColumn("total_points", F.col("target_next_points"))
    folds = mdl.walk_forward_folds(frame, min_test_rows=30).collect()
    per_week = {r.gameweek: r["count"] for r in frame.groupBy("gameweek").count().collect()}
    for f in folds:
        assert f.n_train == sum(n for g, n in per_week.items() if g < f.test_gameweek)
        assert f.n_test == per_week[f.test_gameweek] >= 30
    assert [f.test_gameweek for f in folds] == list(range(9, 21))


def test_fold_with_29_rows_is_skipped_and_30_kept(spark):
    frame = planted_frame(spark).withColumn("total_points", F.col("target_next_points"))
    thin = frame.where(~((F.col("gameweek") == 12) & (F.col("player_id") == 1) & (F.col("match_seq") == 5)))
    weeks = {r.test_gameweek: r.n_test for r in mdl.walk_forward_folds(thin, min_test_rows=30).collect()}
    assert 12 not in weeks and weeks[13] == 30


def test_walk_forward_errors_are_finite(spark):
    frame = planted_frame(spark).withColumn("total_points", F.col("target_next_points"))
    out = mdl.walk_forward_validation(frame, settings=REDUCED, first_gameweek=17).collect()
    assert [r.test_gameweek for r in out] == [18, 19, 20]
    assert all(math.isfinite(r.mae) and r.mae >= 0 for r in out)


def test_equal_scores_rank_by_player_id(spark):
    scored = spark.createDataFrame(
        [(3, "c", 1, 1, 5.0, 2.0), (1, "a", 1, 1, 5.0, 2.0), (2, "b", 1, 1, 5.0, 3.0)],
        "player_id BIGINT, player_name STRING, position INT, team_id BIGINT, now_cost DOUBLE, predicted_points DOUBLE",
    )
    assert [(r.rank, r.player_id) for r in rank_predictions(scored).orderBy("rank").collect()] == [(1, 2), (2, 1), (3, 3)]


def test_forecast_of_all_gameweeks_agrees_with_the_ranking(spark, small_store):
    forecast = jobs.forecast_remaining_gameweeks(spark, small_store).collect()
    upcoming = jobs.upcoming_fixtures(spark, small_store).collect()
    weeks = sorted({f.event for f in upcoming})
    ranked = {r.player_id: r.predicted_points for r in jobs.rank_predictions(spark, small_store).collect()}
    assert sorted((r.player_id, r.gameweek) for r in forecast) == sorted((p, w) for p in ranked for w in weeks)
    for r in forecast:
        fixtures = {f.fixture_id for f in upcoming if f.event == r.gameweek and r.team_id in (f.team_h, f.team_a)}
        assert r.n_fixtures == len(fixtures) and (r.n_fixtures or r.predicted_points == 0)
        if r.gameweek == weeks[0] and r.n_fixtures == 1:
            assert abs(r.predicted_points - ranked[r.player_id]) < 1e-9
