"""The points model: feature matrix, seeded split, gradient-boosted trees, scoring,
errors and walk-forward backtesting.

Defaults: 300 trees of depth 3, learning rate 0.05, row subsample 0.8, seed 42,
squared-error loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.boosting import GBTSettings, PointsModel, fit_models, score
from formcast.schemas import FEATURE_COLUMNS
from formcast.session import store_columns


def complete_cases(frame: DataFrame, label: str = "target_next_points") -> DataFrame:
    """Rows with all 27 inputs and ``label`` present."""
    return frame.na.drop(subset=FEATURE_COLUMNS + [label])


def complete_case_keys(frame: DataFrame, label: str = "target_next_points") -> DataFrame:
    return complete_cases(frame, label).select("player_id", "match_seq", "gameweek", F.col(label).alias("label"))


def assemble_features(frame: DataFrame, label: str = "target_next_points") -> DataFrame:
    """``features`` (27 doubles in input order) and ``label`` of each complete row."""
    rows = complete_cases(frame, label)
    return rows.select(
        "player_id",
        "match_seq",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def split_flag(seed: int = 42, test_share_sixteenths: int = 4):
    """Deterministic test flag from the seed and the row key only.

    The first hex digit of ``md5(seed:player_id:match_seq)`` is uniform over 16
    values; digits below 4 select a quarter of the rows. The assignment does not
    depend on row order, partitioning or other rows.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("player_id").cast("string"), F.col("match_seq").cast("string")))
    return F.substring(digest, 1, 1) < F.lit(format(test_share_sixteenths, "x"))


def train_test_split(frame: DataFrame, label: str = "target_next_points", seed: int = 42) -> DataFrame:
    """Complete rows with ``is_test`` (about 25%)."""
    return complete_cases(frame, label).withColumn("is_test", split_flag(seed))


def train_model(train_rows: DataFrame, label: str = "target_next_points", settings: GBTSettings = GBTSettings()) -> PointsModel:
    """Fit the points model on complete training rows."""
    rows = train_rows.select("player_id", "match_seq", *FEATURE_COLUMNS, F.col(label).alias("label"), F.lit(0).alias("model"))
    return fit_models(rows, settings)[0]


def predict_points(model: PointsModel, rows: DataFrame) -> DataFrame:
    """Score rows; predictions are neither clipped nor rounded."""
    return score(rows, {0: model})


def mean_absolute_error(scored: DataFrame, label: str) -> DataFrame:
    return scored.agg(F.avg(F.abs(F.col(label) - F.col("predicted_points"))).alias("mae"))


def feature_importances(spark: SparkSession, model: PointsModel) -> DataFrame:
    """Each input's share of the error that all splits removed, descending; ties keep input order."""
    total = model.gains.sum()
    values = (model.gains / total if total else model.gains + 1 / len(model.gains)).tolist()
    rows = [(name, float(v), i) for i, (name, v) in enumerate(zip(FEATURE_COLUMNS, values))]
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()), T.StructField("_pos", T.IntegerType())]
    )
    df = spark.createDataFrame(rows, schema)
    # One row per model input (27): numbering them needs no partitioning.
    order = Window.orderBy(F.col("importance").desc(), F.col("_pos").asc())
    return df.select("feature", "importance", F.row_number().over(order).cast("int").alias("rank"))


def walk_forward_folds(frame: DataFrame, label: str = "total_points", first_gameweek: int = 8, min_test_rows: int = 30) -> DataFrame:
    """Expanding-window folds: train on gameweeks up to g, test on g + 1, for g from
    ``first_gameweek`` to the last gameweek minus one.

    Counts come from one aggregate per gameweek; the running sum then runs over that
    table, which is bounded by the calendar, not by the rows. A fold whose test week
    has no rows has no error to report and is never kept.
    """
    rows = complete_cases(frame, label).where(F.col("gameweek").isNotNull())
    per_gw = rows.groupBy("gameweek").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("gameweek").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_gw.select(
            F.col("gameweek").cast("int").alias("test_gameweek"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long").alias("n_train"),
            F.col("n").cast("long").alias("n_test"),
        )
        .where(
            (F.col("test_gameweek") >= first_gameweek + 1)
            & (F.col("n_test") >= min_test_rows)
            & (F.col("n_train") > 0)
        )
    )


def fit_forward(rows: DataFrame, weeks: list[int], settings: GBTSettings = GBTSettings()) -> dict[int, PointsModel]:
    """A model for each of ``weeks``, all fitted at once, each on the ``rows`` of earlier gameweeks."""
    later = F.filter(F.array(*[F.lit(w) for w in weeks]), lambda week: week > F.col("gameweek"))
    return fit_models(rows.withColumn("model", later), settings)


def walk_forward_validation(
    frame: DataFrame,
    label: str = "total_points",
    settings: GBTSettings = GBTSettings(),
    first_gameweek: int = 8,
    min_test_rows: int = 30,
) -> DataFrame:
    """Fit a fresh model per fold and report each fold's test error.

    The complete rows are stored once. Each row goes to the models of all later test
    weeks, which are fitted at once, and is scored by the model of its own week in one
    pass. Only the fold list (bounded by the calendar) and the models reach the driver.
    """
    rows = store_columns(complete_cases(frame, label).select("player_id", "match_seq", "gameweek", *FEATURE_COLUMNS, F.col(label).alias("label")))
    folds = store_columns(walk_forward_folds(rows, "label", first_gameweek, min_test_rows))
    weeks = [r["test_gameweek"] for r in folds.select("test_gameweek").collect()]
    if not weeks:
        return folds.withColumn("mae", F.lit(None).cast("double"))
    models = fit_forward(rows, weeks, settings)
    scored = score(rows.where(F.col("gameweek").isin(weeks)), models, "gameweek")
    errors = scored.groupBy(F.col("gameweek").alias("test_gameweek")).agg(F.avg(F.abs(F.col("label") - F.col("predicted_points"))).alias("mae"))
    return folds.join(errors, "test_gameweek").select("test_gameweek", "n_train", "n_test", "mae")
