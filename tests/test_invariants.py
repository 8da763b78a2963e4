"""Features do not depend on input order or partitioning; plans stay JVM-side."""

from pyspark.sql import functions as F

from tests.compare import normalize

from formcast.operators.bootstrap import current_players
from formcast.plans.features import feature_table
from formcast.plans.history import history_from_store
from formcast.sources.responses import ResponseStore


def test_features_ignore_order_and_partitioning(spark, odd_store):
    store = ResponseStore.open(spark, odd_store)
    history = history_from_store(store)
    players = current_players(store.snapshots)
    base = feature_table(history, players)
    shuffled = feature_table(history.orderBy(F.rand(3)).repartition(13), players.repartition(3))
    # Means over the whole frame may differ in the last bits with summation order.
    def rows(df):
        return sorted((tuple(normalize(v, 9) for v in r) for r in df.collect()), key=repr)

    assert rows(base) == rows(shuffled)


def test_lookups_keep_row_count(spark, odd_store):
    store = ResponseStore.open(spark, odd_store)
    history = history_from_store(store)
    assert feature_table(history, current_players(store.snapshots)).count() == history.count()


def test_feature_plan_has_no_python_udf(spark, odd_store):
    store = ResponseStore.open(spark, odd_store)
    plan = feature_table(history_from_store(store), current_players(store.snapshots))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_scan_prunes_columns(spark, odd_store):
    store = ResponseStore.open(spark, odd_store)
    plan = store.summaries.where(F.col("status") == 200).select("player_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in plan
    assert "ReadSchema: struct<player_id:bigint,status:int>" in plan
