"""Streams resumed after a stop end with the same tables as the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formcast.operators.bootstrap import current_players, price_changes
from formcast.operators.fixtures import parse_fixture_feeds
from formcast.operators.summaries import flatten_history
from formcast.sources.responses import ResponseStore
from formcast.streaming import fixtures, players, prices, summaries, tables
from formcast.streaming.jobs import upsert_player_history
from tests.compare import normalize


def split_store(src_store: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy ``table`` into ``parts`` part files in stored (arrival) order; return the
    new store folder and the part files, which are moved in one at a time."""
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = pq.read_table(f"{src_store}/{table}.parquet")
    os.makedirs(f"{store}/{table}.parquet")
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staging}/part-{i:04d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    return store, files


def land(store: str, table: str, files: list[str]) -> None:
    for f in files:
        os.replace(f, f"{store}/{table}.parquet/{os.path.basename(f)}")


def rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def test_fixture_stream_resumes(spark, odd_store):
    store, files = split_store(odd_store, "fixture_feeds", 6)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (f"{out}/fixtures", f"{out}/quarantine", f"{out}/_ck")
    land(store, "fixture_feeds", files[:3])
    fixtures.start_fixture_stream(spark, store, *args, max_files_per_trigger=1).awaitTermination()
    land(store, "fixture_feeds", files[3:])
    fixtures.start_fixture_stream(spark, store, *args, max_files_per_trigger=2).awaitTermination()
    fixtures.start_fixture_stream(spark, store, *args).awaitTermination()
    want = parse_fixture_feeds(ResponseStore.open(spark, odd_store).feeds)
    assert rows(fixtures.read_fixtures_table(spark, args[0])) == rows(want)
    assert spark.read.parquet(args[1]).select("feed_id").distinct().count() == spark.read.parquet(args[1]).count()


def test_price_stream_resumes_and_ignores_old_snapshots(spark, mid_store):
    store, files = split_store(mid_store, "bootstrap_snapshots", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (f"{out}/alerts", f"{out}/_ck")
    old = f"{out}/repeated.parquet"
    pq.write_table(pq.read_table(files[0]), old)
    land(store, "bootstrap_snapshots", files[:2])
    prices.start_price_stream(spark, store, *args, max_files_per_trigger=1).awaitTermination()
    land(store, "bootstrap_snapshots", [*files[2:], old])
    prices.start_price_stream(spark, store, *args).awaitTermination()
    prices.start_price_stream(spark, store, *args).awaitTermination()
    found, want = prices.read_alerts(spark, args[0]), price_changes(ResponseStore.open(spark, mid_store).snapshots)
    assert rows(found) == rows(want) and found.count() > 0


def test_snapshot_stream_resumes(spark, odd_store):
    store, files = split_store(odd_store, "bootstrap_snapshots", 5)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(store, "bootstrap_snapshots", files[:2])
    players.start_snapshot_stream(spark, store, f"{out}/players", f"{out}/_ck", max_files_per_trigger=1).awaitTermination()
    land(store, "bootstrap_snapshots", files[2:])
    players.start_snapshot_stream(spark, store, f"{out}/players", f"{out}/_ck", max_files_per_trigger=1).awaitTermination()
    want = current_players(ResponseStore.open(spark, odd_store).snapshots)
    assert rows(players.read_players_table(spark, f"{out}/players")) == rows(want)


def test_summary_stream_resumes_with_late_rows(spark, odd_store):
    store, files = split_store(odd_store, "element_summaries", 6)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(store, "element_summaries", files[:4])
    summaries.start_summary_stream(spark, store, f"{out}/h", f"{out}/_ck", max_files_per_trigger=2).awaitTermination()
    land(store, "element_summaries", files[4:])
    summaries.start_summary_stream(spark, store, f"{out}/h", f"{out}/_ck", max_files_per_trigger=1).awaitTermination()
    want = flatten_history(ResponseStore.open(spark, odd_store).summaries).select(*summaries.MATCH_COLUMNS)
    assert rows(summaries.read_history_table(spark, f"{out}/h")) == rows(want)


def test_interrupted_and_repeated_merges_lose_nothing(spark, odd_store):
    responses = ResponseStore.open(spark, odd_store).summaries
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/h"
    early = responses.where(F.col("fetched_at") < F.to_timestamp(F.lit("2026-10-01")))
    summaries.merge_summaries(spark, early, table)
    before = rows(summaries.read_history_table(spark, table))
    # A batch that stopped while writing: its folder has rows but no completion mark.
    summaries.merge_summaries(spark, responses, table)
    os.rename(f"{table}/00000001-part/_SUCCESS", f"{table}/00000001-part/_stopped")
    assert rows(summaries.read_history_table(spark, table)) == before
    want = rows(flatten_history(responses).select(*summaries.MATCH_COLUMNS))
    for _ in range(2):
        summaries.merge_summaries(spark, responses, table)
        assert rows(summaries.read_history_table(spark, table)) == want


def test_whole_state_versions_keep_every_player(spark, odd_store, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_STATE", 2)
    responses = ResponseStore.open(spark, odd_store).summaries
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/h"
    for day in ["2026-09-01", "2026-10-01", "2026-11-01", "2027-02-01"]:
        summaries.merge_summaries(spark, responses.where(F.col("fetched_at") < F.to_timestamp(F.lit(day))), table)
    assert any(name.endswith("-whole") for name in os.listdir(table))
    want = flatten_history(responses).select(*summaries.MATCH_COLUMNS)
    assert rows(summaries.read_history_table(spark, table)) == rows(want)


def test_upsert_equals_rebuild_for_any_cut(spark, odd_store):
    want = rows(flatten_history(ResponseStore.open(spark, odd_store).summaries).select(*summaries.MATCH_COLUMNS))
    for cut in ["2026-09-01 00:00:00", "2027-01-10 00:00:00"]:
        got = upsert_player_history(spark, odd_store, cut=F.to_timestamp(F.lit(cut)))
        assert rows(got) == want
