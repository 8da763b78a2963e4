"""Saved API documents read into the response tables and through the history job.
All documents here are made up for the test."""

import json
import os
import time

from formcast.operators import fixtures as fx
from formcast.operators.bootstrap import current_players
from formcast.operators.summaries import build_history
from formcast.schemas import BOOTSTRAP_SNAPSHOTS, ELEMENT_SUMMARIES, FIXTURE_FEEDS
from formcast.sources.raw_json import open_document_store


def put(path: str, payload, mtime: float) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(payload if isinstance(payload, str) else json.dumps(payload))
    os.utime(path, (mtime, mtime))


def player(pid, first, second, team, cost, etype=3):
    return {"id": pid, "first_name": first, "second_name": second, "web_name": second, "element_type": etype,
            "team": team, "now_cost": cost, "status": "a", "selected_by_percent": "1.5"}


def match(rnd, pts, mins, opp, home):
    return {"fixture": 100 + rnd, "opponent_team": opp, "total_points": pts, "was_home": home,
            "kickoff_time": f"2026-08-{14 + rnd}T15:00:00Z", "team_h_score": 1, "team_a_score": 0, "round": rnd,
            "minutes": mins, "goals_scored": 0, "assists": 0, "clean_sheets": 0, "bonus": 0, "value": 50}


def test_document_store_feeds_the_history_job(spark, tmp_path):
    root = str(tmp_path)
    t0 = time.time() - 3600
    teams = [json.dumps({"id": 1, "name": "Alpha", "short_name": "ALP", "strength": 3})]
    events = [json.dumps({"id": 1, "name": "Gameweek 1", "deadline_time": "2026-08-14T17:30:00Z",
                          "finished": True, "is_current": True, "is_next": False})]
    put(f"{root}/bootstrap/league_id=7/old.json",
        {"elements": [player(1, "Ana", "Old", 1, 50), player(3, "Gone", "Away", 1, 40)], "teams": teams, "events": events}, t0)
    put(f"{root}/bootstrap/league_id=7/new.json",
        {"elements": [player(1, "Ana", "Bell", 2, 55), player(2, "Bo", "Cruz", 1, 60)], "teams": teams, "events": events}, t0 + 60)
    put(f"{root}/summaries/player_id=1/a.json", {"history": [match(1, 2, 90, 2, True)]}, t0)
    put(f"{root}/summaries/player_id=1/b.json", {"history": [match(1, 3, 90, 2, True), match(2, 6, 80, 1, False)]}, t0 + 60)
    put(f"{root}/summaries/player_id=3/a.json", {"history": [match(1, 1, 10, 2, False)]}, t0)
    put(f"{root}/fixtures/league_id=7/a.json",
        json.dumps([{"id": 101, "event": 1, "finished": True, "kickoff_time": "2026-08-15T15:00:00Z", "team_h": 1,
                     "team_a": 2, "team_h_score": 1, "team_a_score": 0},
                    {"id": 102, "event": 2, "finished": False, "kickoff_time": None, "team_h": 2, "team_a": 1,
                     "team_h_score": None, "team_a_score": None}]), t0)
    put(f"{root}/fixtures/league_id=7/b.json", '[{"id": 101, "event": 1', t0 + 60)

    store = open_document_store(spark, root)
    assert [f.name for f in store.snapshots.schema] == BOOTSTRAP_SNAPSHOTS.fieldNames()
    assert [f.name for f in store.summaries.schema] == ELEMENT_SUMMARIES.fieldNames()
    assert [f.name for f in store.feeds.schema] == FIXTURE_FEEDS.fieldNames()

    players = {r.id: r for r in current_players(store.snapshots).collect()}
    assert sorted(players) == [1, 2] and players[1].second_name == "Bell" and players[1].team == 2

    history = sorted(build_history(store.summaries, current_players(store.snapshots)).collect(), key=lambda r: r.match_seq)
    assert [(r.player_id, r.player_name, r.team_id, r.gameweek, r.total_points) for r in history] == [
        (1, "Ana Bell", 2, 1, 3), (1, "Ana Bell", 2, 2, 6)]

    assert [r.reason for r in fx.invalid_fixture_feeds(store.feeds).collect()] == ["malformed"]
    fixtures = sorted(fx.parse_fixture_feeds(store.feeds).collect(), key=lambda r: r.fixture_seq)
    assert [(r.fixture_id, r.event, r.finished) for r in fixtures] == [(101, 1, True), (102, 2, False)]
    assert json.loads(store.snapshots.first().teams[0])["name"] == "Alpha"


def test_jobs_detect_a_document_store(spark, tmp_path):
    from formcast.plans import jobs
    from formcast.sources.responses import detect_format

    test_document_store_feeds_the_history_job(spark, tmp_path)
    assert detect_format(spark, str(tmp_path)) == "documents"
    assert jobs.build_history_dataset(spark, str(tmp_path)).count() == 2
    assert jobs.dataset_overview(spark, str(tmp_path)).first().asDict() == {
        "n_teams": 1, "n_players": 2, "n_gameweeks": 1, "n_history_rows": 2}
