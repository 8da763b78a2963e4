"""Choosing each player's newest usable response."""

import datetime as dt

from formcast.operators import summaries
from formcast.schemas import ELEMENT_SUMMARIES


def test_superseded_responses_go_before_histories_are_grouped(spark):
    start = dt.datetime(2024, 1, 1)
    match = dict.fromkeys(ELEMENT_SUMMARIES["history"].dataType.elementType.fieldNames())
    row = lambda player, hour, history: {"player_id": player, "fetched_at": start + dt.timedelta(hours=hour), "status": 200, "history": history}
    rows = [row(player, hour, [match] * hour) for player in range(20) for hour in range(10)]
    rows += [row(3, 9, [match] * 9), row(4, 30, None)]  # a copy, and a newer response without a history
    responses = spark.createDataFrame(rows, ELEMENT_SUMMARIES)
    kept = summaries.without_superseded(responses.where(summaries.is_usable()))
    assert sorted(r.player_id for r in kept.collect()) == sorted([*range(20), 3])
    # Even with all players in one bucket none loses its newest response.
    assert {r.player_id for r in summaries.without_superseded(responses.where(summaries.is_usable()), buckets=1).collect()} == set(range(20))
    latest = summaries.latest_player_summaries(responses).collect()
    assert sorted((r.player_id, r.n_matches) for r in latest) == [(player, 9) for player in range(20)]
