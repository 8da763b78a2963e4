"""Declared schemas of the stored responses and of the derived tables.

Responses are always read with these schemas, never inferred, so a change in a
feed shows up as nulls in known columns instead of a silently different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One history element of a player-summary response.
HISTORY_ELEMENT = T.StructType(
    [
        T.StructField("fixture", T.LongType()),
        T.StructField("opponent_team", T.LongType()),
        T.StructField("total_points", T.IntegerType()),
        T.StructField("was_home", T.BooleanType()),
        T.StructField("kickoff_time", T.TimestampType()),
        T.StructField("team_h_score", T.IntegerType()),
        T.StructField("team_a_score", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("clean_sheets", T.IntegerType()),
        T.StructField("bonus", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
    ]
)

ELEMENT_SUMMARIES = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("history", T.ArrayType(HISTORY_ELEMENT)),
    ]
)

# One listed player of a game-state response.
BOOTSTRAP_ELEMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("web_name", T.StringType()),
        T.StructField("element_type", T.IntegerType()),
        T.StructField("team", T.LongType()),
        T.StructField("now_cost", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("selected_by_percent", T.StringType()),
    ]
)

BOOTSTRAP_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("elements", T.ArrayType(BOOTSTRAP_ELEMENT)),
        T.StructField("teams", T.ArrayType(T.StringType())),
        T.StructField("events", T.ArrayType(T.StringType())),
    ]
)

FIXTURE_FEEDS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# JSON objects held as text inside the responses.
FIXTURE_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event", T.IntegerType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("kickoff_time", T.StringType()),
        T.StructField("team_h", T.LongType()),
        T.StructField("team_a", T.LongType()),
        T.StructField("team_h_score", T.IntegerType()),
        T.StructField("team_a_score", T.IntegerType()),
    ]
)

TEAM_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("strength", T.IntegerType()),
    ]
)

GAMEWEEK_JSON = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("deadline_time", T.StringType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("is_next", T.BooleanType()),
    ]
)

# The flat player-by-match history written by the build job.
HISTORY = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("total_points", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("was_home", T.BooleanType()),
        T.StructField("opponent_team", T.LongType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("clean_sheets", T.IntegerType()),
        T.StructField("match_seq", T.LongType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# The model inputs, in the fixed order the feature vector uses.
FEATURE_COLUMNS = [
    "last_points",
    "form_last3",
    "form_last5",
    "minutes_last5",
    "starts_last5",
    "goals_last3",
    "goals_last5",
    "assists_last3",
    "assists_last5",
    "season_avg",
    "home_avg",
    "opp_def_strength",
    "opp_att_strength",
    "was_home",
    "minutes",
    "goals_scored",
    "assists",
    "is_gk",
    "is_def",
    "is_mid",
    "is_fwd",
    "points_per_90",
    "season_points_total",
    "season_points_per_appearance",
    "season_goal_rate",
    "season_assist_rate",
    "premium_tag",
]

# Columns added by the form-feature job, in output order.
FORM_COLUMNS = [
    "last_points",
    "form_last3",
    "form_last5",
    "minutes_last5",
    "starts_last5",
    "goals_last3",
    "goals_last5",
    "assists_last3",
    "assists_last5",
    "season_avg",
    "home_avg",
    "points_per_90",
    "season_points_total",
    "season_points_per_appearance",
    "season_goal_rate",
    "season_assist_rate",
    "start_flag",
    "appearances",
]

FEATURE_TABLE_COLUMNS = (
    HISTORY_COLUMNS
    + ["now_cost"]
    + FORM_COLUMNS
    + [
        "opp_att_strength",
        "opp_def_strength",
        "is_gk",
        "is_def",
        "is_mid",
        "is_fwd",
        "premium_tag",
        "target_next_points",
    ]
)
