"""Club strengths fitted to match scores, and forecasts of coming fixtures from them.

A side's goals are Poisson counts at a rate of exp(base + own attack - opponent's defence),
with a home advantage in the exponent at home. Each league's parameters are fitted in a
task of its own: a league has at most a season's matches. Half the sum of squared parameters
is held against the likelihood, which makes the solution unique.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.fixtures import upcoming_fixtures

_FORECASTS = ["goals_h", "goals_a", "clean_sheet_h", "clean_sheet_a", "win_h", "draw", "win_a"]


def fit_ratings(home: np.ndarray, away: np.ndarray, goals: np.ndarray, clubs: int) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Base, home advantage, and each club's attack and defence, by Newton's method.

    ``home`` and ``away`` are club numbers, ``goals`` holds a row of both scores per match.
    """
    n = len(home)
    design = np.zeros((2 * n, 2 + 2 * clubs))
    rows = np.arange(n)
    design[:, 0] = 1
    design[rows, 1] = 1
    for start, own, other in ((0, home, away), (n, away, home)):
        design[start + rows, 2 + own] += 1
        design[start + rows, 2 + clubs + other] -= 1
    scored = goals.T.ravel().astype(float)

    def loss(at: np.ndarray) -> float:
        return float(np.exp(design @ at).sum() - scored @ (design @ at) + at @ at / 2)

    at = np.zeros(design.shape[1])
    for _ in range(200):
        rate = np.exp(design @ at)
        slope = design.T @ (rate - scored) + at
        if np.abs(slope).max() < 1e-10:
            break
        step = np.linalg.solve(design.T @ (design * rate[:, None]) + np.eye(len(at)), slope)
        size = 1.0
        while size > 1e-9 and loss(at - size * step) > loss(at):
            size /= 2
        at = at - size * step
    return at[0], at[1], at[2 : 2 + clubs], at[2 + clubs :]


def result_chances(rate_h: float, rate_a: float) -> tuple[float, float, float]:
    """The chances of a home win, a draw and an away win."""
    most = int(max(rate_h, rate_a) + 12 * math.sqrt(max(rate_h, rate_a)) + 30)
    goals = np.arange(most + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
    chance_h, chance_a = (np.exp(goals * math.log(rate) - rate - log_factorial) for rate in (rate_h, rate_a))
    draw = float(chance_h @ chance_a)
    win_h = float(chance_h[1:] @ np.cumsum(chance_a)[:-1])
    return win_h, draw, max(0.0, 1 - draw - win_h)


def forecast_fixtures(fixtures: DataFrame) -> DataFrame:
    """Goals, clean sheets and result of every upcoming fixture of the latest lists.

    A finished fixture listed more than once counts as last listed. Clubs without results
    have average strength; a fixture without both clubs has no forecast.
    """
    played = F.col("finished") & F.col("team_h").isNotNull() & F.col("team_a").isNotNull()
    results = fixtures.where(played & F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull())
    score = F.struct("team_h", "team_a", "team_h_score", "team_a_score")
    # Fixtures without an id are matches of their own.
    alone = F.when(F.col("fixture_id").isNull(), F.col("fixture_seq")).alias("alone")
    last = results.groupBy("league_id", "fixture_id", alone).agg(F.max_by(score, "fixture_seq").alias("r")).select("league_id", "r.*")
    upcoming = upcoming_fixtures(fixtures).select("league_id", "fixture_seq", "fixture_id", "event", "team_h", "team_a")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in upcoming.schema) + "".join(f", {c} double" for c in _FORECASTS)

    def forecast(coming: pd.DataFrame, results: pd.DataFrame) -> pd.DataFrame:
        known = coming["team_h"].notna() & coming["team_a"].notna()
        sides = [results["team_h"], results["team_a"], coming.loc[known, "team_h"], coming.loc[known, "team_a"]]
        codes, clubs = pd.factorize(pd.concat(sides).astype("int64"))
        home, away, next_h, next_a = np.split(codes, np.cumsum([len(s) for s in sides])[:-1])
        base, advantage, attack, defence = fit_ratings(home, away, results[["team_h_score", "team_a_score"]].to_numpy(), len(clubs))
        goals_h = np.exp(base + advantage + attack[next_h] - defence[next_a])
        goals_a = np.exp(base + attack[next_a] - defence[next_h])
        chances = np.array([result_chances(h, a) for h, a in zip(goals_h, goals_a)]).reshape(-1, 3)
        out = coming.assign(**{c: np.nan for c in _FORECASTS}).astype({c: "float64" for c in _FORECASTS})
        out.loc[known, _FORECASTS] = np.column_stack([goals_h, goals_a, np.exp(-goals_a), np.exp(-goals_h), chances])
        return out

    forecasts = upcoming.groupBy("league_id").cogroup(last.groupBy("league_id")).applyInPandas(forecast, schema)
    return forecasts.select(*upcoming.columns, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in _FORECASTS])
