"""Quarterback season leaderboards and game-score summaries.

Leaderboards compare ratios of season sums (completions per attempt,
touchdowns per interception), never means of weekly ratios, and take the
division rule as a parameter: SQL style (zero divisor gives NULL) or the
pandas-style rule where x/0 is infinity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import divide
from tessera.operators import summaries
from tessera.operators.cleaning import exclude_levels
from tessera.operators.summaries import grouped_totals, top_k
from tessera.sources.tables import load_table

PASSING = ["completions", "attempts", "passing_yards", "passing_tds", "interceptions"]

# Week labels of post-season games.
PLAYOFF_WEEKS = ["WildCard", "Division", "ConfChamp", "SuperBowl"]

GAME_MEASURES = ["HFinal", "AFinal", "Hturnovers", "Aturnovers"]


def regular_qb_weeks(player_weeks: DataFrame, first: int = 2005, last: int = 2023) -> DataFrame:
    """Regular-season quarterback weeks in the season range (exact text matches)."""
    return player_weeks.filter(
        (F.col("position") == "QB") & (F.col("season_type") == "REG")
        & F.col("season").between(first, last)
    )


def season_totals(weeks: DataFrame, zero_rule: str = "null") -> DataFrame:
    """Sums and means of the passing columns per (display name, season), and the two ratios."""
    totals = grouped_totals(weeks, ["player_display_name", "season"], PASSING)
    return totals.withColumns({
        "completion_percentage": divide(F.col("sum_completions"), F.col("sum_attempts"), zero_rule),
        "td_int_ratio": divide(F.col("sum_passing_tds"), F.col("sum_interceptions"), zero_rule),
    })


def leaderboard(player_weeks: DataFrame, measure: str, zero_rule: str = "null", min_attempts: float = 50.0,
                k: int = 40) -> DataFrame:
    """Best ``k`` quarterback seasons by ``measure`` among seasons with enough attempts."""
    totals = season_totals(regular_qb_weeks(player_weeks), zero_rule).filter(F.col("sum_attempts") >= min_attempts)
    order = [F.desc_nulls_last(measure), F.asc("player_display_name"), F.asc("season")]
    best = top_k(totals, order, k)
    return best.withColumn("rank", F.col("rank").cast("int"))


def qb_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals, means and ratios for every regular-season QB season, 2005-2023."""
    return season_totals(regular_qb_weeks(load_table(spark, folder, "player_weeks")))


def qb_completion_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 40 seasons by completion percentage, at least 50 attempts."""
    return leaderboard(load_table(spark, folder, "player_weeks"), "completion_percentage")


def qb_td_int_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 40 seasons by touchdown-to-interception ratio; no interceptions ranks last."""
    return leaderboard(load_table(spark, folder, "player_weeks"), "td_int_ratio")


def qb_td_int_leaderboard_ieee(spark: SparkSession, folder: str) -> DataFrame:
    """The same top 40 where x/0 is +Infinity, so seasons without interceptions lead."""
    return leaderboard(load_table(spark, folder, "player_weeks"), "td_int_ratio", zero_rule="ieee")


def qb_passing_yards_tail(spark: SparkSession, folder: str, value: float = 300.0) -> DataFrame:
    """Share of regular-season QB games above, below and two-sidedly beyond ``value`` yards."""
    pw = load_table(spark, folder, "player_weeks")
    games = pw.filter((F.col("position") == "QB") & (F.col("season_type") == "REG"))
    return summaries.tail_probability(games, "passing_yards", value)


def game_regular_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season games with the week label as a number (NULL week kept)."""
    games = load_table(spark, folder, "game_scores")
    regular = exclude_levels(games, "week", PLAYOFF_WEEKS)
    return regular.select("game_id", "season", F.expr("try_cast(week AS INT)").alias("week_num"),
                          "homeTeam", "awayTeam", "HFinal", "AFinal")


def game_margin_by_roof(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, std, var, min and max of the home margin per roof type."""
    games = load_table(spark, folder, "game_scores")
    return summaries.grouped_stat(games, "HminusAScore", "roof")


def game_describe_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season distribution summary of final scores and turnovers, long form."""
    games = load_table(spark, folder, "game_scores")
    return summaries.describe(games, GAME_MEASURES, by="season", name_column="measure")


def game_margin_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median and std of the home margin for every surface x roof pair."""
    games = load_table(spark, folder, "game_scores")
    return summaries.pivot_stats(games, "HminusAScore", "surface", "roof", stats=("mean", "median", "std"))


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Home advantage and one rating per team of a season, from home, away, n games and their mean margin.

    Least squares; among equal solutions the ratings with the smallest sum of squares.
    """
    teams, at = np.unique(np.concatenate([pairs["home"], pairs["away"]]), return_inverse=True)
    home, away = np.split(at, 2)
    games, margin = pairs["n"].to_numpy(float), pairs["margin"].to_numpy(float)
    sides = np.zeros((len(pairs), len(teams)))
    sides[np.arange(len(pairs)), home] = 1
    sides[np.arange(len(pairs)), away] = -1
    # Taking out the means leaves the ratings alone; the home advantage follows from them.
    mean_sides, mean = games @ sides / games.sum(), games @ margin / games.sum()
    root = np.sqrt(games)
    ratings = np.linalg.lstsq((sides - mean_sides) * root[:, None], (margin - mean) * root, rcond=1e-10)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "home_advantage": mean - mean_sides @ ratings, "rating": ratings})


def game_team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's record in every season, beside a rating adjusted for home field and opponents.

    A season reaches one task as a row per pair of teams, however many games they played.
    """
    games = load_table(spark, folder, "game_scores").where("homeTeam != awayTeam")
    games = games.select("season", F.col("homeTeam").alias("home"), F.col("awayTeam").alias("away"), (F.col("HFinal") - F.col("AFinal")).alias("margin"))
    pairs = games.groupBy("season", "home", "away").agg(F.count("margin").alias("n"), F.avg("margin").alias("margin")).where("n > 0")
    ratings = pairs.groupBy("season").applyInPandas(solve_ratings, "season int, team string, home_advantage double, rating double")
    sides = F.array(F.struct(F.col("home").alias("team"), F.col("margin").alias("own")), F.struct(F.col("away").alias("team"), (-F.col("margin")).alias("own")))
    records = games.select("season", F.inline(sides)).groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > 0).alias("wins"), F.count_if(F.col("own") < 0).alias("losses"),
        F.count_if(F.col("own") == 0).alias("ties"), F.avg("own").alias("mean_margin"),
    )
    return records.join(ratings, ["season", "team"], "left")


_QB_FILTER = "position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023"
_QB_TOTALS = ", ".join(f"sum({m}) AS sum_{m}, avg({m}) AS mean_{m}" for m in PASSING)

# Reference SQL for the quarterback and game jobs, for comparison in tests.
QB_SEASON_TOTALS_SQL = f"""
SELECT player_display_name, season, {_QB_TOTALS},
       CASE WHEN sum(attempts) = 0 THEN NULL ELSE sum(completions) / sum(attempts) END AS completion_percentage,
       CASE WHEN sum(interceptions) = 0 THEN NULL ELSE sum(passing_tds) / sum(interceptions) END AS td_int_ratio
FROM player_weeks WHERE {_QB_FILTER}
GROUP BY player_display_name, season
"""


def _leaderboard_sql(measure: str) -> str:
    return f"""
WITH t AS ({QB_SEASON_TOTALS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, player_display_name, season) AS INTEGER) AS rank
FROM t WHERE sum_attempts >= 50
ORDER BY rank LIMIT 40
"""


QB_COMPLETION_LEADERBOARD_SQL = _leaderboard_sql("completion_percentage")
QB_TD_INT_LEADERBOARD_SQL = _leaderboard_sql("td_int_ratio")

GAME_REGULAR_WEEKS_SQL = """
SELECT game_id, season, TRY_CAST(week AS INTEGER) AS week_num, homeTeam, awayTeam, HFinal, AFinal
FROM game_scores
WHERE week IS NULL OR week NOT IN ('WildCard', 'Division', 'ConfChamp', 'SuperBowl')
"""
GAME_MARGIN_BY_ROOF_SQL = """
SELECT roof, avg(HminusAScore) AS mean, median(HminusAScore::DOUBLE) AS median,
       stddev_samp(HminusAScore) AS std, var_samp(HminusAScore) AS var,
       min(HminusAScore) AS min, max(HminusAScore) AS max
FROM game_scores WHERE roof IS NOT NULL GROUP BY roof
"""
QB_PASSING_YARDS_TAIL_SQL = """
WITH g AS (SELECT passing_yards AS x FROM player_weeks
           WHERE position = 'QB' AND season_type = 'REG' AND passing_yards IS NOT NULL),
s AS (SELECT count(*) AS n, median(x) AS median, avg(CASE WHEN x > 300 THEN 1.0 ELSE 0.0 END) AS p_above,
             avg(CASE WHEN x < 300 THEN 1.0 ELSE 0.0 END) AS p_below,
             avg(CASE WHEN x >= 300 THEN 1.0 ELSE 0.0 END) AS p_ge,
             avg(CASE WHEN x <= 300 THEN 1.0 ELSE 0.0 END) AS p_le FROM g)
SELECT n, median, p_above, p_below, CASE WHEN 300 > median THEN 2 * p_ge ELSE 2 * p_le END AS p_two_sided FROM s
"""

QB_TD_INT_LEADERBOARD_IEEE_SQL = f"""
WITH t AS (
  SELECT player_display_name, season, {_QB_TOTALS},
         CASE WHEN sum(attempts) = 0 THEN (CASE WHEN sum(completions) > 0 THEN 'Infinity'::DOUBLE
                                                WHEN sum(completions) < 0 THEN '-Infinity'::DOUBLE END)
              ELSE sum(completions) / sum(attempts) END AS completion_percentage,
         CASE WHEN sum(interceptions) = 0 THEN (CASE WHEN sum(passing_tds) > 0 THEN 'Infinity'::DOUBLE
                                                     WHEN sum(passing_tds) < 0 THEN '-Infinity'::DOUBLE END)
              ELSE sum(passing_tds) / sum(interceptions) END AS td_int_ratio
  FROM player_weeks WHERE {_QB_FILTER}
  GROUP BY player_display_name, season
)
SELECT *, CAST(row_number() OVER (ORDER BY td_int_ratio DESC NULLS LAST, player_display_name, season) AS INTEGER) AS rank
FROM t WHERE sum_attempts >= 50
ORDER BY rank LIMIT 40
"""

GAME_DESCRIBE_BY_SEASON_SQL = " UNION ALL ".join(
    f"""SELECT season, '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std,
        min({m}) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
        quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM game_scores GROUP BY season"""
    for m in GAME_MEASURES
)

GAME_MARGIN_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT surface FROM game_scores WHERE surface IS NOT NULL),
r AS (SELECT DISTINCT roof FROM game_scores WHERE roof IS NOT NULL),
g AS (SELECT surface, roof, avg(HminusAScore) AS mean, median(HminusAScore::DOUBLE) AS median,
             stddev_samp(HminusAScore) AS std
      FROM game_scores WHERE surface IS NOT NULL AND roof IS NOT NULL GROUP BY surface, roof)
SELECT s.surface, r.roof, g.mean, g.median, g.std
FROM s CROSS JOIN r LEFT JOIN g ON g.surface = s.surface AND g.roof = r.roof
"""
