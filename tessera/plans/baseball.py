"""Hall-of-fame joins over the baseball tables.

An "inducted row" is a hall_of_fame row with ``inducted = 'Y'``. A person can
be inducted in two categories, and such rows can repeat; joins here keep
those duplicates on purpose, except where a distinct key list is taken first
to stop fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import divide
from tessera.models import logistic
from tessera.operators import relational as R
from tessera.operators.ranking import ranked
from tessera.sources.tables import load_table, register_tables
from tessera.workspace import materialize

PITCHING_TOTALS = ["GS", "G", "W", "L", "IPouts", "CG", "SHO", "SV"]
BATTING_TOTALS = ["AB", "R", "H", "HR", "RBI", "BB", "SO"]


def inducted_rows(hall_of_fame: DataFrame) -> DataFrame:
    """Hall-of-fame rows of people inducted (exactly 'Y'), repeats kept."""
    return hall_of_fame.filter(F.col("inducted") == "Y")


def _sums(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    return df.groupBy(key).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def hof_inductees(spark: SparkSession, folder: str) -> DataFrame:
    """Every inducted row: who, in which year and category."""
    return inducted_rows(load_table(spark, folder, "hall_of_fame")).select("playerID", "yearid", "category")


def team_managers_distinct(spark: SparkSession, folder: str, team: str = "PIT") -> DataFrame:
    """Every distinct person who managed ``team`` in any season."""
    managers = load_table(spark, folder, "managers")
    return managers.filter(F.col("teamID") == team).select("playerID").distinct()


def hof_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people who managed a team and were inducted."""
    managers = load_table(spark, folder, "managers")
    hof = inducted_rows(load_table(spark, folder, "hall_of_fame"))
    return R.semi_join_keys(managers, hof, "playerID")


def manager_seasons(managers: DataFrame, hall_of_fame: DataFrame) -> DataFrame:
    """Each managed season once per matching inducted row (duplicates kept)."""
    hof = inducted_rows(hall_of_fame).select("playerID")
    return managers.select("playerID", "G", "W", "L").join(hof, on="playerID", how="inner")


def hof_manager_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every managed season of every inductee, with games, wins and losses."""
    return manager_seasons(load_table(spark, folder, "managers"), load_table(spark, folder, "hall_of_fame"))


def hof_manager_records(spark: SparkSession, folder: str) -> DataFrame:
    """Career wins, losses and win share per inducted manager, ranked best first.

    The ranking deals the aggregated table, one row per manager, to many tasks.
    """
    seasons = hof_manager_seasons(spark, folder)
    totals = seasons.groupBy("playerID").agg(F.sum("W").cast("bigint").alias("W"),
                                              F.sum("L").cast("bigint").alias("L"))
    rec = totals.withColumn("win_pct", divide(F.col("W").cast("double"), (F.col("W") + F.col("L")).cast("double")))
    return ranked(spark, rec, [F.desc_nulls_last("win_pct"), F.asc("playerID")]).withColumn("rank", F.col("rank").cast("int"))


def pitching_totals(pitching: DataFrame, hall_of_fame: DataFrame) -> DataFrame:
    hof = inducted_rows(hall_of_fame).select("playerID")
    joined = pitching.select("playerID", *PITCHING_TOTALS).join(hof, on="playerID", how="inner")
    return _sums(joined, "playerID", PITCHING_TOTALS)


def hof_pitching_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Career pitching totals of inductees who pitched; each inducted row counts."""
    return pitching_totals(load_table(spark, folder, "pitching"), load_table(spark, folder, "hall_of_fame"))


def pitcher_batting_totals(hall_of_fame: DataFrame, pitching: DataFrame, batting: DataFrame) -> DataFrame:
    """Batting sums of inducted pitchers.

    Pitching is reduced to distinct people first so its many rows do not
    multiply batting; each inducted row still does. A pitcher without batting
    rows gets NULL sums.
    """
    hof = inducted_rows(hall_of_fame).select("playerID")
    pitchers = pitching.select("playerID").distinct()
    kept = hof.join(pitchers, on="playerID", how="inner")
    joined = kept.join(batting.select("playerID", *BATTING_TOTALS), on="playerID", how="left")
    return _sums(joined, "playerID", BATTING_TOTALS)


def hof_pitcher_batting_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Career batting totals of hall-of-fame pitchers, without pitching fan-out."""
    return pitcher_batting_totals(load_table(spark, folder, "hall_of_fame"), load_table(spark, folder, "pitching"),
                                  load_table(spark, folder, "batting"))


def hof_pitcher_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pitching and batting totals side by side (full outer join, one key column)."""
    hof = load_table(spark, folder, "hall_of_fame")
    pitching = load_table(spark, folder, "pitching")
    batting = load_table(spark, folder, "batting")
    return R.outer_merge(pitching_totals(pitching, hof), pitcher_batting_totals(hof, pitching, batting), "playerID")


# Everyone ever on a ballot. Each table is summed per person before the joins, so that no row counts twice.
CANDIDATE_CAREERS_SQL = """
WITH ballots AS (
  SELECT playerID, min(yearid) AS first_year, count(DISTINCT yearid) AS ballot_years,
         max(CASE WHEN ballots > 0 THEN votes / ballots END) AS best_share,
         min(CASE WHEN inducted = 'Y' THEN yearid END) AS inducted_year
  FROM hall_of_fame GROUP BY playerID),
bat AS (SELECT playerID, sum(H) AS H, sum(HR) AS HR FROM batting GROUP BY playerID),
pitch AS (SELECT playerID, sum(W) AS W, sum(SO) AS SO FROM pitching GROUP BY playerID),
managed AS (SELECT playerID, sum(W) AS W, sum(L) AS L FROM managers GROUP BY playerID)
SELECT b.playerID, b.first_year, b.ballot_years, b.best_share, b.inducted_year,
       CAST(bat.H AS BIGINT) AS bat_H, CAST(bat.HR AS BIGINT) AS bat_HR,
       CAST(pitch.W AS BIGINT) AS pitch_W, CAST(pitch.SO AS BIGINT) AS pitch_SO,
       CAST(managed.W AS BIGINT) AS managed_W, CAST(managed.L AS BIGINT) AS managed_L
FROM ballots b
LEFT JOIN bat ON bat.playerID = b.playerID
LEFT JOIN pitch ON pitch.playerID = b.playerID
LEFT JOIN managed ON managed.playerID = b.playerID
"""


def hof_candidate_careers(spark: SparkSession, folder: str, query: str = CANDIDATE_CAREERS_SQL) -> DataFrame:
    """Ballot history of every hall-of-fame candidate beside batting, pitching and managing totals.

    The four tables are registered under their own names; ``query`` may be any SQL text over them.
    """
    register_tables(spark, folder, ["hall_of_fame", "batting", "pitching", "managers"])
    return spark.sql(query)


CAREER_TOTALS = ["bat_H", "bat_HR", "pitch_W", "pitch_SO", "managed_W", "managed_L"]


def hof_induction_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """People on the latest ballot by their chance of induction, learned from the careers of earlier candidates.

    A logistic model of "was inducted" on the scaled career totals, with a ridge penalty of 1. People on the latest
    ballot take no part in it, and those inducted already aren't listed.
    """
    ballots = load_table(spark, folder, "hall_of_fame")
    latest = ballots.agg(F.max("yearid")).first()[0]
    people = ballots.groupBy("playerID").agg(
        F.max((F.col("yearid") == F.lit(latest)).cast("int")).alias("now"), F.max((F.col("inducted") == "Y").cast("int")).alias("chosen"))
    totals = hof_candidate_careers(spark, folder).select("playerID", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in CAREER_TOTALS))
    people = materialize(people.join(totals, "playerID"), spark, "hof-candidates")
    earlier, listed = people.where("now = 0"), people.where("now = 1 AND chosen = 0")
    scales = earlier.agg(F.avg("chosen").alias("share"), *(f(c).alias(f"{name}_{c}") for c in CAREER_TOTALS for name, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    scaled = [(F.col(c) - scales[f"mean_{c}"]) / scales[f"sd_{c}"] if scales[f"sd_{c}"] else F.lit(0.0) for c in CAREER_TOTALS]
    if scales["share"] in (None, 0.0, 1.0):
        chance = F.lit(scales["share"]).cast("double")
    else:
        (fit,) = logistic.fit_many(earlier, scaled, F.col("chosen"), None, [logistic.ModelSpec(logistic.ALL_ROWS, 0.0, 1.0)])
        chance = logistic.probability(scaled, fit)
    listed = listed.select("playerID", chance.alias("chance"))
    return ranked(spark, listed, [F.desc_nulls_last("chance"), F.asc("playerID")]).withColumn("rank", F.col("rank").cast("int"))


# Reference SQL for the baseball jobs, for comparison in tests.
HOF_INDUCTEES_SQL = "SELECT playerID, yearid, category FROM hall_of_fame WHERE inducted = 'Y'"
TEAM_MANAGERS_DISTINCT_SQL = "SELECT DISTINCT playerID FROM managers WHERE teamID = 'PIT'"
HOF_MANAGERS_SQL = """
SELECT DISTINCT m.playerID FROM managers m
JOIN hall_of_fame h ON m.playerID = h.playerID WHERE h.inducted = 'Y'
"""
HOF_MANAGER_SEASONS_SQL = """
SELECT m.playerID, m.G, m.W, m.L FROM managers m
JOIN hall_of_fame h ON m.playerID = h.playerID WHERE h.inducted = 'Y'
"""
HOF_MANAGER_RECORDS_SQL = """
WITH t AS (
  SELECT m.playerID, CAST(sum(m.W) AS BIGINT) AS W, CAST(sum(m.L) AS BIGINT) AS L
  FROM managers m JOIN hall_of_fame h ON m.playerID = h.playerID
  WHERE h.inducted = 'Y' GROUP BY m.playerID
)
SELECT playerID, W, L, CASE WHEN W + L = 0 THEN NULL ELSE W::DOUBLE / (W + L) END AS win_pct,
       CAST(row_number() OVER (ORDER BY CASE WHEN W + L = 0 THEN NULL ELSE W::DOUBLE / (W + L) END DESC NULLS LAST,
                               playerID) AS INTEGER) AS rank
FROM t
"""
HOF_PITCHING_TOTALS_SQL = """
SELECT p.playerID, CAST(sum(GS) AS BIGINT) AS GS, CAST(sum(G) AS BIGINT) AS G, CAST(sum(W) AS BIGINT) AS W,
       CAST(sum(L) AS BIGINT) AS L, CAST(sum(IPouts) AS BIGINT) AS IPouts, CAST(sum(CG) AS BIGINT) AS CG,
       CAST(sum(SHO) AS BIGINT) AS SHO, CAST(sum(SV) AS BIGINT) AS SV
FROM pitching p JOIN hall_of_fame h ON p.playerID = h.playerID
WHERE h.inducted = 'Y' GROUP BY p.playerID
"""
HOF_PITCHER_BATTING_TOTALS_SQL = """
SELECT h.playerID, CAST(sum(b.AB) AS BIGINT) AS AB, CAST(sum(b.R) AS BIGINT) AS R, CAST(sum(b.H) AS BIGINT) AS H,
       CAST(sum(b.HR) AS BIGINT) AS HR, CAST(sum(b.RBI) AS BIGINT) AS RBI, CAST(sum(b.BB) AS BIGINT) AS BB,
       CAST(sum(b.SO) AS BIGINT) AS SO
FROM hall_of_fame h
JOIN (SELECT DISTINCT playerID FROM pitching) p ON h.playerID = p.playerID
LEFT JOIN batting b ON h.playerID = b.playerID
WHERE h.inducted = 'Y'
GROUP BY h.playerID
"""
HOF_PITCHER_PROFILE_SQL = f"""
WITH p AS ({HOF_PITCHING_TOTALS_SQL}), b AS ({HOF_PITCHER_BATTING_TOTALS_SQL})
SELECT coalesce(p.playerID, b.playerID) AS playerID, p.GS, p.G, p.W, p.L, p.IPouts, p.CG, p.SHO, p.SV,
       b.AB, b.R, b.H, b.HR, b.RBI, b.BB, b.SO
FROM p FULL OUTER JOIN b ON p.playerID = b.playerID
"""
