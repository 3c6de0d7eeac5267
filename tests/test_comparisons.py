"""Association tests, team ratings and the induction forecast against plain computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tessera.operators.association import association_tests, chi_square_tail
from tessera.plans import baseball, football, students
from tests.conftest import duck


def test_tail_of_the_chi_square_distribution():
    for x in (0.1, 2.0, 30.0, 900.0):
        assert chi_square_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-12)
        assert chi_square_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
    # Tabled values of the 5 % point.
    for df, point in ((3, 7.814727903251179), (10, 18.307038053275146), (100, 124.34211340400407)):
        assert chi_square_tail(point, df) == pytest.approx(0.05, abs=1e-9)
    assert chi_square_tail(0.0, 4) == 1.0 and chi_square_tail(1e5, 7) == 0.0


def test_every_pair_equals_its_contingency_table(spark, sf01):
    rows = duck(sf01).sql("SELECT * FROM students").df()
    text = sorted(c for c in rows if isinstance(rows[c].iloc[0], str))
    got = {(r["attribute_a"], r["attribute_b"]): r for r in students.student_association_tests(spark, sf01).collect()}
    assert len(text) == 16 and set(got) == {(a, b) for a in text for b in text if a < b}
    for (a, b), r in got.items():
        cells, n = Counter(zip(rows[a], rows[b])), len(rows)
        n_a, n_b = Counter(rows[a]), Counter(rows[b])
        chi = sum((cells[x, y] - n_a[x] * n_b[y] / n) ** 2 / (n_a[x] * n_b[y] / n) for x in n_a for y in n_b)
        assert r["df"] == (len(n_a) - 1) * (len(n_b) - 1) and r["chi_square"] == pytest.approx(chi, abs=1e-9)
        assert r["cramers_v"] == pytest.approx(math.sqrt(chi / n / (min(len(n_a), len(n_b)) - 1)), abs=1e-9)
        assert r["p_adjusted"] == pytest.approx(min(1, 120 * r["p_value"]))


def test_attributes_that_determine_each_other_and_single_levels(spark):
    table = spark.createDataFrame([(x, x + "!", "same", None) for x in "aabbc"], "b string, a string, c string, d string")
    got = {(r["attribute_a"], r["attribute_b"]): r for r in association_tests(table, table.columns).collect()}
    assert got["a", "b"]["cramers_v"] == pytest.approx(1) and got["a", "b"]["p_adjusted"] == got["a", "b"]["p_value"]
    assert all(tuple(got[pair])[2:] == (None, 0, None, None, None) for pair in got if pair != ("a", "b"))


def test_ratings_solve_each_season(spark, scratch):
    # Made up for the test: a full season, one in two parts that never meet, and a team against itself.
    draw, rows = np.random.default_rng(4), []
    rows += [(1, h, a, *draw.integers(0, 40, 2).astype(float).tolist()) for h in "ABCD" for a in "ABCD" for _ in range(3)]
    rows += [(2, "A", "B", 20.0, 10.0), (2, "B", "A", 7.0, 7.0), (2, "C", "D", 3.0, 30.0)]
    spark.createDataFrame(rows, "season int, homeTeam string, awayTeam string, HFinal double, AFinal double").write.parquet(f"{scratch}/game_scores.parquet")
    got = {(r["season"], r["team"]): r for r in football.game_team_ratings(spark, scratch).collect()}
    for season in (1, 2):
        games = [r for r in rows if r[0] == season and r[1] != r[2]]
        design = np.array([[1.0, *((t == r[1]) - (t == r[2]) for t in "ABCD")] for r in games])
        margins = np.array([r[3] - r[4] for r in games])
        found = np.array([got[season, "A"]["home_advantage"], *(got[season, t]["rating"] for t in "ABCD")])
        assert np.allclose(design.T @ (design @ found - margins), 0, atol=1e-8) and abs(found[1:].sum()) < 1e-8
        for t in "ABCD":
            own = [(r[3] - r[4]) * (1 if r[1] == t else -1) for r in games if t in r[1:3]]
            r = got[season, t]
            assert (r["games"], r["wins"], r["losses"], r["ties"]) == (len(own), sum(m > 0 for m in own), sum(m < 0 for m in own), own.count(0))
            assert r["mean_margin"] == pytest.approx(np.mean(own)) and r["home_advantage"] == found[0]
    assert got[2, "A"]["rating"] == pytest.approx(-got[2, "B"]["rating"])  # each part balances by itself
    assert len(got) == 8


def test_forecast_is_the_optimum_over_earlier_candidates(spark, odd):
    got = [tuple(r) for r in baseball.hof_induction_forecast(spark, odd).orderBy("rank").collect()]
    careers = duck(odd).sql(baseball.CANDIDATE_CAREERS_SQL).df().set_index("playerID")[baseball.CAREER_TOTALS].fillna(0).astype(float)
    ballots = duck(odd).sql("SELECT playerID, yearid, inducted FROM hall_of_fame").df()
    now = set(ballots[ballots.yearid == ballots.yearid.max()].playerID)
    chosen = set(ballots[ballots.inducted == "Y"].playerID)
    earlier = careers[~careers.index.isin(now)]
    scale = earlier.std(ddof=0).replace(0, np.inf)
    x, y = ((earlier - earlier.mean()) / scale).to_numpy(), earlier.index.isin(chosen).astype(float)
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(7)
    ridge = np.diag([0.0] + [1.0] * 6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    listed = careers[careers.index.isin(now - chosen)]
    chance = 1 / (1 + np.exp(-(w[0] + ((listed - earlier.mean()) / scale).to_numpy() @ w[1:])))
    want = sorted(zip(listed.index, chance), key=lambda r: (-r[1], r[0]))
    assert [r[0] for r in got] == [r[0] for r in want] and [r[2] for r in got] == [*range(1, len(want) + 1)]
    assert np.allclose([r[1] for r in got], [r[1] for r in want], atol=1e-6)
