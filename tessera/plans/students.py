"""Secondary-school students: contingency tables and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import distributions, summaries
from tessera.operators.association import association_tests
from tessera.operators.resampling import resampled_slopes
from tessera.sources.tables import load_table
from tessera.workspace import materialize

NUMERIC = ["age", "absences", "G1", "G2", "G3"]


def _students(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "students")


def student_internet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-way frequency table of home internet access, most frequent first."""
    out = summaries.value_counts(_students(spark, folder), "internet")
    return out.select("internet", "count", F.col("rank").cast("int"))


def student_crosstab_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Address by internet contingency table with All margins, long form."""
    return summaries.crosstab(_students(spark, folder), "address", "internet")


def student_crosstab_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """(school, sex) by internet with one All row and one All column, no subtotals."""
    return summaries.crosstab(_students(spark, folder), ["school", "sex"], "internet")


def student_conditional_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Sex by romantic table among students in activities; margins over that subset."""
    subset = _students(spark, folder).filter(F.col("activities") == "yes")
    return summaries.crosstab(subset, "sex", "romantic")


def student_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of age, absences and the grades."""
    return summaries.describe(_students(spark, folder), NUMERIC, name_column="column")


def student_grade_describe_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Final-grade summary per (school, sex) with both keys present."""
    s = _students(spark, folder).filter(F.col("school").isNotNull() & F.col("sex").isNotNull())
    return summaries.describe(s, ["G3"], by=["school", "sex"], name_column=None)


def student_grade_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of age, absences and the three grades, long form."""
    return summaries.correlation_matrix(_students(spark, folder), NUMERIC)


def student_absence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Absence counts per school on ten shared equal-width bins."""
    return distributions.histogram(_students(spark, folder), "absences", by="school", bins=10)


def student_grade_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of final grades per school on a 1000-point grid."""
    return distributions.kernel_density(_students(spark, folder), "G3", by="school", grid_points=1000)


def student_absence_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of absences per school."""
    return distributions.box_stats(_students(spark, folder), "absences", by="school")


def student_grade_slope_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of G3 on G1 fitted per school."""
    return distributions.grouped_ols(_students(spark, folder), "G1", "G3", by="school")


def student_association_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes of students go together: every pair of text columns tested for independence."""
    table = _students(spark, folder)
    return association_tests(table, [name for name, kind in table.dtypes if kind == "string"])


def student_slope_resampling(spark: SparkSession, folder: str, resamples: int = 5000, seed: int = 44) -> DataFrame:
    """How sure each school's grade slope is: the spread of the slope over resamples of its students.

    n and slope over the students as given; of the resamples with a slope their number, 2.5 % and 97.5 % quantiles, and
    the share above 1. Every resample's slope is written, for the histogram.
    """
    table = _students(spark, folder)
    drawn = materialize(resampled_slopes(table, "G1", "G3", "school", resamples, seed), spark, "resampled-slopes")
    spread = drawn.groupBy("school").agg(
        F.count(F.lit(1)).alias("resamples"), F.percentile("slope", F.array(F.lit(0.025), F.lit(0.975))).alias("q"),
        F.avg((F.col("slope") > 1 + 1e-9).cast("double")).alias("p_above_one"),
    )
    lines = distributions.grouped_ols(table, "G1", "G3", "school").drop("intercept")
    return lines.join(spread, "school", "left").select(
        "school", "n", "slope", F.coalesce("resamples", F.lit(0)).alias("resamples"),
        F.col("q")[0].alias("low_95"), F.col("q")[1].alias("high_95"), "p_above_one")


# Reference SQL for the student jobs, for comparison in tests.
STUDENT_INTERNET_COUNTS_SQL = """
SELECT internet, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, internet) AS INTEGER) AS rank
FROM students WHERE internet IS NOT NULL GROUP BY internet
"""
STUDENT_CROSSTAB_MARGINS_SQL = """
WITH s AS (SELECT address, internet FROM students WHERE address IS NOT NULL AND internet IS NOT NULL),
a AS (SELECT DISTINCT address FROM s), i AS (SELECT DISTINCT internet FROM s),
cells AS (
  SELECT a.address, i.internet,
         (SELECT count(*) FROM s WHERE s.address = a.address AND s.internet = i.internet) AS count
  FROM a, i)
SELECT address, internet, count FROM cells
UNION ALL SELECT address, 'All', count(*) FROM s GROUP BY address
UNION ALL SELECT 'All', internet, count(*) FROM s GROUP BY internet
UNION ALL SELECT 'All', 'All', count(*) FROM s
"""
STUDENT_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
        quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM students"""
    for c in NUMERIC
)
STUDENT_GRADE_SLOPE_BY_SCHOOL_SQL = """
SELECT school, CAST(regr_count(G3, G1) AS BIGINT) AS n,
       CASE WHEN regr_sxx(G3, G1) > 0 THEN regr_slope(G3, G1) END AS slope,
       CASE WHEN regr_sxx(G3, G1) > 0 THEN regr_intercept(G3, G1) END AS intercept
FROM students WHERE school IS NOT NULL GROUP BY school
"""

STUDENT_CROSSTAB_THREE_WAY_SQL = """
WITH s AS (SELECT school, sex, internet FROM students
           WHERE school IS NOT NULL AND sex IS NOT NULL AND internet IS NOT NULL),
p AS (SELECT DISTINCT school, sex FROM s), i AS (SELECT DISTINCT internet FROM s),
c AS (SELECT school, sex, internet, count(*) AS n FROM s GROUP BY ALL)
SELECT p.school, p.sex, i.internet, coalesce(c.n, 0) AS count
FROM p CROSS JOIN i LEFT JOIN c ON c.school = p.school AND c.sex = p.sex AND c.internet = i.internet
UNION ALL SELECT school, sex, 'All', count(*) FROM s GROUP BY school, sex
UNION ALL SELECT 'All', 'All', internet, count(*) FROM s GROUP BY internet
UNION ALL SELECT 'All', 'All', 'All', count(*) FROM s
"""

STUDENT_CONDITIONAL_CROSSTAB_SQL = """
WITH s AS (SELECT sex, romantic FROM students
           WHERE activities = 'yes' AND sex IS NOT NULL AND romantic IS NOT NULL),
a AS (SELECT DISTINCT sex FROM s), r AS (SELECT DISTINCT romantic FROM s),
c AS (SELECT sex, romantic, count(*) AS n FROM s GROUP BY ALL)
SELECT a.sex, r.romantic, coalesce(c.n, 0) AS count
FROM a CROSS JOIN r LEFT JOIN c ON c.sex = a.sex AND c.romantic = r.romantic
UNION ALL SELECT sex, 'All', count(*) FROM s GROUP BY sex
UNION ALL SELECT 'All', romantic, count(*) FROM s GROUP BY romantic
UNION ALL SELECT 'All', 'All', count(*) FROM s
"""

STUDENT_GRADE_DESCRIBE_BY_GROUP_SQL = """
SELECT school, sex, count(G3) AS count, avg(G3) AS mean, stddev_samp(G3) AS std, min(G3)::DOUBLE AS min,
       quantile_cont(G3, 0.25) AS q25, quantile_cont(G3, 0.5) AS q50, quantile_cont(G3, 0.75) AS q75,
       max(G3)::DOUBLE AS max
FROM students WHERE school IS NOT NULL AND sex IS NOT NULL GROUP BY school, sex
"""

STUDENT_GRADE_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS x, '{b}' AS y,
        CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
             THEN {"1.0" if a == b else f"greatest(-1.0, least(1.0, corr({b}, {a})))"} END AS r
        FROM students"""
    for a in NUMERIC for b in NUMERIC
)

STUDENT_ABSENCE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(absences)::DOUBLE AS lo, max(absences)::DOUBLE AS hi FROM students),
e AS (SELECT k AS bin, lo + (k - 1) * (hi - lo) / 10 AS lower, lo + k * (hi - lo) / 10 AS upper
      FROM b, range(1, 11) t(k)),
sc AS (SELECT DISTINCT school FROM students WHERE school IS NOT NULL),
v AS (SELECT school, absences::DOUBLE AS x FROM students WHERE school IS NOT NULL AND absences IS NOT NULL)
SELECT sc.school, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM v, b WHERE v.school = sc.school AND
          CASE WHEN b.hi = b.lo THEN e.bin = 1
               WHEN e.bin = 10 THEN v.x >= e.lower AND v.x <= b.hi
               ELSE v.x >= e.lower AND v.x < e.upper END) AS count
FROM sc CROSS JOIN e
"""

STUDENT_ABSENCE_BOX_STATS_SQL = """
WITH q AS (SELECT school, quantile_cont(absences, 0.25) AS q1, quantile_cont(absences, 0.5) AS median,
                  quantile_cont(absences, 0.75) AS q3
           FROM students WHERE school IS NOT NULL AND absences IS NOT NULL GROUP BY school),
j AS (SELECT s.school, s.absences::DOUBLE AS x, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr
      FROM students s JOIN q ON s.school = q.school WHERE s.absences IS NOT NULL)
SELECT school, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3, any_value(iqr) AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * iqr) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * iqr) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr) AS n_outliers
FROM j GROUP BY school
"""

STUDENT_GRADE_DENSITY_SQL = """
WITH v AS (SELECT school, G3::DOUBLE AS x FROM students WHERE school IS NOT NULL AND G3 IS NOT NULL),
st AS (SELECT school, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h,
              min(x) - (max(x) - min(x)) / 2 AS lo, max(x) + (max(x) - min(x)) / 2 AS hi
       FROM v GROUP BY school HAVING max(x) > min(x)),
g AS (SELECT school, n, h, CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 999 AS gx FROM st, range(0, 1000) t(k))
SELECT g.school, g.k, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2)) / sqrt(2 * pi())) / (any_value(g.n) * any_value(g.h)) AS density
FROM g JOIN v ON g.school = v.school
GROUP BY g.school, g.k, g.gx
"""
