"""Cross-validated grid search for MLlib estimators, and scoring helpers.

Folds come from a fold column (see :func:`tessera.operators.sampling.assign_folds`),
so they are repeatable and independent of partitioning. Each fold's training
rows are cached once and every grid point is fitted on them by a thread pool,
the same way MLlib's ``CrossValidator`` parallelises; the best point is then
refitted once on all training rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from tessera.names import col

LOG_LOSS_EPS = 1e-15

# Rows per task for the cached training folds of a grid search.
ROWS_PER_TASK = 200_000


def grid_cv(estimator: Estimator, grid: Sequence[dict[Param, object]], df: DataFrame, fold_col: str,
            evaluator: Evaluator, parallelism: int = 8) -> list[list[float]]:
    """Validation metric of every grid point on every fold: ``scores[point][fold]``."""
    counts = {r[0]: r[1] for r in df.groupBy(fold_col).count().collect()}
    folds = sorted(counts)
    scores = [[0.0] * len(folds) for _ in grid]
    for fi, f in enumerate(folds):
        train = sized(df.filter(col(fold_col) != f), sum(counts.values()) - counts[f])
        valid = sized(df.filter(col(fold_col) == f), counts[f])
        train.persist(StorageLevel.MEMORY_AND_DISK)
        valid.persist(StorageLevel.MEMORY_AND_DISK)

        def run(i: int, train=train, valid=valid) -> tuple[int, float]:
            model = estimator.copy(grid[i]).fit(train).copy()  # a copy has no training summary, which holds the session
            return i, evaluator.evaluate(model.transform(valid))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for i, metric in pool.map(run, range(len(grid))):
                scores[i][fi] = metric
        train.unpersist()
        valid.unpersist()
    return scores


def sized(df: DataFrame, rows: int) -> DataFrame:
    """Fewer, fuller partitions for a small cached input, so each of the many
    short fitting jobs runs few tasks; large inputs keep their partitioning."""
    want = max(1, -(-rows // ROWS_PER_TASK))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


def pick_best(points: Sequence[tuple], scores: Sequence[float], tie_key: Callable[[tuple], tuple]) -> int:
    """Index of the lowest score; ties go to the smallest ``tie_key(point)``."""
    return min(range(len(points)), key=lambda i: (scores[i], tie_key(points[i])))


def rmse(label: Column, prediction: Column) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(F.pow(label - prediction, 2)))


def mae(label: Column, prediction: Column) -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(F.abs(label - prediction))


def log_loss(label: Column, p_positive: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Aggregate: mean of -ln(p of the true class) for a 0/1 label, p clipped to [eps, 1-eps]."""
    p_true = F.when(label == 1, p_positive).otherwise(F.lit(1.0) - p_positive)
    return -F.avg(F.ln(F.least(F.greatest(p_true, F.lit(eps)), F.lit(1 - eps))))


def accuracy(label: Column, predicted: Column) -> Column:
    """Aggregate: share of rows whose predicted class equals the label."""
    return F.avg((label == predicted).cast("double"))


def positive_probability(probability_col: str = "probability") -> Column:
    """P(class 1) from an MLlib probability vector."""
    return vector_to_array(F.col(probability_col))[1]
