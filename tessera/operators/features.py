"""Feature columns: standardisation with stored statistics, interaction and
degree-2 terms with readable names.

Standardisation is fitted with one aggregation on the training rows and then
applied as a projection, so test rows and streams reuse the same statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.names import col


@dataclass(frozen=True)
class Standardizer:
    """Means and standard deviations of columns, fitted on training rows."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str], ddof: int = 0) -> "Standardizer":
        """One aggregation: mean and population (ddof=0) or sample (ddof=1) std per column."""
        sd = F.stddev_pop if ddof == 0 else F.stddev_samp
        aggs = []
        for i, c in enumerate(columns):
            x = col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), sd(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        return Standardizer(tuple(columns), tuple(row[f"m{i}"] for i in range(len(columns))),
                            tuple(row[f"s{i}"] for i in range(len(columns))))

    def column(self, name: str) -> Column:
        """The z-score of one column: (x - mean) / std, NULL when std is 0."""
        i = self.columns.index(name)
        m, s = self.means[i], self.stds[i]
        if s is None or s == 0 or m is None:
            return F.lit(None).cast("double")
        return (col(name).cast("double") - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, prefix: str = "z_", replace: bool = False) -> DataFrame:
        """Add ``<prefix><column>`` z-scores (or overwrite the columns with ``replace``)."""
        return df.withColumns({(c if replace else f"{prefix}{c}"): self.column(c) for c in self.columns})


def interaction_terms(a: Column, b: Column, a_name: str, b_name: str) -> list[Column]:
    """Design columns ``[a, b, a_b]``: the inputs and their product, with names."""
    return [a.alias(a_name), b.alias(b_name), (a * b).alias(f"{a_name}_{b_name}")]


def polynomial_terms(a: Column, b: Column, a_name: str, b_name: str) -> list[Column]:
    """Degree-2 design columns in the order ``[a, b, a^2, ab, b^2]``, with names."""
    return [
        a.alias(a_name), b.alias(b_name), (a * a).alias(f"{a_name}_sq"),
        (a * b).alias(f"{a_name}_{b_name}"), (b * b).alias(f"{b_name}_sq"),
    ]
