"""Feature preparation: indicators, median fill, z-scores and polynomial terms.

Each ``fit_*`` reads statistics from the rows it is given (usually the
training split) and returns a small model whose ``transform`` is a plain
projection, so the same statistics apply to every split and scoring stays
inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.operators.quantiles import exact_medians

MAX_CATEGORIES = 1000


@dataclass(frozen=True)
class OneHotModel:
    column: str
    categories: tuple  # kept categories, sorted; the smallest one is dropped

    def names(self) -> list[str]:
        return [f"{self.column}_{v}" for v in self.categories]

    def transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.column)
        return df.withColumns(
            {f"{self.column}_{v}": F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)) for v in self.categories}
        )


def fit_one_hot(df: DataFrame, column: str, drop_first: bool = True) -> OneHotModel:
    """Sorted distinct non-NULL values of ``column``; the smallest is dropped."""
    values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct()
              .orderBy(column).limit(MAX_CATEGORIES + 1).collect()]
    if len(values) > MAX_CATEGORIES:
        raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
    return OneHotModel(column, tuple(values[1:] if drop_first else values))


@dataclass(frozen=True)
class MedianFillModel:
    fills: dict

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in self.fills.items()}
        )


def fit_median_fill(df: DataFrame, columns: list[str]) -> MedianFillModel:
    """Exact median of each column over the given rows, NULLs ignored."""
    return MedianFillModel(exact_medians(df, columns))


@dataclass(frozen=True)
class ScalerModel:
    means: dict
    stds: dict  # population deviation; 0 replaced by 1

    def transform(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        cols = columns or list(self.means)
        return df.withColumns(
            {c: (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c]) for c in cols}
        )


def fit_scaler(df: DataFrame, columns: list[str]) -> ScalerModel:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = {c: row[f"m_{c}"] for c in columns}
    stds = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in columns}
    return ScalerModel(means, stds)


def polynomial_index_tuples(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Non-decreasing index tuples of every degree 1..d, degree by degree."""
    out: list[tuple[int, ...]] = []
    for k in range(1, degree + 1):
        out.extend(combinations_with_replacement(range(n_features), k))
    return out


def polynomial_width(n_features: int, degree: int) -> int:
    """Number of monomials of degree 1..d: C(p + d, d) - 1."""
    return comb(n_features + degree, degree) - 1


def polynomial_terms(columns: list[str], degree: int) -> Column:
    """Array of all monomials of degree 1..d, as built-in products."""
    cols = [F.col(c).cast("double") for c in columns]
    terms = []
    for idx in polynomial_index_tuples(len(columns), degree):
        t = cols[idx[0]]
        for i in idx[1:]:
            t = t * cols[i]
        terms.append(t)
    return F.array(*terms)
