"""Least squares from distributed centred moments.

One pass over the rows computes, per partition and per group (for example per
split), the count, the mean and the centred cross-product matrix of the
augmented design ``[x, y]``. Partials are merged with the pairwise update of
Chan, Golub and LeVeque, which stays accurate where raw sums of squares would
cancel. The merged matrix is parameter-sized (p + 1 squared), independent of
the number of rows, and is solved on the driver.

Wide designs (polynomial terms) are expanded inside the tasks from the narrow
feature vector, so the wide rows never become Spark columns. For wide designs
the merge itself runs on executors, one task per block of matrix rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.operators.features import polynomial_index_tuples

# Bytes of expanded design one task should handle before another partial is
# worth its merge cost.
DESIGN_BYTES_PER_PARTIAL = 256 << 20
# Bytes of matrix rows per merge block.
MERGE_BLOCK_BYTES = 8 << 20
# Eigenvalues below this share of the largest count as zero in the
# minimum-norm solve.
EIGEN_RCOND = 1e-10


def polynomial_plan(n_features: int, degree: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per degree k >= 2: (index of the degree k-1 term, feature index) of each new term.

    Terms are in the order of ``polynomial_index_tuples``: degree by degree,
    lexicographic inside a degree.
    """
    plans = []
    prev = [t for t in polynomial_index_tuples(n_features, 1)]
    for k in range(2, degree + 1):
        src, feat, cur = [], [], []
        for i, t in enumerate(prev):
            for j in range(t[-1], n_features):
                src.append(i)
                feat.append(j)
                cur.append(t + (j,))
        plans.append((np.array(src), np.array(feat)))
        prev = cur
    return plans


def expand_polynomial(x: np.ndarray, degree: int, plans=None) -> np.ndarray:
    """All monomials of degree 1..d of the columns of ``x``, products left to right."""
    plans = plans or polynomial_plan(x.shape[1], degree)
    blocks = [x]
    prev = x
    for src, feat in plans[: degree - 1]:
        prev = prev[:, src] * x[:, feat]
        blocks.append(prev)
    return np.concatenate(blocks, axis=1) if len(blocks) > 1 else x


@dataclass
class Moments:
    """Count, mean and centred cross-products of an augmented design [x, y]."""

    n: int
    mean: np.ndarray
    cross: np.ndarray
    names: list[str] = field(default_factory=list)

    @property
    def p(self) -> int:
        return len(self.mean) - 1


def _merge(n_a, m_a, c_a, n_b, m_b, c_b):
    n = n_a + n_b
    if n_a == 0:
        return n_b, m_b, c_b
    if n_b == 0:
        return n_a, m_a, c_a
    delta = m_b - m_a
    m = m_a + delta * (n_b / n)
    c = c_a + c_b + np.outer(delta, delta) * (n_a * n_b / n)
    return n, m, c


def _batch_moments(z: np.ndarray):
    n = z.shape[0]
    m = z.mean(axis=0)
    d = z - m
    return n, m, d.T @ d


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("part", T.LongType()),
    T.StructField("blk", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.BinaryType()),
    T.StructField("rows", T.BinaryType()),
])


def moments(
    df: DataFrame, x_col: str, y_col: str | None, group_col: str | None = None, degree: int = 1,
) -> dict[str, Moments]:
    """Moments of ``[expand(x), y]`` per value of ``group_col`` (one pass).

    ``x_col`` is an array<double> column of fixed length; ``degree`` > 1
    expands it to polynomial terms inside the tasks. Without ``y_col`` the
    moments are of x alone.
    """
    first = df.select(x_col).first()
    if first is None:
        return {}
    p0 = len(first[0])
    width = len(polynomial_index_tuples(p0, degree)) if degree > 1 else p0
    q = width + (1 if y_col else 0)
    plans = polynomial_plan(p0, degree) if degree > 1 else None
    rows_per_blk = max(1, min(q, MERGE_BLOCK_BYTES // (8 * q)))
    n_blocks = math.ceil(q / rows_per_blk)

    cols = [F.col(x_col).cast("array<double>").alias("x")]
    cols.append(F.col(y_col).cast("double").alias("y") if y_col else F.lit(0.0).alias("y"))
    cols.append(F.col(group_col).cast("string").alias("g") if group_col else F.lit("").alias("g"))
    data = df.select(*cols)
    n_rows = data.count()
    n_partials = max(1, min(data.rdd.getNumPartitions(),
                            math.ceil(n_rows * q * 8 / DESIGN_BYTES_PER_PARTIAL)))
    data = data.coalesce(n_partials)
    has_y = bool(y_col)

    def partial(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        acc: dict[str, tuple] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.asarray(batch.column("x").flatten().to_numpy(zero_copy_only=False),
                           dtype=np.float64).reshape(batch.num_rows, p0)
            if degree > 1:
                x = expand_polynomial(x, degree, plans)
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(np.float64)
            g = np.asarray(batch.column("g").to_pylist(), dtype=object)
            for key in pd.unique(g):
                sel = g == key
                z = np.column_stack([x[sel], y[sel]]) if has_y else x[sel]
                bm = _batch_moments(z)
                acc[key] = _merge(*acc[key], *bm) if key in acc else bm
        for key, (n, m, c) in acc.items():
            out = {"grp": [], "part": [], "blk": [], "n": [], "mean": [], "rows": []}
            for b in range(n_blocks):
                lo, hi = b * rows_per_blk, min(q, (b + 1) * rows_per_blk)
                out["grp"].append(key)
                out["part"].append(part)
                out["blk"].append(b)
                out["n"].append(n)
                out["mean"].append(m.tobytes())
                out["rows"].append(np.ascontiguousarray(c[lo:hi]).tobytes())
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("grp", pa.string()), ("part", pa.int64()), ("blk", pa.int32()), ("n", pa.int64()),
                ("mean", pa.binary()), ("rows", pa.binary())]))

    partials = data.mapInArrow(partial, _PARTIAL_SCHEMA)

    def merge_block(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["blk"].iloc[0])
        lo, hi = b * rows_per_blk, min(q, (b + 1) * rows_per_blk)
        ns = pdf["n"].to_numpy().astype(np.float64)
        means = np.stack([np.frombuffer(v, dtype=np.float64) for v in pdf["mean"]])
        n = ns.sum()
        m = (means * ns[:, None]).sum(axis=0) / n
        block = np.zeros((hi - lo, q))
        for i, raw in enumerate(pdf["rows"]):
            block += np.frombuffer(raw, dtype=np.float64).reshape(hi - lo, q)
            d = means[i] - m
            block += ns[i] * np.outer(d[lo:hi], d)
        return pd.DataFrame({
            "grp": [pdf["grp"].iloc[0]], "part": [int(pdf["part"].iloc[0])], "blk": [b], "n": [int(n)],
            "mean": [m.tobytes()], "rows": [block.tobytes()],
        })

    # Merge in levels of at most TREE_FANOUT partials per task, block by block.
    level_count = n_partials
    while level_count > 1:
        partials = partials.withColumn("part", (F.col("part") / TREE_FANOUT).cast("long")).groupBy(
            "grp", "blk", "part").applyInPandas(merge_block, _PARTIAL_SCHEMA)
        level_count = math.ceil(level_count / TREE_FANOUT)
    result: dict[str, Moments] = {}
    collected: dict[str, list] = {}
    for r in partials.collect():
        collected.setdefault(r["grp"], []).append(r)
    for key, rs in collected.items():
        rs.sort(key=lambda r: r["blk"])
        mean = np.frombuffer(rs[0]["mean"], dtype=np.float64).copy()
        cross = np.concatenate(
            [np.frombuffer(r["rows"], dtype=np.float64).reshape(-1, q) for r in rs], axis=0
        )
        result[key] = Moments(int(rs[0]["n"]), mean, cross)
    return result


@dataclass(frozen=True)
class LinearFit:
    """y = intercept + coef . terms, where terms are the design columns."""

    intercept: float
    coef: np.ndarray
    term_mean: np.ndarray
    term_scale: np.ndarray

    def predict_numpy(self, terms: np.ndarray) -> np.ndarray:
        return self.intercept + terms @ self.coef


def min_norm_solve(s_xx: np.ndarray, s_xy: np.ndarray, rcond: float = EIGEN_RCOND) -> np.ndarray:
    """Minimum-norm minimiser of ||X w - y||^2 from centred moments."""
    if s_xx.size == 0:
        return np.zeros(0)
    lam, vec = np.linalg.eigh(s_xx)
    top = lam.max() if lam.size else 0.0
    keep = lam > max(top, 0.0) * rcond
    if not keep.any():
        return np.zeros(s_xx.shape[0])
    v = vec[:, keep]
    return v @ ((v.T @ s_xy) / lam[keep])


def fit_least_squares(mom: Moments, standardize_terms: bool = False, rcond: float = EIGEN_RCOND) -> LinearFit:
    """Least squares with intercept; minimum norm for the (scaled) centred design."""
    p = mom.p
    s_xx = mom.cross[:p, :p]
    s_xy = mom.cross[:p, p]
    mean_x, mean_y = mom.mean[:p], mom.mean[p]
    if standardize_terms:
        scale = np.sqrt(np.maximum(np.diag(s_xx), 0.0) / mom.n)
        scale[scale == 0] = 1.0
    else:
        scale = np.ones(p)
    w_z = min_norm_solve(s_xx / np.outer(scale, scale), s_xy / scale, rcond)
    coef = w_z / scale
    intercept = float(mean_y - coef @ mean_x)
    return LinearFit(intercept, coef, mean_x, scale)


def linear_expression(fit: LinearFit, columns: list[str]) -> Column:
    """Prediction as a built-in expression (narrow designs)."""
    expr = F.lit(fit.intercept)
    for c, w in zip(columns, fit.coef):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


# Bytes of expanded terms that a task holds at once while it predicts.
TERM_BYTES = 16 << 20


def predict_polynomial(
    df: DataFrame, x_col: str, fits: dict[int, LinearFit], keep: list[str], out_prefix: str = "y_pred_",
) -> DataFrame:
    """Adds one prediction column per degree, expanding terms inside the tasks."""
    degrees = sorted(fits)
    top = degrees[-1]
    first = df.select(x_col).first()
    p0 = len(first[0]) if first else 0
    plans = polynomial_plan(p0, top)
    step = max(1, TERM_BYTES // (8 * len(fits[top].coef)))
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(f"{out_prefix}{d}", T.DoubleType()) for d in degrees])

    def score(batches):
        for batch in batches:
            x = np.asarray(batch.column(x_col).flatten().to_numpy(zero_copy_only=False),
                           dtype=np.float64).reshape(batch.num_rows, p0)
            found = np.zeros((len(degrees), len(x)))
            for i in range(0, len(x), step):
                terms = expand_polynomial(x[i:i + step], top, plans) if top > 1 else x[i:i + step]
                for row, d in zip(found, degrees):
                    row[i:i + step] = fits[d].predict_numpy(terms[:, : len(fits[d].coef)])
            cols = {f.name: batch.column(f.name) for f in fields}
            cols |= {f"{out_prefix}{d}": pa.array(row, pa.float64()) for row, d in zip(found, degrees)}
            yield pa.RecordBatch.from_pydict(cols)

    return df.select(*keep, x_col).mapInArrow(score, schema)


TREE_FANOUT = 64


def sum_blobs(blobs: DataFrame, column: str = "blob", fanout: int = TREE_FANOUT, piece: str | None = None) -> np.ndarray | None:
    """Sum of float64 arrays stored as bytes, merged on executors; one array reaches the driver.

    Arrays are added in a tree: each level groups at most ``fanout`` inputs per
    task. Every partition holds one array, or the pieces of one, numbered by
    ``piece``; pieces are added apart, so a task never holds whole large arrays.
    """
    schema = f"{column} binary, _piece long, _at long"

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        # In order, so that rounding is the same in every run.
        pdf, total = pdf.sort_values("_at"), None
        for raw in pdf[column]:
            arr = np.frombuffer(raw, dtype=np.float64)
            total = arr.copy() if total is None else total + arr
        return pd.DataFrame({column: [total.tobytes()], "_piece": [int(pdf["_piece"].iloc[0])], "_at": [int(pdf["_at"].iloc[0]) // fanout]})

    n_parts = blobs.rdd.getNumPartitions()
    merged = blobs.select(column, (F.col(piece) if piece else F.lit(0)).cast("long").alias("_piece"), F.spark_partition_id().cast("long").alias("_at"))
    while n_parts > 1:
        merged = merged.groupBy("_piece", F.floor(F.col("_at") / fanout).alias("_g")).applyInPandas(lambda pdf: add(pdf), schema)
        n_parts = math.ceil(n_parts / fanout)
    found = sorted((r["_piece"], r[column]) for r in merged.collect())
    return np.concatenate([np.frombuffer(raw, dtype=np.float64) for _, raw in found]) if found else None
