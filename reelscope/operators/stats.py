"""Correlation, partial correlation and least squares as Spark aggregations.

Each statistic is one or two passes of built-in aggregates (``regr_*``,
``covar_samp``, ``skewness``...), which combine map-side and never gather
rows in one task.  Where a test needs a p-value or a small matrix solve, the
aggregated moments (a few numbers per model) are finished on the driver.
Pearson correlations use the ``regr_*`` form, which yields null rather than
an error for constant columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.distributions import (
    correlation_p, f_upper_p, omnibus, t_quantile, t_two_sided_p,
)
from reelscope.operators.ordering import prefix_sums


def as_double(col: str) -> Column:
    """A column as double, with unreadable text, NaN and infinities turned into null."""
    c = F.col(col).try_cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def _r(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from centred sums; null for n < 2 or a constant side."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


# --------------------------------------------------------------------------- correlation

def pair_moments(x: str, y: str, prefix: str) -> list[Column]:
    """Aggregates giving n and r for the complete pairs of ``x`` and ``y``."""
    return [F.regr_count(F.col(y), F.col(x)).alias(f"{prefix}_n"),
            F.regr_sxx(F.col(y), F.col(x)).alias(f"{prefix}_sxx"),
            F.regr_syy(F.col(y), F.col(x)).alias(f"{prefix}_syy"),
            F.regr_sxy(F.col(y), F.col(x)).alias(f"{prefix}_sxy")]


def pair_r(prefix: str) -> Column:
    return _r(F.col(f"{prefix}_sxy"), F.col(f"{prefix}_sxx"), F.col(f"{prefix}_syy"), F.col(f"{prefix}_n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], *, listwise: bool = False) -> DataFrame:
    """Long-form Pearson matrix ``(col_x, col_y, n, r)``, all ordered pairs.

    Pairwise deletion by default: each cell uses the rows where both of its
    variables are present.  With ``listwise`` only rows with every variable
    present count.  One aggregation computes all cells.
    """
    cols = list(cols)
    data = df.select(*[as_double(c).alias(c) for c in cols])
    if listwise:
        data = data.dropna(subset=cols)
    aggs: list[Column] = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i <= j:
                aggs += pair_moments(a, b, f"p{i}_{j}")
    moments = data.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"p{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                                  F.col(f"{key}_n").alias("n"), pair_r(key).alias("r")))
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def average_ranks(df: DataFrame, groups: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Rank ``value`` within each group; tied values share their mean position.

    Distinct values are counted first, their running counts come from
    :func:`prefix_sums`, and the ranks are joined back onto the rows.
    """
    groups = list(groups)
    ties = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = prefix_sums(ties, [value], group_by=groups, weight="_ties", out="_before")
    ranks = ranked.select(*groups, value, (F.col("_before") + (F.col("_ties") + 1) / 2.0).alias(out))
    return df.join(ranks, on=[*groups, value], how="inner")


def spearman_matrix(df: DataFrame, cols: Sequence[str], row_key: str) -> DataFrame:
    """Long-form Spearman matrix ``(col_x, col_y, n, r)``, pairwise deletion.

    For each pair the two variables are ranked among that pair's complete
    rows only, then correlated.  All pairs are processed together in long
    form, so the work is a few shuffles however many pairs there are.
    ``row_key`` must identify the rows; it pairs the two ranks of a row.
    """
    cols = list(cols)
    data = df.select(F.col(row_key).alias("_row"), *[as_double(c).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = data.select("_row", F.explode(F.array(*[
        F.struct(F.lit(f"{a}\t{b}").alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs])).alias("p")).select("_row", "p.*").dropna(subset=["x", "y"])
    sides = (long.select("pair", "_row", F.lit("x").alias("side"), F.col("x").alias("v"))
             .unionByName(long.select("pair", "_row", F.lit("y").alias("side"), F.col("y").alias("v"))))
    ranked = average_ranks(sides, ["pair", "side"], "v")
    wide = ranked.groupBy("pair", "_row").agg(
        F.max(F.when(F.col("side") == "x", F.col("rank"))).alias("rx"),
        F.max(F.when(F.col("side") == "y", F.col("rank"))).alias("ry"))
    per_pair = wide.groupBy("pair").agg(*pair_moments("rx", "ry", "s"))
    all_pairs = df.sparkSession.createDataFrame([(f"{a}\t{b}", a, b) for a, b in pairs],
                                                "pair string, col_x string, col_y string")
    off = all_pairs.join(per_pair, on="pair", how="left").select(
        "col_x", "col_y", F.coalesce(F.col("s_n"), F.lit(0)).alias("n"), pair_r("s").alias("r"))
    mirrored = off.select(F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"), "n", "r")
    diag_moments = data.agg(*[m for i, c in enumerate(cols) for m in pair_moments(c, c, f"d{i}")])
    diagonal = diag_moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_x"), F.lit(c).alias("col_y"), F.col(f"d{i}_n").alias("n"),
                 pair_r(f"d{i}").alias("r")) for i, c in enumerate(cols)])).alias("c")).select("c.*")
    return off.unionByName(mirrored).unionByName(diagonal)


def with_rounded_r(matrix: DataFrame, digits: int = 3) -> DataFrame:
    """Add ``r3``: r rounded half to even, as spreadsheet tools display it."""
    return matrix.withColumn(f"r{digits}", F.bround("r", digits))


# --------------------------------------------------------------------------- tests

@dataclass
class CorrelationTest:
    n: int
    r: float | None
    p: float | None


def correlation_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> list[CorrelationTest]:
    """Pearson r and its two-sided p for several pairs, in one aggregation."""
    data_cols = sorted({c for pair in pairs for c in pair})
    data = df.select(*[as_double(c).alias(c) for c in data_cols])
    moments = data.agg(*[m for i, (x, y) in enumerate(pairs) for m in pair_moments(x, y, f"t{i}")])
    row = moments.select(*[F.col(f"t{i}_n") for i in range(len(pairs))],
                         *[pair_r(f"t{i}").alias(f"t{i}_r") for i in range(len(pairs))]).first()
    out = []
    for i in range(len(pairs)):
        n, r = int(row[f"t{i}_n"] or 0), row[f"t{i}_r"]
        out.append(CorrelationTest(n, r, correlation_p(r, n) if r is not None else None))
    return out


@dataclass
class PartialCorrelation:
    n: int
    r: float | None
    p: float | None


def partial_correlations(df: DataFrame, triples: Sequence[tuple[str, str, str]],
                         *, dof_offset: int = 2) -> list[PartialCorrelation]:
    """Correlation of x and y after removing z from both, for several triples.

    Uses the rows where x, y and z are all present.  The residual
    correlation equals (r_xy - r_xz r_yz) / sqrt((1 - r_xz²)(1 - r_yz²)), so
    one aggregation of pairwise moments per triple suffices.  The p-value
    uses ``n - dof_offset`` degrees of freedom (``n - 2`` by default, as a
    Pearson test on the residuals; pass 3 for the textbook partial test).
    """
    found = {row["q"]: row for row in _partial_moments(df, triples).collect()}
    return [_partial_correlation(found.get(i), dof_offset) for i in range(len(triples))]


def grouped_partial_correlations(df: DataFrame, group: str, triples: Sequence[tuple[str, str, str]],
                                 *, dof_offset: int = 2) -> dict[str, list[PartialCorrelation]]:
    """:func:`partial_correlations` within each value of ``group``, from one aggregation.

    The driver receives one row of moments per group and triple, so
    ``group`` must have few values.
    """
    found: dict[str, list[PartialCorrelation]] = {}
    for row in _partial_moments(df, triples, [group]).orderBy(group, "q").collect():
        found.setdefault(row[group], []).append(_partial_correlation(row, dof_offset))
    return found


def _partial_moments(df: DataFrame, triples: Sequence[tuple[str, str, str]], groups: Sequence[str] = ()) -> DataFrame:
    """Count and centred moments of each triple's complete rows, per group; ``q`` numbers the triples."""
    long = df.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), as_double(x).alias("x"), as_double(y).alias("y"), as_double(z).alias("z"))
        for i, (x, y, z) in enumerate(triples)])).alias("t")).select(*groups, "t.*")
    complete = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    x, y, z = (F.when(complete, F.col(c)) for c in "xyz")
    return long.groupBy(*groups, "q").agg(
        F.count(x).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_syy(z, x).alias("szz"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxy(z, x).alias("sxz"), F.regr_sxy(z, y).alias("syz"))


def _partial_correlation(row: Row | None, dof_offset: int) -> PartialCorrelation:
    """The partial correlation that a row of moments gives; none without rows or with a constant residual."""
    if row is None:
        return PartialCorrelation(0, None, None)
    n = int(row["n"])
    sxx, syy, szz, sxy, sxz, syz = (row[c] for c in ("sxx", "syy", "szz", "sxy", "sxz", "syz"))
    if n < 3 or not (sxx and syy and szz):
        return PartialCorrelation(n, None, None)
    # residual sums of squares and products after regressing on z
    rxx = sxx - sxz * sxz / szz
    ryy = syy - syz * syz / szz
    if rxx <= sxx * 1e-12 or ryy <= syy * 1e-12:
        return PartialCorrelation(n, None, None)
    r = max(-1.0, min(1.0, (sxy - sxz * syz / szz) / math.sqrt(rxx * ryy)))
    if n == 3:  # the residuals of three points lie on a line
        r = math.copysign(1.0, r)
    return PartialCorrelation(n, r, correlation_p(r, n, n - dof_offset))


# --------------------------------------------------------------------------- least squares

@dataclass
class OlsFit:
    response: str
    predictors: list[str]
    n: int
    coef: np.ndarray          # intercept first
    std_err: np.ndarray
    rss: float
    tss: float
    xtx: np.ndarray           # X'X with the constant column

    @property
    def df_resid(self) -> int:
        return self.n - len(self.predictors) - 1

    def coefficient_rows(self) -> list[tuple]:
        dof = self.df_resid
        q = t_quantile(0.975, dof) if dof > 0 else None
        rows = []
        for term, b, se in zip(["const", *self.predictors], self.coef, self.std_err):
            se_v = float(se) if dof > 0 and math.isfinite(se) else None
            t = float(b) / se_v if se_v else None
            p = t_two_sided_p(t, dof) if t is not None else None
            lo = float(b) - q * se_v if se_v is not None and q is not None else None
            hi = float(b) + q * se_v if se_v is not None and q is not None else None
            rows.append((self.response, term, float(b), se_v, t, p, lo, hi))
        return rows

    def fit_row(self) -> tuple:
        k, n, dof = len(self.predictors), self.n, self.df_resid
        r2 = 1.0 - self.rss / self.tss if self.tss > 0 else None
        adj = 1.0 - (1.0 - r2) * (n - 1) / dof if r2 is not None and dof > 0 else None
        f = (r2 / k) / ((1.0 - r2) / dof) if r2 is not None and dof > 0 and r2 < 1.0 else None
        f_p = f_upper_p(f, k, dof) if f is not None else None
        log_lik = (-(n / 2.0) * (math.log(2 * math.pi * self.rss / n) + 1)) if self.rss > 0 else None
        aic = 2 * (k + 1) - 2 * log_lik if log_lik is not None else None
        bic = (k + 1) * math.log(n) - 2 * log_lik if log_lik is not None else None
        return (self.response, n, k, dof, r2, adj, f, f_p, log_lik, aic, bic)

    def condition_number(self) -> float | None:
        eig = np.linalg.eigvalsh(self.xtx)
        return float(math.sqrt(eig.max() / eig.min())) if eig.min() > 0 else None


def model_rows(df: DataFrame, models: Sequence[tuple[str, Sequence[str]]], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., response, y, x0..xk)`` of each model's complete rows.

    Every row of ``df`` is expanded into one row per model, so ``df`` is
    evaluated once however many models there are.  All models have the same
    number of predictors.
    """
    names = ["y"] + [f"x{i}" for i in range(len(models[0][1]))]
    per_model = [F.struct(F.lit(response).alias("response"),
                          *[as_double(c).alias(name) for name, c in zip(names, [response, *predictors], strict=True)])
                 for response, predictors in models]
    return df.select(*keep, F.inline(F.array(*per_model))).dropna(subset=names)


def fit_ols(df: DataFrame, models: Sequence[tuple[str, Sequence[str]]], *,
            min_rows: int = 3) -> list[OlsFit]:
    """Least squares with an intercept for several models in one aggregation.

    Each model uses its own complete rows.  Centred sums of squares and
    products are aggregated per model; the small normal equations are solved
    on the driver.  Models with fewer than ``min_rows`` rows or collinear
    predictors are left out.
    """
    k = len(models[0][1])
    long = model_rows(df, models)
    names = ["y"] + [f"x{i}" for i in range(k)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.regr_sxy(F.col(a), F.col(b)).alias(f"s_{a}_{b}"))
    fits = []
    rows = {r["response"]: r for r in long.groupBy("response").agg(*aggs).collect()}
    for response, predictors in models:
        row = rows.get(response)
        if row is None or row["n"] < min_rows:
            continue
        n = int(row["n"])
        s = np.zeros((k + 1, k + 1))
        for i, a in enumerate(names):
            for j, b in enumerate(names[i:], start=i):
                s[i, j] = s[j, i] = row[f"s_{a}_{b}"]
        means = np.array([row[f"m_{c}"] for c in names])
        sxx, sxy, syy = s[1:, 1:], s[1:, 0], s[0, 0]
        diag = np.sqrt(np.diag(sxx))
        if np.any(diag <= 0):
            continue
        scaled = sxx / np.outer(diag, diag)
        if np.linalg.cond(scaled) > 1e10:
            continue
        inv = np.linalg.inv(sxx)
        beta = inv @ sxy
        intercept = means[0] - beta @ means[1:]
        rss = max(float(syy - beta @ sxy), 0.0)
        dof = n - k - 1
        sigma2 = rss / dof if dof > 0 else float("nan")
        var_b = sigma2 * inv
        var_0 = sigma2 * (1.0 / n + means[1:] @ inv @ means[1:])
        se = np.sqrt(np.concatenate([[var_0], np.diag(var_b)]))
        xbar = means[1:]
        xtx = np.zeros((k + 1, k + 1))
        xtx[0, 0] = n
        xtx[0, 1:] = xtx[1:, 0] = n * xbar
        xtx[1:, 1:] = sxx + n * np.outer(xbar, xbar)
        fits.append(OlsFit(response, list(predictors), n, np.concatenate([[intercept], beta]),
                           se, rss, float(syy), xtx))
    return fits


def ols_diagnostics(df: DataFrame, fits: Sequence[OlsFit], order_by: str) -> list[tuple]:
    """Residual diagnostics per fitted model.

    Skewness and plain kurtosis of the residuals, Jarque-Bera, the omnibus
    K² test (n >= 8), Durbin-Watson over the rows in ``order_by`` order, and
    the condition number of X'X.  The residuals are one more pass over the
    data, and everything else is read from their ordered copy; neighbouring
    residuals are paired by a join on their positions.
    """
    if not fits:
        return []
    models = [(f.response, f.predictors) for f in fits]
    long = model_rows(df, models, keep=[order_by])
    fitted = F.lit(None).cast("double")
    for f in fits:
        pred = F.lit(float(f.coef[0]))
        for i, b in enumerate(f.coef[1:]):
            pred = pred + F.lit(float(b)) * F.col(f"x{i}")
        fitted = F.when(F.col("response") == f.response, pred).otherwise(fitted)
    resid = long.select("response", order_by, (F.col("y") - fitted).alias("e"))
    positioned = prefix_sums(resid, [order_by], group_by=["response"], out="pos")
    following = positioned.select("response", (F.col("pos") - 1).alias("pos"), F.col("e").alias("e_next"))
    steps = (positioned.join(following, on=["response", "pos"], how="inner")
             .groupBy("response").agg(F.sum((F.col("e_next") - F.col("e")) ** 2).alias("dw_num")))
    shape = positioned.groupBy("response").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("e").alias("skew"),
        (F.kurtosis("e") + 3.0).alias("kurtosis"), F.sum(F.col("e") ** 2).alias("ss"))
    summary = {r["response"]: r for r in shape.join(steps, on="response", how="left").collect()}
    rows = []
    for f in fits:
        r = summary[f.response]
        n, skew, kurt = int(r["n"]), r["skew"], r["kurtosis"]
        jb = (n / 6.0) * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0) if skew is not None and kurt is not None else None
        jb_p = math.exp(-jb / 2.0) if jb is not None else None
        omni = omnibus(skew, kurt, n) if skew is not None else None
        omni_p = math.exp(-omni / 2.0) if omni is not None else None
        dw = (r["dw_num"] or 0.0) / r["ss"] if r["ss"] else None
        rows.append((f.response, n, skew, kurt, jb, jb_p, omni, omni_p, dw, f.condition_number()))
    return rows


OLS_COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()), T.StructField("std_err", T.DoubleType()),
    T.StructField("t", T.DoubleType()), T.StructField("p", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType()),
])
OLS_FIT_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("df_model", T.IntegerType()), T.StructField("df_resid", T.LongType()),
    T.StructField("r2", T.DoubleType()), T.StructField("adj_r2", T.DoubleType()),
    T.StructField("f", T.DoubleType()), T.StructField("f_p", T.DoubleType()),
    T.StructField("log_lik", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
])
OLS_DIAGNOSTIC_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("skew", T.DoubleType()), T.StructField("kurtosis", T.DoubleType()),
    T.StructField("jarque_bera", T.DoubleType()), T.StructField("jb_p", T.DoubleType()),
    T.StructField("omnibus", T.DoubleType()), T.StructField("omnibus_p", T.DoubleType()),
    T.StructField("durbin_watson", T.DoubleType()), T.StructField("cond_no", T.DoubleType()),
])


# --------------------------------------------------------------------------- lines and residuals

def trend_lines(df: DataFrame, x: str, outcomes: Sequence[str], points: int = 100) -> DataFrame:
    """The least-squares line of each outcome on ``x`` at ``points`` even steps.

    Rows ``(outcome, i, x, y, slope, intercept)``; an outcome with fewer than
    two complete rows or a constant ``x`` has none.  Built from one
    aggregation and an explode, all inside Spark.
    """
    data = df.select(as_double(x).alias("x"), *[as_double(o).alias(o) for o in outcomes])
    aggs = []
    for i, o in enumerate(outcomes):
        xo = F.when(F.col(o).isNotNull(), F.col("x"))
        aggs += [F.regr_count(F.col(o), F.col("x")).alias(f"n{i}"), F.regr_slope(F.col(o), F.col("x")).alias(f"b{i}"),
                 F.regr_intercept(F.col(o), F.col("x")).alias(f"a{i}"), F.min(xo).alias(f"lo{i}"),
                 F.max(xo).alias(f"hi{i}"), F.regr_sxx(F.col(o), F.col("x")).alias(f"sxx{i}")]
    lines = data.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"n{i}").alias("n"), F.col(f"b{i}").alias("slope"),
                 F.col(f"a{i}").alias("intercept"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
                 F.col(f"sxx{i}").alias("sxx"))
        for i, o in enumerate(outcomes)])).alias("l")).select("l.*")
    lines = lines.where((F.col("n") >= 2) & (F.col("sxx") > 0))
    steps = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x_at = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / float(points - 1)
    return steps.select("outcome", F.col("i").cast("int").alias("i"), x_at.alias("x"),
                        (F.col("slope") * x_at + F.col("intercept")).alias("y"), "slope", "intercept")


def simple_fits(df: DataFrame, cols: Sequence[str], control: str) -> dict[str, tuple[float, float]]:
    """Intercept and slope of each column regressed on ``control``, one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.regr_intercept(as_double(c), as_double(control)).alias(f"a{i}"),
                 F.regr_slope(as_double(c), as_double(control)).alias(f"b{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(cols)}


def residual(col: str, control: str, fit: tuple[float, float]) -> Column:
    """``col`` minus its fitted value on ``control``."""
    a, b = fit
    if a is None or b is None:
        return F.lit(None).cast("double")
    return as_double(col) - (F.lit(a) + F.lit(b) * as_double(control))
