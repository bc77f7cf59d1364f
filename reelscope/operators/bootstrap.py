"""Bootstrap confidence intervals of partial correlations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.stats import as_double

#: Upper ends, as shares of all 64-bit numbers, of the Poisson(1) draws 0, 1, 2, ...
DRAWS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 17)]))
#: Rows whose draws are made at a time.
SLAB = 512
#: Places in the upper triangle of the products of (1, x, y, z).
PRODUCTS = np.triu_indices(4)


def draws(rows: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each row is drawn in each resample: independent Poisson(1) numbers that only depend on row, resample and seed.

    Drawing n rows with replacement takes each about Poisson(1) times; the
    independent numbers let every task draw for its own rows.
    """
    mixed = rows.view(np.uint64)[:, None] + (np.arange(resamples, dtype=np.uint64) + np.uint64(seed) * np.uint64(resamples)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(DRAWS, (mixed ^ mixed >> np.uint64(31)) / 2.0**64).astype(np.float64)


def _partial_r(products: np.ndarray) -> np.ndarray:
    """The partial correlation of x and y given z from sums of products, one row for each resample; nan where undefined."""
    full = np.zeros((len(products), 4, 4))
    full[:, *PRODUCTS] = products
    n = full[:, 0, 0]
    with np.errstate(all="ignore"):
        centred = full[:, 1:, 1:] - full[:, 0, 1:, None] * full[:, 0, None, 1:] / n[:, None, None]
        (xx, xy, xz), (_, yy, yz), (_, _, zz) = (centred[:, i].T for i in range(3))
        rxx, ryy = xx - xz * xz / zz, yy - yz * yz / zz
        found = (xy - xz * yz / zz) / np.sqrt(rxx * ryy)
    defined = (n > 3) & (zz > 0) & (rxx > 1e-12 * xx) & (ryy > 1e-12 * yy)
    return np.where(defined, np.clip(found, -1.0, 1.0), np.nan)


def partial_correlation_intervals(df: DataFrame, triples: Sequence[tuple[str, str, str]], key: str, resamples: int = 2_000,
                                  level: float = 0.95, seed: int = 1) -> list[tuple[float, float] | None]:
    """The interval that holds the middle ``level`` of the resampled partial correlations of each (x, y, z).

    ``key`` identifies the rows of ``df``.  Each task sums the products of its
    rows for all resamples at once, so a row is read once and the driver gets
    ten numbers for each triple and resample.  The same key, data and seed
    give the same interval however the rows are spread.  A triple whose
    correlation is undefined in every resample has none.
    """
    values = [F.struct(F.lit(i).alias("triple"), *(as_double(c).alias(name) for c, name in zip(t, "xyz", strict=True)))
              for i, t in enumerate(triples)]
    rows = df.select(F.xxhash64(key).alias("row"), F.inline(F.array(*values))).dropna().checkpoint()
    centres = {r["triple"]: np.array(r[1:]) for r in rows.groupBy("triple").agg(*map(F.avg, "xyz")).collect()}
    names = [f"p{i}" for i in range(len(PRODUCTS[0]))]

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {triple: np.zeros((resamples, len(names))) for triple in centres}
        for part in parts:
            for triple, own in part.groupby("triple"):
                for at in range(0, len(own), SLAB):
                    some = own.iloc[at:at + SLAB]
                    terms = np.column_stack([np.ones(len(some)), some[["x", "y", "z"]].to_numpy() - centres[triple]])
                    products = terms[:, PRODUCTS[0]] * terms[:, PRODUCTS[1]]
                    total[triple] += draws(some["row"].to_numpy(), resamples, seed).T @ products
        for triple, products in total.items():
            yield pd.DataFrame(products, columns=names).assign(triple=triple, resample=np.arange(resamples))

    summed = rows.mapInPandas(sums, f"{', '.join(f'{n} double' for n in names)}, triple int, resample int").groupBy(
        "triple", "resample").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    result: list[tuple[float, float] | None] = [None] * len(triples)
    for triple, own in summed.groupby("triple"):
        found = _partial_r(own[names].to_numpy())
        if not np.isnan(found).all():
            # Rounded, since Spark may add the tasks' sums in any order.
            low, high = np.round(np.nanquantile(found, [(1 - level) / 2, (1 + level) / 2]), 9)
            result[int(triple)] = float(low), float(high)
    return result
