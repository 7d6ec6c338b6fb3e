"""Reproducible k-means over a keyed point table.

MLlib's k-means result depends on partitioning and takes no initial centres,
yet the proxy label built on it feeds everything downstream. This version is
deterministic:

* coordinates are rounded to ``scale`` decimal places and centre sums are
  exact decimals, so a centre does not depend on the order partitions are
  combined in;
* initialisation is k-means++ (Arthur and Vassilvitskii, 2007) driven by a
  hash of (seed, round, key) instead of a random stream: the first centre is
  the point with the smallest hash uniform u, each next one the point with the
  smallest -ln(u) / D^2 among points at distance D > 0 (an exponential race,
  which samples proportionally to D^2);
* each Lloyd step is one aggregate against literal centres; ties go to the
  lowest cluster id; an empty cluster is re-seeded at the point farthest from
  its centre; the loop stops at a fixed point (centres unchanged).

Only k centres (and k counts) reach the driver per step. The point table is
checkpointed once, so every step reads the same materialised rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, getcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir

getcontext().prec = 50


@dataclass
class KMeansResult:
    centres: list[list[float]]
    iterations: int


def _uniform(seed: int, rnd: int, key: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(rnd), F.col(key))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def _sqdist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
             for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_distances(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Squared Euclidean distance to every centre, as an array."""
    return F.array(*[_sqdist(cols, c) for c in centres])


def nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """0-based id of the nearest centre (squared Euclidean), ties to the lowest id."""
    d = squared_distances(cols, centres)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def min_sqdist(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    return F.array_min(squared_distances(cols, centres))


class DeterministicKMeans:
    def __init__(self, k: int = 3, seed: int = 42, scale: int = 9):
        self.k, self.seed, self.scale = k, seed, scale

    def prepare(self, points: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
        """Round coordinates to fixed decimals and checkpoint the point table."""
        ensure_checkpoint_dir(points.sparkSession)
        dec = f"decimal(38,{self.scale})"
        return points.select(key, *[F.round(F.col(c).cast("double"), self.scale).cast(dec).alias(c)
                                    for c in cols]).checkpoint(eager=True)

    def _pick(self, pts: DataFrame, key: str, cols: Sequence[str], order: Column, where: Column | None = None):
        q = pts if where is None else pts.where(where)
        row = q.agg(F.min_by(F.struct(*[F.col(c).cast("double").alias(c) for c in cols]),
                             F.struct(order.alias("o"), F.col(key).alias("k"))).alias("p")).collect()[0]["p"]
        return None if row is None else [float(row[c]) for c in cols]

    def _init(self, pts: DataFrame, key: str, cols: Sequence[str]) -> list[list[float]]:
        centres = [self._pick(pts, key, cols, _uniform(self.seed, 0, key))]
        for rnd in range(1, self.k):
            d2 = min_sqdist(cols, centres)
            race = -F.ln(_uniform(self.seed, rnd, key)) / d2
            nxt = self._pick(pts, key, cols, race, d2 > 0)
            if nxt is None:
                raise ValueError(f"fewer than {self.k} distinct points to cluster")
            centres.append(nxt)
        return centres

    def fit(self, pts: DataFrame, key: str, cols: Sequence[str]) -> KMeansResult:
        """``pts`` as returned by :meth:`prepare`. Steps go on until the centres stay
        the same; an earlier state that comes back would repeat for ever and is an error."""
        distinct = pts.select(*cols).distinct().limit(self.k).count()
        if distinct < self.k:
            raise ValueError(f"fewer than {self.k} distinct points to cluster")
        centres = self._init(pts, key, cols)
        seen = set()
        for it in itertools.count(1):
            state = tuple(map(tuple, centres))
            if state in seen:
                raise RuntimeError(f"k-means came back to an earlier state after {it} steps")
            seen.add(state)
            assigned = pts.withColumn("_c", nearest(cols, centres))
            rows = assigned.groupBy("_c").agg(F.count(F.lit(1)).alias("n"),
                                              *[F.sum(c).alias(c) for c in cols]).collect()
            stats = {r["_c"]: r for r in rows}
            new = []
            for j in range(self.k):
                r = stats.get(j)
                if r is None:
                    new.append(None)
                else:
                    n = Decimal(r["n"])
                    new.append([float(Decimal(r[c]) / n) for c in cols])
            empty = [j for j, c in enumerate(new) if c is None]
            if empty:
                far = assigned.withColumn("_d", min_sqdist(cols, centres))
                for j in empty:
                    taken = [c for c in new if c is not None]
                    cond = min_sqdist(cols, taken) > 0 if taken else None
                    new[j] = self._pick(far, key, cols, -F.col("_d"), cond)
                centres = new
                continue
            if new == centres:
                return KMeansResult(centres, it)
            centres = new


def _partial_sums(centres: dict[int, list[list[float]]], width: int):
    """Per batch of rows (coordinates, then the same as scaled whole numbers): size and exact sums of every cluster of every k."""
    def run(batches):
        for batch in batches:
            values = [c.to_numpy() for c in batch.columns]
            out = []
            for k, places in centres.items():
                apart = [sum((x - v) * (x - v) for x, v in zip(values[:width], place, strict=True)) for place in places]
                nearest_place = np.argmin(apart, axis=0)
                for c in range(k):
                    own = nearest_place == c
                    out.append([k, c, int(own.sum()), *[int(v[own].sum()) for v in values[width:]]])
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*out, strict=True)], ["k", "c", "n", *[f"s{i}" for i in range(width)]])
    return run


def fit_counts(pts: DataFrame, key: str, cols: Sequence[str], counts: Sequence[int], seed: int = 42) -> dict[int, list[list[float]]]:
    """The centres that :class:`DeterministicKMeans` finds for each k of `counts`, with one scan per step for all of them.

    First centres are drawn one after another, so those of a smaller k are the
    first ones of the largest. A fit that loses a cluster is finished by itself.
    """
    model = DeterministicKMeans(max(counts), seed)
    first = model._init(pts, key, cols)
    unit = 10 ** model.scale
    numbers = pts.select(*[F.col(c).cast("double").alias(c) for c in cols], *[(F.col(c) * unit).cast("bigint").alias(f"{c}_n") for c in cols])
    sums = [f"s{i}" for i in range(len(cols))]
    current, found, seen = {k: first[:k] for k in counts}, {}, set()
    while current:
        parts = numbers.mapInArrow(_partial_sums(current, len(cols)), ", ".join(f"{c} bigint" for c in ["k", "c", "n", *sums]))
        rows = parts.groupBy("k", "c").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *sums]]).where("n > 0").collect()
        means = {(r["k"], r["c"]): [float(r[c].scaleb(-model.scale) / r["n"]) for c in sums] for r in rows}
        for k, centres in list(current.items()):
            new = [means.get((k, c)) for c in range(k)]
            state = (k, str(new))
            if new == centres:
                found[k] = current.pop(k)
            elif None in new or state in seen:
                current.pop(k)
                found[k] = DeterministicKMeans(k, seed).fit(pts, key, cols).centres
            else:
                current[k] = new
            seen.add(state)
    return found
