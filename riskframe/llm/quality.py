"""Document quality from preference pairs (Bradley-Terry model).

A document's worth is a weighted sum of figures of its text. The weights are
those under which good documents win against bad ones with the greatest
likelihood: logistic loss on the differences of the two documents' figures.

Every labelled document takes part. They are spread over blocks that hold both
classes; documents meet within a block, and each step of the fit adds up sums
over all blocks, of which only the totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.text import NOT_SPACE, slices, word_hashes, word_limits
from riskframe.operators.ranking import running_totals
from riskframe.session import ensure_checkpoint_dir

#: Characters whose share of the text is a figure each, and the share of upper case among letters.
SHARES = ["!", "?", "|", "*$#%&", ".,", "0123456789", "\n", "<>{}[]=\\/_"]
N_FIGURES = len(SHARES) + 8
#: Documents that meet in one block, about.
BLOCK_ROWS = 20_000


def text_figures(column: pa.Array) -> np.ndarray:
    """Figures of each text (rows x N_FIGURES), each about 0 to 1."""
    out = []
    for _, n, data, rows in slices(column):
        starts, ends, counts = word_limits(data, rows, NOT_SPACE)
        words = word_hashes(data, starts, ends)
        sizes, n_words = np.maximum(np.diff(rows), 1), np.maximum(np.diff(counts), 1)

        bytes_of = np.bincount(np.repeat(np.arange(n) * 256, np.diff(rows)) + data, minlength=n * 256).reshape(n, 256)
        share_of = lambda chars: bytes_of[:, list(chars.encode())].sum(1)
        upper, lower = bytes_of[:, 0x41:0x5B].sum(1), bytes_of[:, 0x61:0x7B].sum(1)
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[counts])
        repeated = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
        marked = np.isin(data[ends - 1], list(b"!*$#%&|?=;:")) if len(words) else repeated
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(counts[:-1], counts[1:], strict=True)])
        figures = [share_of(s) / sizes for s in SHARES]
        figures += [upper / np.maximum(upper + lower, 1), per_text(repeated) / n_words,
                    per_text(marked) / n_words, distinct / n_words, np.log1p(np.diff(counts)) / 10,
                    np.minimum(sizes / n_words / 20, 2), (np.diff(counts) == 0) * 1.0, np.log(distinct + 1.0) / np.log(n_words + 1.0)]
        out.append(np.stack(figures, 1))
    return np.concatenate([*out, np.zeros((0, N_FIGURES))])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _figures(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_figures(texts)), pa.list_(pa.float64()))


def figures_of(text: Column) -> Column:
    """Figures of every whole text; null is an empty text."""
    return _figures(F.coalesce(text.cast("string"), F.lit("")))


def _blocks(rows: DataFrame, classes: dict[int, int]) -> DataFrame:
    """Rows of (figures, label, n) as arrays of about BLOCK_ROWS. A class too rare for all blocks is
    in several of them; `own` marks one place of each row."""
    n_blocks = -(-sum(classes.values()) // BLOCK_ROWS)
    places = lambda label: F.lit(min(n_blocks, -(-32 * n_blocks // classes[label])) if n_blocks > 1 else 1)
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, places(1)).otherwise(places(0)) - 1))
    placed = rows.select("*", copies.alias("copy"))
    block = F.pmod(F.xxhash64("figures") + F.col("copy"), F.lit(n_blocks))
    row = F.struct("label", "figures", "n", (F.col("copy") == 0).alias("own"))
    return placed.groupBy(block.alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows")).select("rows")


def _total(blocks: DataFrame, sums: Callable[..., np.ndarray]) -> np.ndarray:
    """The total over all blocks of sums(figures, labels, counts, own)."""
    def run(batches):
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                label, figures, n, own = block.values.flatten()
                x = figures.flatten().to_numpy().reshape(-1, N_FIGURES)
                total = total + sums(x, label.to_numpy(), n.to_numpy().astype(float), own.to_numpy(zero_copy_only=False))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])
    return np.sum([r.sums for r in blocks.mapInArrow(run, "sums array<double>").collect()], axis=0)


def _pairs(n_rare: int, n_common: int, opponents: int) -> tuple[np.ndarray, np.ndarray]:
    """Who meets whom: each of the rarer class at least `opponents` others, each of the other class at least one."""
    rng = np.random.default_rng(0)
    n = max(n_rare * opponents, n_common) if n_rare else 0
    rounds = [rng.permutation(n_common) for _ in range(-(-n // max(n_common, 1)))]
    return np.resize(rng.permutation(n_rare), n), np.concatenate([np.zeros(0, int), *rounds])[:n]


def _differences(x: np.ndarray, y: np.ndarray, n: np.ndarray, opponents: int) -> tuple[np.ndarray, np.ndarray]:
    """Figures of the good less those of the bad document of each pair in a block, and how often the pair occurs.

    Rows that occur n times stand for n documents; only in blocks with very many copies does one stand for several."""
    places = np.ceil(n * min(1, 2 * BLOCK_ROWS / n.sum())).astype(int)
    x, y, n = (np.repeat(a, places, axis=0) for a in (x, y, n / places))
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if len(bad) <= len(good):
        b, g = _pairs(len(bad), len(good), opponents)
    else:
        g, b = _pairs(len(good), len(bad), opponents)
    return x[good[g]] - x[bad[b]], n[good[g]] * n[bad[b]]


def _logistic_sums(x: np.ndarray, y: np.ndarray | float, n: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Slope and curvature of the logistic loss at w, in one array."""
    p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
    return np.column_stack([x.T @ (n * (p - y)), (x * (n * p * (1 - p))[:, None]).T @ x])


def fit_logistic(sums_at: Callable[[np.ndarray], np.ndarray], size: int, penalty: float) -> np.ndarray:
    """Weights of the least penalised logistic loss, by Newton's method, from its slope and curvature at given weights."""
    w = np.zeros(size)
    for _ in range(50):
        sums = sums_at(w).reshape(size, size + 1)
        step = np.linalg.solve(sums[:, 1:] + penalty * np.eye(size), sums[:, 0] + penalty * w)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass
class QualityModel:
    """The chance of being good is logistic in weights . figures + offset, the document's worth."""

    weights: np.ndarray
    offset: float
    fitted_on: DataFrame | None = None  # figures, label and number of the documents it was fitted on, if of both classes

    def worth(self, figures: Column) -> Column:
        terms = F.zip_with(figures, F.array(*map(F.lit, self.weights.tolist())), lambda a, b: a * b)
        return F.aggregate(terms, F.lit(self.offset), lambda a, b: a + b)

    def score(self, figures: Column) -> Column:
        """Chance that the document is good."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.worth(figures)))

    def threshold(self, lost: float) -> float:
        """The score that a share `lost` of the good documents falls below (a quantile of their scores).

        If nearly all bad documents lie further down, it is the middle of the gap
        between the two, so that unseen good documents stay when few are labelled.
        0, which loses nothing, if the model saw only one class."""
        if self.fitted_on is None:
            return 0.0
        worths = self.fitted_on.groupBy("label", self.worth(F.col("figures")).alias("worth")).agg(F.sum("n").alias("n"))
        ranked = running_totals(worths, ["label"], ["worth"], ["n"])
        last = {r.label: r.n - 1 for r in self.fitted_on.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        place = F.when(F.col("label") == 1, int(np.floor(lost * last[1]))).otherwise(int(np.ceil((1 - lost) * last[0])))
        at = {r.label: r.worth for r in ranked.filter((F.col("cum_n") > place) & (F.col("cum_n") - F.col("n") <= place)).collect()}
        return float(1 / (1 + np.exp(-np.clip(min(at[1], (at[1] + at[0]) / 2), -500, 500))))


def fit_quality(labelled: DataFrame, opponents: int = 10) -> QualityModel:
    """Fit on all rows of (figures, label 0/1).

    Every document of the rarer class is paired with `opponents` of the other or
    more, so that each of those is in a pair too. Rows with null labels take no
    part. With one class only, every score is its share.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = (labelled.filter("label IN (0, 1) AND figures IS NOT NULL").groupBy(F.col("label").cast("int").alias("label"), "figures")
            .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    classes = {r.label: (r.rows, r.n) for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")).collect()}
    if len(classes) < 2:
        n_good, n = classes.get(1, (0, 0))[1], sum(n for _, n in classes.values())
        share = (n_good + 1) / (n + 2)
        return QualityModel(np.zeros(N_FIGURES), float(np.log(share / (1 - share))))
    blocks = _blocks(rows, {label: found for label, (found, _) in classes.items()}).checkpoint()

    def pair_sums(w):
        def sums(x, y, n, own):
            differences, times = _differences(x, y, n, opponents)
            return _logistic_sums(differences, 1.0, times, w)
        return _total(blocks, sums)

    weights = fit_logistic(pair_sums, N_FIGURES, penalty=0.01)
    n_all = sum(n for _, n in classes.values())
    centre = float(_total(blocks, lambda x, y, n, own: np.array([(n * own) @ (x @ weights)]))[0]) / n_all
    spread = float(_total(blocks, lambda x, y, n, own: np.array([(n * own) @ (x @ weights - centre) ** 2]))[0]) / n_all
    scale = max(np.sqrt(spread), 1e-9)

    def chance_sums(w):
        def sums(x, y, n, own):
            return _logistic_sums(np.column_stack([(x @ weights - centre) / scale, np.ones(len(x))]), y, n * own, w)
        return _total(blocks, sums)

    slope, offset = fit_logistic(chance_sums, 2, penalty=0.01)
    return QualityModel(weights * slope / scale, float(offset - slope * centre / scale), rows)
