"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into halves, and each half goes to the
nearest of `CENTROIDS` centroids of its own. A pair of centroids is a cell. A
query visits cells in the order of the summed distance of its halves to the
pair's centroids, which a heap yields, until they hold a share `visit` of all
rows. The rows of those cells are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir

CENTROIDS = 16
#: Rows (those with the smallest hashes of their id) on which the centroids are fitted.
SAMPLE_ROWS = 20_000
#: Rows and queries of one search task.
BLOCK_ROWS = 10_000
BLOCK_QUERIES = 2_000


def k_means(x: np.ndarray, k: int, steps: int = 15) -> np.ndarray:
    """Centroids of the rows, from a fixed start; fewer if there are fewer distinct rows."""
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(steps):
        nearest = distances(x, centres).argmin(1)
        filled = np.unique(nearest)
        centres[filled] = [x[nearest == c].mean(0) for c in filled]
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def halves(x: np.ndarray) -> list[np.ndarray]:
    return [x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]]


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) in the order of first[i] + second[j]."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (first[a[step[0]]] + second[b[step[1]]], *step))


class MultiIndex:
    """Centroids of both halves and the number of rows in each cell."""

    def __init__(self, sample: np.ndarray, centroids: int = CENTROIDS):
        self.centres = [k_means(h, centroids) for h in halves(unit(sample))]
        self.shape = len(self.centres[0]), len(self.centres[1])
        self.sizes = np.zeros(self.shape[0] * self.shape[1], np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distances(h, c).argmin(1) for h, c in zip(halves(unit(vectors)), self.centres, strict=True))
        return first * self.shape[1] + second

    def visited(self, vectors: np.ndarray, rows: float) -> np.ndarray:
        """For each vector (rows) the cells (columns) to visit until they hold `rows` rows."""
        out = np.zeros((len(vectors), len(self.sizes)), bool)
        near = [distances(h, c) for h, c in zip(halves(unit(vectors)), self.centres, strict=True)]
        for i in range(len(vectors)):
            held = 0
            for a, b in cells_by_distance(near[0][i], near[1][i]):
                cell = a * self.shape[1] + b
                out[i, cell] = True
                held += self.sizes[cell]
                if held >= rows:
                    break
        return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def exact_cosine(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines whose value depends on the two vectors only, not on their place in a block."""
    return (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))


def _search(shared, k: int, visit: float, own: int):
    def run(table: pa.Table) -> pa.Table:
        index = shared.value
        is_query = np.array(table["query"].to_pylist())
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"])
        queries, query_ids = vectors[is_query], ids[is_query]
        rows, row_ids = vectors[~is_query], ids[~is_query]
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            wanted = index.visited(queries, max(visit * index.sizes.sum(), k + own))
            cell = index.cells(rows)
            order = np.argsort(cell, kind="stable")
            limits = np.searchsorted(cell[order], np.arange(len(index.sizes) + 1))
            scaled, asked = unit(rows)[order], unit(queries)
            scores = np.full((len(queries), len(rows)), -np.inf, np.float32)
            for c in np.unique(cell):
                who = np.flatnonzero(wanted[:, c])
                scores[who, limits[c]:limits[c + 1]] = asked[who] @ scaled[limits[c]:limits[c + 1]].T
            for i, name in enumerate(query_ids.tolist()):
                found = np.where(row_ids[order] == name, -np.inf, scores[i])
                last = np.partition(found, -k)[-k] if len(found) >= k else -np.inf
                near = order[np.flatnonzero((found >= last - 2e-6) & (found > -np.inf))]
                exact = exact_cosine(queries[i], rows[near])
                best = np.lexsort((row_ids[near], -exact))[:k]
                out += zip([name] * len(best), row_ids[near][best].tolist(), exact[best].tolist(), strict=True)
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "id": pa.array([x[1] for x in out], pa.int64()),
                         "score": pa.array([x[2] for x in out], pa.float64())})
    return run


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector as doubles) without null ids and without vectors that are null, empty, zero or not finite throughout."""
    vector = F.col(vector_column).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return (table.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)))


def nearest_neighbours(table: DataFrame, every: int = 50, k: int = 5, visit: float = 0.7, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The `k` nearest rows found for each query: (query_id, rank from 1, vec_id, score), score being the cosine.

    Queries are the rows whose id is divisible by `every`; candidates are all
    rows but those with the query's own id. Equal scores go to the smaller id.
    Vectors that are null, zero or hold null or non-finite values take no part.
    Rows of an id that repeats count each; all vectors have one length.
    Queries and rows meet in blocks; each block keeps k rows per query.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    rows = usable_vectors(table, id_column, vector_column).checkpoint()
    sample = rows.withColumn("order", F.xxhash64("id")).orderBy("order").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    index = MultiIndex(_matrix(sample))
    centroids = spark.sparkContext.broadcast(index)

    def count_cells(batches):
        for batch in batches:
            cells = centroids.value.cells(_matrix(batch.column(0))) if batch.num_rows else np.zeros(0, np.int64)
            found, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    counts = rows.select("vector").mapInArrow(count_cells, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    for cell, n in counts:
        index.sizes[cell] = n
    shared = spark.sparkContext.broadcast(index)
    total = int(index.sizes.sum())
    asked = rows.filter(F.col("id") % every == 0)
    row_blocks, query_blocks = -(-total // BLOCK_ROWS), max(1, -(-total // every // BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n)).cast("int")
    every_block = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = (rows.select("id", "vector", F.lit(False).alias("query"), block(row_blocks).alias("i")).withColumn("j", every_block(query_blocks))
            .union(asked.select("id", "vector", F.lit(True).alias("query"), every_block(row_blocks).alias("i")).withColumn("j", block(query_blocks))))
    own = rows.groupBy("id").count().agg(F.max("count")).first()[0]  # rows of one id, which are no candidates of their own
    found = both.groupBy("i", "j").applyInArrow(_search(shared, k, visit, own), "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
