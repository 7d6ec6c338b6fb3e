"""Near-duplicate documents: Hamming join of MinHash signatures, checked on whole shingle sets.

1. Every text's set of word shingles gets a signature of `chunks * width`
   MinHash values of 16 bits. Two texts of Jaccard similarity s agree at each
   place with probability s; the number of places that differ is their
   signature distance. Texts with equal sets share one signature.
2. The signature is split into chunks. If two signatures differ at no more than
   2 * chunks - 1 places, some chunk has at most one difference (pigeonhole).
   Each signature emits, for every chunk and every place in it, the chunk
   without that place; two signatures with at most one difference in a chunk
   meet in one of these keys. So every pair within that distance meets. At
   similarity 0.8, a pair fails to meet with probability 1e-5 with the defaults.
3. Texts that meet, directly or through others, form clusters of candidates.
   Each cluster's shingle sets are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.text import NOT_SPACE, mix, shingle_hashes, slices, word_hashes, word_limits
from riskframe.session import ensure_checkpoint_dir

CHUNKS = 11
WIDTH = 6
#: Largest block of one comparison task: total size of the sets, and their number.
BLOCK_SHINGLES = 2_000_000
BLOCK_TEXTS = 2_000


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a text column, the rows' distinct shingle hashes, sorted and one after another, and the rows' limits."""
    for _, n, data, rows in slices(column):
        starts, ends, counts = word_limits(data, rows, NOT_SPACE)
        hashes, limits = shingle_hashes(word_hashes(data, starts, ends), counts, words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)]
        yield np.concatenate([*sets, hashes[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit name of a set, from its sorted elements."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def _signatures(sets: np.ndarray, limits: np.ndarray, places: int) -> np.ndarray:
    """16-bit MinHash values (rows x places); all sets are non-empty."""
    out = np.empty((len(limits) - 1, places), np.uint16)
    factors = mix(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)
    for place, factor in enumerate(factors):
        least = np.minimum.reduceat((sets * factor) >> np.uint64(32), limits[:-1])
        out[:, place] = mix(least) & np.uint64(0xFFFF)
    return out


def _describe(words: int, places: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            row = 0
            for sets, limits in shingle_sets(batch.column(1), words):
                sizes = np.diff(limits)
                full = np.flatnonzero(sizes)
                signature, name = [None] * len(sizes), [None] * len(sizes)
                if len(full):
                    found = _signatures(sets, np.append(limits[full], limits[-1]), places)
                    for i, values in zip(full, found, strict=True):
                        signature[i], name[i] = values.tobytes(), set_id(sets[limits[i]:limits[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(name, pa.int64()),
                     pa.array(signature, pa.binary())], ["id", "n_shingles", "set_id", "signature"])
                row += len(sizes)
    return run


def _keys(chunks: int, width: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column(0).to_numpy()
            places = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, chunks, width).astype(np.uint64)
            for chunk in range(chunks):
                for left_out in range(width):
                    key = np.full(len(names), chunk * width + left_out + 1, np.uint64)
                    for place in range(width):
                        if place != left_out:
                            key = mix(key * np.uint64(0x10001) + places[:, chunk, place])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(names)], ["key", "set_id"])
    return run


def link_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels 0.. of the groups that pairs with 100 * shared >= percent * united connect, each named by its first set."""
    labels = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(places.max() + 1, np.int8)
    for i in range(len(sets)):
        own = places[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[places], starts, dtype=np.int64)
        present[own] = 0
        near = np.unique(labels[100 * shared >= percent * (sizes + sizes[i] - shared)])
        if len(near) > 1:
            labels[np.isin(labels, near)] = near[0]
    return labels


def _compare(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        found = {}
        for chunk in table["text"].chunks:
            for sets, limits in shingle_sets(chunk, words):
                for a, b in zip(limits[:-1], limits[1:], strict=True):
                    if b > a:
                        found.setdefault(set_id(sets[a:b]), sets[a:b])
        names = np.array(sorted(found), np.int64)
        labels = link_labels([found[n] for n in names.tolist()], percent) if len(names) else names
        linked = labels != np.arange(len(labels))
        return pa.table({"a": names[labels[linked]], "b": names[linked]})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Near-duplicate class of every document.

    Documents are linked if the sets of their `words`-word shingles (lower-cased
    A-Z, split at ASCII white space) have 100 * shared >= percent * united.
    Returns, per row of `docs`: the id, n_shingles (size of the set),
    component_id (smallest id that links reach, its own included) and kept (its
    id is component_id). A text of fewer words is one shingle; a null or empty
    text has none and is linked with nothing. Repeated rows stay, with equal
    results. A null id takes part, but names no class unless all ids of the
    class are null. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(_describe(words, CHUNKS * WIDTH),
                            f"id {kind}, n_shingles bigint, set_id bigint, signature binary").checkpoint()
    sets = (rows.filter("set_id IS NOT NULL").groupBy("set_id")
            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    keys = sets.select("set_id", "signature").mapInArrow(_keys(CHUNKS, WIDTH), "key bigint, set_id bigint")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first < last")
    meetings = keys.join(shared, "key").filter("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    clusters = connected_components(meetings.distinct())

    members = sets.drop("signature").join(clusters, F.col("set_id") == F.col("node")).checkpoint()
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    tasks = (members.join(blocks, "component")
             .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (texts.join(tasks, texts["id"].eqNullSafe(tasks["id"])).select("component", "i", "j", "text")
             .groupBy("component", "i", "j").applyInArrow(_compare(words, percent), "a bigint, b bigint"))
    classes = connected_components(links)

    named = (sets.select("set_id", "id").join(classes, F.col("set_id") == F.col("node"))
             .select("set_id", "id", "component"))
    names = named.groupBy("component").agg(F.min("id").alias("name"))
    single = sets.select("set_id", F.col("id").alias("own_name"))
    linked = named.join(names, "component").select("set_id", "name")
    found = single.join(linked, "set_id", "left").select("set_id", F.coalesce("name", "own_name").alias("name"))
    component = F.coalesce("name", "id")
    return (rows.drop("signature").join(found, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))
