"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks of rows, and each block knows the largest and the
smallest value of every component. The sum of a query's products with these
extremes bounds every score in the block. A search visits the blocks in
descending order of that bound, scores a block through its forward index (the
plain matrix of its vectors), and stops once the bound falls below the k-th
score found so far. Rows are first grouped by their nearest of a few reference
vectors, which makes the extremes of a block tight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import run_folder, saved, tasks
from churnlens.llm.storage import resolved

BLOCK_ROWS = 256
#: Vectors that are stored together, and queries that are.
SHARD_ROWS, QUERY_ROWS = 2_048, 2_048
#: Shards that one task holds at most.
TASK_SHARDS = 64
REFERENCES = 64


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite, or there are none."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids and scores [query, k] of the best rows, best first, and how many block searches it took.

    A query's own id never answers it. Missing answers have the score minus infinity.
    """
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    top, bottom = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
    order = np.argsort(-bounds, axis=1)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    scores = np.full((len(queries), k), -np.inf)
    searched, open_ = 0, np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[open_, turn]
        going = bounds[open_, block] >= scores[open_, -1]  # an equal score may still have a smaller id
        open_, block = open_[going], block[going]
        if not len(open_):
            break
        searched += len(open_)
        by = np.argsort(block, kind="stable")
        for group in np.split(by, np.flatnonzero(np.diff(block[by])) + 1):
            at, start = open_[group], starts[block[group[0]]]
            own = row_ids[start:start + BLOCK_ROWS]
            found = queries[at] @ rows[start:start + BLOCK_ROWS].T
            found[query_ids[at][:, None] == own] = -np.inf
            every = np.concatenate([scores[at], found], axis=1)
            names = np.concatenate([ids[at], np.broadcast_to(own, found.shape)], axis=1)
            best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[at], ids[at] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
    return ids, scores, searched


def _packed(vectors: DataFrame, order: list[str], rows: int, folder: str, name: str) -> DataFrame:
    """A table with one row per run of vectors of one length, ``rows`` at most: their length, ids and doubles."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(lambda x: x.num_rows, batches):
            sizes = batch.column(2).to_numpy()
            edges = [*np.flatnonzero(np.diff(sizes, prepend=-1)), batch.num_rows]
            for begin, end in zip(edges, edges[1:]):
                for start in range(begin, end, rows):
                    part = batch.slice(start, min(rows, end - start))
                    yield pa.record_batch([pa.array([sizes[start]], pa.int32()), pa.array([part.column(0).to_numpy().tobytes()]),
                                           pa.array([part.column(1).flatten().to_numpy().tobytes()])], names=["size", "ids", "vectors"])

    ranged = vectors.withColumn("size", F.size("vector")).repartitionByRange(tasks(vectors.sparkSession), "size", *order)
    return saved(ranged.sortWithinPartitions("size", *order).select("id", "vector", "size")
                 .mapInArrow(packed, "size int, ids binary, vectors binary"), folder, name)


def _unpacked(size: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, id, score): each query's k best rows, ties to the smaller id.

    Both inputs have ``id`` and ``vector``, an array of doubles. Rows with a null id
    or vector take no part, and only vectors of equal length are compared. All rows
    answer each query but the one with its id. With no queries or no rows there is no
    answer. A repeated row can answer as often as it stands in the table; a query
    that repeats an id is asked once, with the greatest of its vectors.

    Rows stay in the task that holds their shards. Queries are written as a table,
    which each task reads block by block, so nothing is sent once per shard, and a
    task passes on no more than k rows for a query.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "top-k")
    rows, asked = (x.where("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector")
                   for x in (vectors, queries))
    some: dict[int, list] = {}
    for x in rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect():
        some.setdefault(len(x.vector), []).append(x.vector)
    references = {size: np.array(own) for size, own in some.items()}

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            near = np.zeros(batch.num_rows, np.int64)
            for size in set(sizes.tolist()) & set(references):
                own, known = np.flatnonzero(sizes == size), references[size]
                values = batch.column(1).take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                near[own] = ((known ** 2).sum(axis=1) - 2 * values @ known.T).argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(near)], names=["id", "vector", "near"])

    shards = _packed(rows.mapInArrow(grouped, "id long, vector array<double>, near long"), ["near", "id"], SHARD_ROWS, folder, "shards")
    files = _packed(asked.groupBy("id").agg(F.max("vector").alias("vector")), ["id"], QUERY_ROWS, folder, "queries").inputFiles()

    def questions() -> Iterator[tuple[int, bytes, bytes]]:
        for name in files:
            system, path = resolved(name)
            with system.open_input_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=4):
                    yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for shard in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                held.setdefault(shard[0], []).append(_unpacked(*shard))
        own = {size: [np.concatenate(x) for x in zip(*parts, strict=True)] for size, parts in held.items()}
        for size, ids, values in questions() if own else ():
            if size in own:
                query_ids, q = _unpacked(size, ids, values)
                found_ids, scores, _ = search_blocks(q, query_ids, own[size][1], own[size][0], k)
                found = np.isfinite(scores)
                yield pa.record_batch({"query_id": np.repeat(query_ids, found.sum(axis=1)), "id": found_ids[found],
                                       "score": scores[found].astype(np.int64)})

    parts = max(tasks(spark), -(-shards.count() // TASK_SHARDS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return shards.repartition(parts).mapInArrow(answered, "query_id long, id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
