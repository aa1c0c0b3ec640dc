"""Artists that listeners may like, from what others with the same taste heard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.common import with_global_position
from churnlens.operators.journeys import written


#: Artists of listeners that a task holds at once while it counts pairs, and pairs that it hands on at once.
HELD, HANDED_ON = 4_000_000, 1_000_000


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def common_listeners(artists: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows (a, b, both) for each artist a: the larger b that share listeners with it, and how many.

    ``artists`` holds each listener's artists in ascending order, one listener
    after the other; ``ends`` tells where each listener's end.
    """
    names, codes = np.unique(artists, return_inverse=True)
    end = np.repeat(ends, np.diff(ends, prepend=0))
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(names) + 1))
    for a in range(len(names)):
        begin = order[bounds[a]:bounds[a + 1]] + 1
        sizes = end[begin - 1] - begin
        skipped = np.cumsum(sizes) - sizes
        others = codes[np.repeat(begin - skipped, sizes) + np.arange(sizes.sum())]
        if len(others) * 8 < len(names):
            b, both = np.unique(others, return_counts=True)
        else:
            counts = np.bincount(others)
            b = np.flatnonzero(counts)
            both = counts[b]
        yield np.full(len(b), names[a]), names[b], both


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of artists in rows (artists), a part of the listeners at a time."""
    def counted(lists: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([x.value_lengths().to_numpy() for x in lists])
        found, rows = [], 0
        for part in common_listeners(np.concatenate([x.flatten().to_numpy() for x in lists]), np.cumsum(sizes, dtype=np.int64)):
            found.append(part)
            rows += len(part[0])
            if rows >= HANDED_ON:
                yield pa.record_batch([np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)], names=["a", "b", "both"])
                found, rows = [], 0
        if rows:
            yield pa.record_batch([np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)], names=["a", "b", "both"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(batch.column(0).flatten())
        if size >= HELD:
            yield from counted(held)
            held, size = [], 0
    if size:
        yield from counted(held)


def similar_artists(heard: DataFrame, nearest: int = 20) -> DataFrame:
    """Rows (artist, other): the artists that share most of their listeners with each artist.

    ``heard`` has distinct rows (user_id, artist, listeners), artists as
    numbers. Similarity is the share of users who heard both among those who heard
    either; ties go to the smaller number. Each task counts the pairs of its
    listeners before they are shuffled, so it hands on the catalogue's pairs at
    most, however many listeners it has.
    """
    # Few bytes make many pairs here, so listeners are dealt to all tasks and not merged by size.
    lists = heard.repartition(_tasks(heard.sparkSession), "user_id").groupBy("user_id") \
        .agg(F.sort_array(F.collect_list("artist")).alias("artists")).select("artists")
    fans = heard.select("artist", "listeners").distinct()
    # A part's counts have no pair twice, so summing them before the shuffle would only fill memory.
    counts = lists.mapInArrow(_pair_counts, "a long, b long, both long").repartition(_tasks(heard.sparkSession), "a")
    pairs = counts.groupBy("a", "b").agg(F.sum("both").alias("both")) \
        .join(fans.toDF("a", "a_users"), "a").join(fans.toDF("b", "b_users"), "b") \
        .withColumn("similarity", F.col("both") / (F.col("a_users") + F.col("b_users") - F.col("both")))
    sides = pairs.select("similarity", F.explode(F.array(
        F.struct(F.col("a").alias("artist"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("artist"), F.col("a").alias("other")))).alias("x")).select("x.*", "similarity")
    best = Window.partitionBy("artist").orderBy(F.desc("similarity"), "other")
    return sides.withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest).select("artist", "other")


def recommend_artists(heard: DataFrame, offers: int = 10, nearest: int = 20) -> DataFrame:
    """Rows (user_id, rank, artist, votes): artists that a user has not heard, but that are close to most they have.

    ``heard`` has distinct rows (user_id, artist). Each heard artist votes for the
    ``nearest`` ones that share most of its listeners. Ties go to the smaller
    name. Users whose artists nobody else combines with others get no rows, and
    rows without a user id tell nothing about what their user has heard.
    """
    heard = written(heard, "heard_artists")
    # Numbers in the order of names keep ties right and pairs small.
    names = with_global_position(heard.groupBy("artist").agg(F.count("*").alias("listeners")), [F.col("artist")], "number")
    known = written(heard.join(names, "artist").select("user_id", F.col("number").alias("artist"), "listeners"), "heard_numbers")
    near = written(similar_artists(known, nearest), "similar_artists")
    lists = near.groupBy("artist").agg(F.collect_list("other").alias("others"))
    # Votes are many more than heard artists, so they are formed only where a user's artists have met.
    votes = known.select("user_id", "artist").join(lists, "artist").repartition(_tasks(heard.sparkSession), "user_id") \
        .select("user_id", F.posexplode(F.concat(F.array("artist"), "others")).alias("place", "artist")) \
        .where("place > 0 or user_id is not null") \
        .groupBy("user_id", "artist").agg(F.count("*").alias("votes"), F.min("place").alias("place")) \
        .where("place > 0")  # a heard artist is first in its own list
    best = Window.partitionBy("user_id").orderBy(F.desc("votes"), "artist")
    return votes.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers) \
        .join(names.select(F.col("number").alias("artist"), F.col("artist").alias("name")), "artist") \
        .select("user_id", "rank", F.col("name").alias("artist"), "votes")
