"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Each document gets a 64-bit fingerprint: a bit is set when it is set in more
than half of the hashes of the document's word shingles. Fingerprints that
differ in few bits are linked, and linked documents form a component.

Distinct fingerprints are dealt into shards such that any two fingerprints
within the radius share at least one shard: with ``radius + 1`` bands of bits,
one band must be equal. Every shard is indexed as a BK-tree, where each child
hangs below its parent by its Hamming distance, and a search follows only the
edges within the radius. The trees travel to tasks by shuffle, not through the
driver, since the number of fingerprints grows with the corpus. A shard that
holds too many fingerprints for one task is dealt again by its remaining bits,
which loses no link. A shard reports one link per fingerprint at most, to the
smallest fingerprint it is connected with, so a group of thousands of near
copies never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import row_slices, run_folder, saved, tasks
from churnlens.llm.components import connected_components

HASH_SEED = 42
SHARD_BITS = 64
#: Hamming distances of 64-bit values need so many slots below one parent.
SLOTS = 65


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; zero if it is null or has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64) \
            .sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Rows (doc_id, fingerprint) with the fingerprint's 64 bits in a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1, 8 << 20):
            marks = [fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "fingerprint": np.array(marks, np.uint64).view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")) \
        .mapInArrow(hashed, "doc_id long, fingerprint long")


class BkForest:
    """One BK-tree for each run of equal shard keys, held in flat arrays."""

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
        self.roots = np.repeat(starts, np.diff(np.r_[starts, len(shards)]))
        waiting = np.setdiff1d(np.arange(len(shards)), starts, assume_unique=True)
        at, slots, children = self.roots[waiting], [], []
        while len(waiting):
            slot = at * SLOTS + self.distance(waiting, at)
            taken, first, which = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(waiting[first])
            at = waiting[first][which]
            rest = at != waiting
            waiting, at = waiting[rest], at[rest]
        slot, child = (np.concatenate([np.empty(0, np.int64), *x]) for x in (slots, children))
        order = np.argsort(slot)
        self.slots, self.children = slot[order], child[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[a] ^ self.values[b]).astype(np.int64)

    def neighbours(self, radius: int, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of index pairs of the same tree within the radius, each pair at least once."""
        everyone = np.arange(len(self.values))
        stack = [(everyone[i:i + most], self.roots[i:i + most]) for i in range(0, len(everyone), most)]
        while stack:
            seeker, node = stack.pop()
            gap = self.distance(seeker, node)
            near = (gap <= radius) & (seeker != node)
            yield seeker[near], node[near]
            low = np.searchsorted(self.slots, node * SLOTS + np.maximum(gap - radius, 0))
            high = np.searchsorted(self.slots, node * SLOTS + np.minimum(gap + radius, 64), "right")
            counts = high - low
            ends = np.cumsum(counts)
            start = 0
            while start < len(counts):  # children of so many nodes that a batch stays bounded
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
                n = counts[start:stop]
                if total := int(n.sum()):
                    offset = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                    stack.append((np.repeat(seeker[start:stop], n),
                                  self.children[np.repeat(low[start:stop], n) + offset]))
                start = stop


def smallest_linked(shards: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of the first value of its shard that links lead to."""
    root = np.arange(len(values))
    for a, b in BkForest(shards, values).neighbours(radius):
        while True:
            x, y = root[a], root[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links_in_shards(radius: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            root = smallest_linked(shards[:n], values[:n], radius)
            rows = np.flatnonzero(root != np.arange(n))
            return pa.record_batch({"a": values[rows].view(np.int64),
                                    "b": values[root[rows]].view(np.int64)})

        for batch in batches:
            shards = np.r_[shards, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            whole = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            if whole >= 50_000:  # the last shard may go on in the next batch
                yield found(whole)
                shards, values = shards[whole:], values[whole:]
        if len(shards):
            yield found(len(shards))

    return linked


def _dealt(marks: DataFrame, width: int, bands: int) -> DataFrame:
    """One row per band: the shard of that band's bits, and the other bits as ``rest``."""
    size = width // bands
    low = lambda bits: F.lit((1 << bits) - 1 if bits < 64 else -1)
    shards = []
    for k in range(bands):
        upper = F.shiftrightunsigned("rest", (k + 1) * size) if (k + 1) * size < 64 else F.lit(0)
        others = F.shiftleft(upper, k * size).bitwiseOR(F.col("rest").bitwiseAND(low(k * size)))
        value = F.shiftrightunsigned("rest", k * size).bitwiseAND(low(size))
        shards.append(F.struct(F.xxhash64("shard", F.lit(k), value).alias("shard"),
                               others.bitwiseAND(low(width - size)).alias("rest")))
    return marks.select("fingerprint", F.explode(F.array(*shards)).alias("x")) \
        .select("x.shard", "fingerprint", "x.rest")


def fingerprint_links(marks: DataFrame, radius: int, folder: str, shard_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    The links span the same components as all pairs within the radius would.
    ``shard_rows`` is the size from which a shard is dealt again by its other
    bits, as long as enough bits are left.
    """
    bands, width = radius + 1, SHARD_BITS - SHARD_BITS % (radius + 1)
    open_ = marks.select("fingerprint", F.lit(0).cast("long").alias("shard"),
                         F.col("fingerprint").alias("rest"))
    ready = None
    while True:
        dealt = _dealt(open_, width, bands)
        width -= width // bands
        width -= width % bands
        crowded = saved(dealt.groupBy("shard").count().where(F.col("count") > shard_rows)
                        .select("shard"), folder, f"crowded-{width}")
        done = width < 8 * bands or crowded.isEmpty()
        part = dealt if done else dealt.join(crowded, "shard", "left_anti")
        part = part.select("shard", "fingerprint")
        ready = part if ready is None else ready.unionByName(part)
        if done:
            break
        open_ = saved(dealt.join(crowded, "shard", "left_semi"), folder, f"open-{width}")
    return ready.repartition(tasks(marks.sparkSession), "shard").sortWithinPartitions("shard") \
        .mapInArrow(_links_in_shards(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every document.

    Texts are lower-cased (A-Z) and split at ASCII white space. A text with
    fewer words than a shingle counts as one shingle. Null, empty and blank
    texts have the fingerprint zero and are linked like any other. The
    fingerprint is 16 lower-case hex digits; ``component_id`` is the smallest
    doc_id that links lead to, the document's own included. Other columns of
    the input are ignored.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    marked = saved(fingerprints(docs, shingle_words), folder, "fingerprints")
    marks = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), folder, "distinct")
    members = saved(connected_components(fingerprint_links(marks, radius, folder), folder),
                    folder, "components")
    of_mark = marks.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    least = of_mark.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    known = of_mark.join(least, "root").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents, with all their columns, less all but the smallest doc_id of each component.

    Rows that repeat a doc_id and its text count once. Rows with one doc_id and
    different texts stay together if one of them has to stay.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    ids = saved(near_duplicates(docs, shingle_words, radius).groupBy("doc_id")
                .agg(F.count_if(F.col("component_id") == F.col("doc_id")).alias("first"), F.count("*").alias("n"))
                .where("first = 0 or n > 1"), folder, "decided")
    # Repeated ids are few, and a table of their own lets the planner see that.
    repeated = saved(ids.where("first > 0").select("doc_id"), folder, "repeated")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns).unionByName(again.select(docs.columns))
