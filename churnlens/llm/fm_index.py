"""Benchmark decontamination with an FM-index over every shard of the corpus.

Each task cuts its documents into shards of a bounded size and indexes a
shard's words once: suffixes are sorted, the Burrows-Wheeler transform goes
into a wavelet matrix that answers rank queries, and every few suffix positions
are kept. Benchmark phrases are then found by backward search, all phrases at
once, and their places by walking to the next kept position. Overlapping places
merge into the spans of words to remove. No document text is shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import row_slices, run_folder, saved

#: Bytes of text that are indexed together.
SHARD_BYTES = 4 << 20
#: One in so many text positions is kept for locating.
SAMPLED = 16
#: Phrases that are searched for together, and occurrences that are located together.
SOUGHT, LOCATED = 1 << 16, 1 << 18
#: The symbols that end a shard and that stand before each of its texts; words follow.
END, BEFORE_TEXT = range(2)
#: Benchmark text that one pass over the corpus searches for.
PASS_BYTES = 16 << 20

#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII letters, blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
                   b + 32 if chr(b).isupper() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_ = symbols[order]
    fresh = np.r_[True, sorted_[1:] != sorted_[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slot = np.arange(n)
    group = np.maximum.accumulate(np.where(fresh, slot, 0))
    rank[order] = group
    open_ = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))  # places of suffixes with equals
    length = 1
    while len(open_):
        at = order[open_]
        key = group[open_] * (n + 2) + rank[np.minimum(at + length, n)] + 1
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[open_] = at
        fresh = np.r_[True, key[1:] != key[:-1]]
        group[open_] = np.maximum.accumulate(np.where(fresh, open_, 0))
        rank[at] = group[open_]
        open_ = open_[~(fresh & np.r_[fresh[1:], True])]
        length *= 2
    return order


class BitRank:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        part = self.words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(part)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class FmIndex:
    """Backward search and locating over the symbols of some texts.

    Each text has ``BEFORE_TEXT`` before it, and the sequence closes with its only ``END``.
    """

    def __init__(self, symbols: np.ndarray, size: int):
        order = suffix_order(symbols)
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=size))]
        kept = (order % SAMPLED == 0) | (symbols[order] == BEFORE_TEXT)  # so no walk leaves its text
        self.kept, self.places = BitRank(kept), order[kept]
        left = symbols[order - 1].astype(np.int32)  # the transform; END stands left of the first suffix
        self.levels = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (left >> shift) & 1 == 1
            self.levels.append((shift, BitRank(bits), int(len(bits) - np.count_nonzero(bits))))
            left = np.concatenate([left[~bits], left[bits]])

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol stands before each end."""
        at = np.concatenate([np.zeros_like(symbol), *ends])
        wanted = np.tile(symbol, len(ends) + 1)
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((wanted >> shift) & 1 == 1, zeros + ones, at - ones)
        start, *found = np.split(at, len(ends) + 1)
        return [x - start for x in found]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows of phrases that occur, with their ranges of sorted suffixes."""
        row = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for column in phrases.T[::-1]:
            symbol = column[row]
            low, high = (self.first[symbol] + x for x in self.rank(symbol, low, high))
            row, low, high = (x[low < high] for x in (row, low, high))
        return row, low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """The text positions of sorted suffixes, by steps to the left until a kept one."""
        place, waiting, steps = np.empty(len(suffix), np.int64), np.arange(len(suffix)), 0
        while len(waiting):
            known = self.kept.get(suffix)
            place[waiting[known]] = self.places[self.kept.ones(suffix[known])] + steps
            waiting, at = waiting[~known], suffix[~known]
            symbol = np.zeros(len(at), np.int64)
            for shift, bits, zeros in self.levels:
                one, ones = bits.get(at), bits.ones(at)
                symbol |= one.astype(np.int64) << shift
                at = np.where(one, zeros + ones, at - ones)
            start = np.zeros(len(at), np.int64)
            for shift, bits, zeros in self.levels:
                ones = bits.ones(start)
                start = np.where((symbol >> shift) & 1 == 1, zeros + ones, start - ones)
            suffix, steps = self.first[symbol] + at - start, steps + 1
        return place


@dataclass(frozen=True)
class Phrases:
    """What to search for: benchmark items as numbers of their distinct words.

    ``runs`` has, by phrase length, the word numbers of some items with -1 after
    each item, and the item that each number belongs to. Every run of that many
    numbers within an item is a phrase.
    """
    words: list[bytes]
    items: list[str | None]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]


def phrases_of(items: Iterable[tuple[str | None, bytes | None]], window: int) -> Phrases:
    """The phrases of some items: each run of ``window`` words, or all words of an item that has fewer."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    names, runs = [], defaultdict(lambda: (array("i"), array("i")))
    for item, text in items:
        if own := words(text):
            run, owner = runs[min(window, len(own))]
            run.extend(map(numbers.__getitem__, own))
            run.append(-1)
            owner.extend([len(names)] * (len(own) + 1))
            names.append(item)
    return Phrases(list(numbers), names, {size: (np.array(x), np.array(y)) for size, (x, y) in runs.items()})


def _marked_shard(texts: list[bytes | None], phrases: Phrases) -> Iterator[tuple[int, list, list]]:
    """For each text its number of words, merged hit spans and the items found."""
    ids: dict[bytes, int] = defaultdict(count(BEFORE_TEXT + 1).__next__)
    split = [words(x) for x in texts]
    lengths = np.array([len(x) for x in split])
    starts = np.cumsum(lengths + 1) - lengths
    symbols = np.full(int(starts[-1] + lengths[-1]) + 1, BEFORE_TEXT, np.int64)
    symbols[-1] = END
    for start, own in zip(starts, split, strict=True):
        symbols[start:start + len(own)] = np.fromiter(map(ids.__getitem__, own), np.int64, len(own))
    del split
    index = FmIndex(symbols, BEFORE_TEXT + 1 + len(ids))
    edges = np.zeros(len(symbols) + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    here = np.fromiter((ids.get(w, -1) for w in phrases.words), np.int64, len(phrases.words))
    for size, (run, owner) in phrases.runs.items():
        run = np.where(run >= 0, here[run], -1)
        unknown = np.r_[0, np.cumsum(run < 0)]
        begins = np.flatnonzero(unknown[size:] == unknown[:-size])  # phrases whose words all stand in this shard
        for some in np.split(begins, range(SOUGHT, len(begins), SOUGHT)):
            row, low, high = index.search(run[some[:, None] + np.arange(size)])
            ends = np.cumsum(high - low)
            for start in range(0, int(ends[-1]) if len(ends) else 0, LOCATED):
                number = np.arange(start, min(int(ends[-1]), start + LOCATED))
                which = np.searchsorted(ends, number, "right")
                at = index.locate(high[which] - ends[which] + number)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size, -1)
                doc = np.searchsorted(starts, at, "right") - 1
                for pair in np.unique(doc * len(phrases.items) + owner[some[row[which]]]).tolist():
                    if (item := phrases.items[pair % len(phrases.items)]) is not None:
                        items[pair // len(phrases.items)].add(item)
    hit = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False]))  # starts and ends in turn
    owner = np.searchsorted(starts, turns[::2], "right") - 1
    spans: dict[int, list] = defaultdict(list)
    for doc, a, b in zip(owner.tolist(), turns[::2].tolist(), turns[1::2].tolist(), strict=True):
        spans[doc].append({"start": a - int(starts[doc]), "end": b - int(starts[doc])})
    for doc, n in enumerate(lengths.tolist()):
        yield n, spans.get(doc, []), sorted(items.get(doc, ()))


FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def _one_pass(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """The hits in ``text``, the last column, which they replace; other columns stay."""
    known = docs.sparkSession.sparkContext.broadcast(phrases)
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
    kept = docs.drop("text")
    names = [*kept.columns, "n_words", "spans", "items"]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, len(names) - 3, SHARD_BYTES):
            *others, texts = batch.columns
            found = zip(*_marked_shard(texts.to_pylist(), known.value), strict=True)
            yield pa.record_batch([*others, *map(pa.array, found, kinds)], names=names)

    return docs.mapInArrow(marked, ", ".join([*(f"{x} {kind}" for x, kind in kept.dtypes), FOUND]))


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's items with a text, in parts that one pass can search for."""
    items = benchmark.where("text is not null") \
        .select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return [items.where(part == k) for k in range(passes)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows (doc_id, n_words, spans, items): where benchmark phrases stand in each document.

    A phrase is any run of ``window`` words of an item, or the whole item if it
    has fewer. ``spans`` are merged ranges of word numbers, from 0, end
    exclusive. ``items`` are the ids, as sorted strings, of items with a phrase
    in the document; items without an id add to the spans alone. Null and empty
    texts have no words and no hits; items without words are never found;
    repeated items count once.

    The phrases of one pass are sent to all tasks, so a pass takes about
    ``PASS_BYTES`` of benchmark text; a larger benchmark takes several passes,
    whose spans are merged. Either way each document row gives one row, also
    where ids repeat or are missing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = _parts(benchmark)
    passes = len(parts)
    if passes > 1:
        docs = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    found = [_one_pass(docs, phrases_of(map(tuple, x.toLocalIterator()), window)) for x in parts]
    if passes == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    merged = F.expr("""aggregate(array_sort(flatten(collect_set(spans))),
        cast(array() as array<struct<start: bigint, end: bigint>>),
        (done, x) -> case when size(done) > 0 and element_at(done, -1).end >= x.start
            then concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                        'end', greatest(element_at(done, -1).end, x.end))))
            else concat(done, array(x)) end)""")
    # Equal rows have equal hits, so a set keeps one list for each pass, however often a row repeats.
    return every.groupBy("doc_id", "text_sha256").agg(
        F.first("n_words").alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / passes).cast("long").alias("copies")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))) \
        .select("doc_id", "n_words", "spans", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, those inside benchmark phrases, and the items found.

    ``items_sha256`` is the hash of the sorted item ids joined by commas;
    ``contaminated`` is true if any word is hit.
    """
    hits = benchmark_hits(docs, benchmark, window)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, less those that hold a benchmark phrase.

    The task that finds a phrase drops the document, so each row is judged by its
    own text, whatever its id, and no text is shuffled.
    """
    text = docs.columns.index("text")

    def cleaned(rows: DataFrame, part: DataFrame) -> DataFrame:
        known = docs.sparkSession.sparkContext.broadcast(phrases_of(map(tuple, part.toLocalIterator()), window))

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_slices(batches, text, SHARD_BYTES):
                found = _marked_shard(batch.column(text).cast(pa.binary()).to_pylist(), known.value)
                yield batch.filter(pa.array([not spans for _, spans, _ in found]))

        return rows.mapInArrow(clean, docs.schema)

    *first, last = _parts(benchmark)
    folder = run_folder(docs.sparkSession, "decontamination")
    for k, part in enumerate(first):  # written in between, so only one pass's phrases are in memory
        docs = saved(cleaned(docs, part), folder, f"pass-{k}")
    return cleaned(docs, last)
