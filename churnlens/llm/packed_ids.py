"""Token ids of a corpus in compact binary files, coded in 64-bit words.

A word holds a 4-bit selector and 60 bits that the selector divides among a
number of ids (Simple-8b). Ids are coded in blocks, and a directory of blocks
lets a reader decode all words of a segment at once. Ids that need more than 60
bits escape to whole words at the end of their block.

A file is a run of segments, each of which can be read alone. A segment holds,
as little-endian 64-bit numbers: the counts of documents, blocks and coded words;
the doc_id and number of ids of each document; the numbers of ids, words and
escapes of each block; then the coded words.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from churnlens.llm.common import join_path, row_slices, run_folder, saved, tasks
from churnlens.llm.storage import new_file, read_ranges

#: How many ids a word holds, and the bits of each, by selector; one more selector marks an escape.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
            (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = len(PACKINGS)
BLOCK_IDS = 1024
#: Words whose ids a tokenizing process remembers.
REMEMBERED = 500_000

#: Byte-level vocabularies write a visible byte as the character of its number, and the others from 256 up.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
#: Letters before this one are Latin.
LATIN_END = "\u0250"


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned 64-bit ids; returns the words and a directory [block] of ids, words and escapes."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK_IDS)
    counts = np.full(blocks, BLOCK_IDS)
    counts[-1:] = len(ids) - BLOCK_IDS * (blocks - 1)
    table = np.zeros((blocks, BLOCK_IDS + PACKINGS[0][0]), np.uint64)  # a block's last word may be short
    flat = np.zeros(blocks * BLOCK_IDS, np.uint64)
    flat[:len(ids)] = ids
    table[:, :BLOCK_IDS] = flat.reshape(blocks, BLOCK_IDS)
    need = np.frexp(table.astype(np.float64))[1].astype(np.uint8)  # bits, or one more for some huge ids
    # The selector at each place: the one that holds most of the ids from there on.
    selector, widest = np.full(table.shape, ESCAPE, np.uint8), need.copy()
    by_count = {n: (s, bits) for s, (n, bits) in enumerate(PACKINGS)}
    for n in range(1, PACKINGS[0][0] + 1):
        if n > 1:
            np.maximum(widest[:, :1 - n], need[:, n - 1:], out=widest[:, :1 - n])
        if n in by_count:
            s, bits = by_count[n]
            fits = widest <= bits
            if blocks > 1 and not fits[:-1, :BLOCK_IDS - n].any():  # only padding would fit
                break
            np.minimum(selector, ESCAPE - fits * np.uint8(ESCAPE - s), out=selector)
    taken = np.array([n for n, _ in PACKINGS] + [1])
    block, at = np.arange(blocks), np.zeros(blocks, np.int64)
    steps = []
    while len(block):
        chosen = selector[block, at]
        steps.append((block, at, chosen))
        at = at + taken[chosen]
        more = at < counts[block]
        block, at = block[more], at[more]
    if not steps:
        return np.empty(0, np.uint64), np.empty((0, 3), np.int64)
    step = np.repeat(np.arange(len(steps)), [len(x[0]) for x in steps])
    block, at, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    coded = np.bincount(block, minlength=blocks)
    order = np.empty(len(block), np.int64)
    order[(np.cumsum(coded) - coded)[block] + step] = np.arange(len(block))
    block, at, chosen = block[order], at[order], chosen[order]
    words, flat = chosen.astype(np.uint64) << np.uint64(60), table.ravel()
    for s, (n, bits) in enumerate(PACKINGS):
        rows = np.flatnonzero(chosen == s)
        first = block[rows] * table.shape[1] + at[rows]
        own = words[rows]
        for k in range(n if len(rows) else 0):
            own |= flat[first + k] << np.uint64(k * bits)
        words[rows] = own
    escaped = np.flatnonzero(chosen == ESCAPE)
    directory = np.stack([counts, coded,
                          np.bincount(block[escaped], minlength=blocks)], axis=1).astype(np.int64)
    if len(escaped):
        ends = np.cumsum(directory[:, 1])
        words = np.insert(words, ends[block[escaped]], table[block[escaped], at[escaped]])
    return words, directory


def decode(words: np.ndarray, directory: np.ndarray) -> np.ndarray:
    """The ids of coded words and their block directory."""
    counts, coded, escapes = directory.T
    whole = np.repeat(np.tile([False, True], len(directory)), directory[:, 1:].ravel())
    raw, words = words[whole], words[~whole]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    taken = np.array([n for n, _ in PACKINGS] + [1])[chosen]
    ends = np.cumsum(taken)
    table = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s, (n, bits) in enumerate(PACKINGS):
        rows = np.flatnonzero(chosen == s)
        for k in range(n if len(rows) else 0):
            table[ends[rows] - n + k] = (words[rows] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    table[ends[chosen == ESCAPE] - 1] = raw
    # A block's last word may hold more places than the block has ids left.
    block = np.repeat(np.arange(len(directory)), coded)
    held = np.bincount(block, taken, len(directory)).astype(np.int64)
    keep = np.repeat(np.tile([True, False], len(directory)), np.stack([counts, held - counts], axis=1).ravel())
    return table[keep]


class WordMemory(dict):
    """The ids of words as little-endian 32-bit numbers, found on first use."""

    def __init__(self, tokenizer: Tokenizer):
        self.whole = tokenizer
        self.normalize, self.model = tokenizer.normalizer.normalize_str, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if len(text) > 1 and text[-1] in ".," and text[:-1].isalpha():
            self[word] = found = self[word[:-1]] + self[word[-1:]]
            return found
        plain = text.lower() if text.isascii() else self.normalize(text)
        if plain.isalpha() and max(plain) < LATIN_END:  # one piece, so the model alone can split it
            ids = [x.id for x in self.model.tokenize(plain.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.whole.encode(text, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found


class WordTokenizer:
    """A tokenizer whose pieces never cross a space or line feed, with a memory of words.

    Most words of a corpus repeat, so each is encoded once and its ids are
    remembered; the result equals encoding the whole text at once. When the
    memory is full, the words that came last go, since common words come early.
    """

    def __init__(self, definition: str):
        self.known = WordMemory(Tokenizer.from_str(definition))

    def ids(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        found = [b"".join(map(self.known.__getitem__, (x or b"").replace(b"\n", b" ").split(b" "))) for x in texts]
        while len(self.known) > REMEMBERED:
            self.known.popitem()
        return found


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer; it lives on between tasks with what it remembers."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


SEGMENT = "part int, segment int, file string, offset long, length long, n_ids long"


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Tokenize documents in ascending doc_id order and write their ids; returns the list of segments.

    The tokenizer must not join text across a space or line feed, as word-level
    BPE does not. ``end_id`` follows each document. A null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, tokenizer = TaskContext.get().partitionId(), _tokenizer(definition.value)
        rows, offset = [], 0
        with new_file(folder, ".ids") as (name, out):
            for batch in row_slices(batches, 1, 4 << 20):
                ids = [x + end for x in tokenizer.ids(batch.column(1).to_pylist())]
                words, directory = encode(np.frombuffer(b"".join(ids), "<u4"))
                head = np.array([len(ids), len(directory), len(words)], "<i8")
                lengths = np.array([len(x) // 4 for x in ids], "<i8")
                data = b"".join(x.tobytes() for x in (head, batch.column(0).to_numpy().astype("<i8"), lengths,
                                                      directory.astype("<i8"), words.astype("<u8")))
                out.write(data)
                rows.append((part, len(rows), name, offset, len(data), int(lengths.sum())))
                offset += len(data)
        if rows:
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                  names=["part", "segment", "file", "offset", "length", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")) \
        .where("doc_id is not null").repartitionByRange(tasks(docs.sparkSession), "doc_id") \
        .sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(written, SEGMENT), folder, "segments.parquet")


def read_ids(segments: DataFrame) -> DataFrame:
    """Rows (doc_id, start, ids) from the files that a list of segments names.

    ``ids`` are the document's ids as little-endian 32-bit numbers; ``start``
    counts the ids of all documents before it.
    """
    files = segments.groupBy("part").agg(F.sum("n_ids").alias("held"))
    before = files.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    placed = segments.withColumn("within", within).join(before, "part") \
        .select("file", "offset", "length", (F.col("before") + F.col("within")).alias("start")) \
        .repartition(tasks(segments.sparkSession), "file", "offset")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, offset, length, first = (x.to_pylist() for x in batch.columns)
            ranges = read_ranges(zip(file, offset, length, strict=True))
            for start, data in zip(first, ranges, strict=True):
                n_docs, n_blocks, _ = np.frombuffer(data, "<i8", 3)
                numbers = np.frombuffer(data, "<i8", 2 * n_docs + 3 * n_blocks, 24)
                directory = numbers[2 * n_docs:].reshape(-1, 3)
                ids = decode(np.frombuffer(data, "<u8", offset=24 + numbers.nbytes), directory).astype("<u4")
                ends = np.cumsum(numbers[n_docs:2 * n_docs])
                begins = np.r_[0, ends[:-1]]
                yield pa.record_batch({"doc_id": numbers[:n_docs], "start": start + begins,
                                       "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)],
                                                       pa.binary())})

    return placed.mapInArrow(decoded, "doc_id long, start long, ids binary")


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with ``n_tokens``, the ids that each takes in packed files, with its end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("n_tokens")
    text = docs.columns.index("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in row_slices(batches, text, 4 << 20):
            ids = tokenizer.ids(batch.column(text).cast(pa.binary()).to_pylist())
            yield batch.append_column("n_tokens", pa.array([len(x) // 4 + 1 for x in ids], pa.int64()))

    return docs.mapInArrow(counted, StructType([*docs.schema, StructField("n_tokens", LongType())]))


def token_file(folder: str | None = None) -> str:
    """The word-level tokenizer in a folder, which the variable TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to files, read them back, and return where each document stands.

    Rows: doc_id; ``start``, the ids of all documents before it; ``n_tokens``,
    with the end id; ``ids_crc32`` over its ids as 32-bit numbers. A null or
    empty text has only the end id. Rows without a doc_id are left out.
    """
    spark: SparkSession = docs.sparkSession
    folder = join_path(run_folder(spark, "token-ids"), "ids")
    read = read_ids(write_ids(docs, tokenizer_file, end_id, folder))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
