"""Spelling variants of a corpus's words, found with a bidirectional FM-index.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Cut a word in halves: a near word keeps one of them as it is. So each
word is dealt to the shards of its halves, as itself and with the halves that its
near words may have, and all near words meet in a shard. No pair is written out:
a word's shards report how many near words it has and which is the most frequent.

A shard joins its words with delimiters and indexes the text and its reverse. A
match is an interval of sorted suffixes in both, so it can grow on either side.
One search starts at a word's beginning, matches the first half exactly and goes
on across the second half with one error; the other search mirrors it. A match
between two delimiters is a word, and its suffix rank is the word's number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import row_slices, run_folder, saved, tasks
from churnlens.llm.fm_index import BitRank, suffix_order

#: A word is a run of Latin letters, here in UTF-8: A-Z, a-z and U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Different words that a task counts before it passes them on.
COUNTED = 300_000
#: Words that are indexed together; shards of a half with more are split.
INDEXED = 40_000
#: Words that are searched for together.
SOUGHT = 10_000
#: The symbols that end a text and stand between its words; letters follow.
END, BETWEEN = range(2)


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, n): how often each word stands in the texts, with A-Z in lower case."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        rows = lambda: pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                       names=["word", "n"])
        for batch in row_slices(batches, 0, 4 << 20):
            for text in batch.column(0).to_pylist():
                found.update(WORD.findall((text or b"").lower()))
            if len(found) > COUNTED:
                yield rows()
                found.clear()
        yield rows()

    return docs.select(F.col("text").cast("binary")).mapInArrow(counted, "word binary, n long") \
        .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


class Ranks:
    """The symbol left of each sorted suffix, in a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, size: int):
        left = symbols[suffix_order(symbols) - 1].astype(np.uint32)
        self.levels = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (left >> shift) & 1 == 1
            self.levels.append((shift, BitRank(bits), len(bits) - int(np.count_nonzero(bits))))
            left = np.concatenate([left[~bits], left[bits]])
        # The matrix ends with the symbols in an order of its own; suffixes are in the symbols' order.
        first = np.cumsum(np.bincount(symbols, minlength=size)) - np.bincount(symbols, minlength=size)
        own = np.r_[0, np.flatnonzero(np.diff(left.astype(np.int64))) + 1]
        self.shift = np.zeros(size, np.int64)
        self.shift[left[own]] = first[left[own]] - own

    def grow(self, symbol: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals with one symbol more on the left: low end, width, and how many suffixes had smaller symbols there."""
        high, less = low + width, np.zeros_like(low)
        for shift, bits, zeros in self.levels:
            a, b = bits.ones(low), bits.ones(high)
            one = (symbol >> shift) & 1 == 1
            less += np.where(one, high - low - b + a, 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return low + self.shift[symbol], high - low, less

    def grow_all(self, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for every symbol that stands there: rows of interval, symbol, low end, width, smaller ones."""
        row, high, less, symbol = np.arange(len(low)), low + width, np.zeros_like(low), np.zeros_like(low)
        for shift, bits, zeros in self.levels:
            a, b = bits.ones(low), bits.ones(high)
            with_zero, with_one = np.flatnonzero(high - low > b - a), np.flatnonzero(b > a)
            less = np.r_[less[with_zero], (less + high - low - b + a)[with_one]]
            low, high = (np.r_[(x - y)[with_zero], zeros + y[with_one]] for x, y in ((low, a), (high, b)))
            symbol = np.r_[symbol[with_zero], symbol[with_one] | 1 << shift]
            row = np.r_[row[with_zero], row[with_one]]
        return row, symbol, low + self.shift[symbol], high - low, less


class WordIndex:
    """A bidirectional FM-index over distinct words, which are numbered as they are sorted by code points."""

    def __init__(self, words: list[str]):
        self.letters, symbols = np.unique(self._codes(words), return_inverse=True)
        text, _, _ = self._joined(words, symbols + BETWEEN + 1)
        size = len(self.letters) + BETWEEN + 2  # one more for letters that no word has
        #: Matches grow to the left by the ranks of the text, and to the right by those of its reverse.
        self.ranks = [Ranks(np.r_[x, END], size) for x in (text, text[::-1])]
        self.all = len(words) + 1

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    @staticmethod
    def _joined(words: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with a delimiter before and after each, and where each starts and how long it is."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.full(len(symbols) + len(words) + 1, BETWEEN, np.int64)
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(words)) + 1, lengths)] = symbols
        return text, np.cumsum(lengths + 1) - lengths, lengths

    def near(self, words: list[str], right: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, number of an indexed word) that are one error apart, each once.

        Searches to the right find words with the same first half, which is the
        shorter one of an odd word; searches to the left find all others.
        """
        codes = self._codes(words)
        at = np.minimum(np.searchsorted(self.letters, codes), max(0, len(self.letters) - 1))
        known = self.letters[at] == codes if len(self.letters) else np.zeros(len(codes), bool)
        text, starts, lengths = self._joined(words, np.where(known, at, len(self.letters)) + BETWEEN + 1)
        first = lengths // 2
        same_first = self._same(text, starts, 1, first)
        if right:
            row, number = self._with_error(text, starts, 1, first, lengths, *same_first)
        else:
            ends, second = starts + lengths - 1, lengths - first
            row, number = self._with_error(text, ends, -1, second, lengths, *self._same(text, ends, -1, second))
            low, width = same_first[0][row], same_first[2][row]
            other = (number < low) | (number >= low + width)
            row, number = row[other], number[other]
        pairs = np.unique(row * (self.all + 2) + number)  # an error can have several places, as in "leter"
        return pairs // (self.all + 2), pairs % (self.all + 2) - 2  # the end and the last delimiter are no words

    def _same(self, text: np.ndarray, begin: np.ndarray, step: int, letters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Match a delimiter and some letters: the interval's low ends in the text and in its reverse, and its width."""
        lows = np.ones((2, len(begin)), np.int64)
        width = np.full(len(begin), self.all)
        for k in range(int(letters.max(initial=0))):
            on = np.flatnonzero((k < letters) & (width > 0))
            own = int(step > 0)
            lows[own, on], width[on], less = self.ranks[own].grow(text[begin[on] + k * step], lows[own, on], width[on])
            lows[1 - own, on] += less
        return lows[0], lows[1], width

    def _with_error(self, text, begin, step, done, lengths, low, reverse_low, width) -> tuple[np.ndarray, np.ndarray]:
        """Go on from matches of ``done`` letters to whole words with one error; returns words and suffix ranks."""
        own = int(step > 0)
        grow, grow_all = self.ranks[own].grow, self.ranks[own].grow_all
        # Rows: word, letters done, low end where matches grow, low end in the other text, width.
        exact = np.stack([np.arange(len(begin)), done, *((reverse_low, low) if own else (low, reverse_low)), width])
        exact = exact[:, width > 0]
        wrong, found = exact[:, :0], []
        while exact.size or wrong.size:
            more = exact[1] < lengths[exact[0]]
            skipped = exact[:, more] + np.array([[0], [1], [0], [0], [0]])
            row, symbol, at, wide, less = grow_all(exact[2], exact[4])
            grown = np.stack([exact[0][row], exact[1][row], at, exact[3][row] + less, wide])
            same = symbol == text[begin[grown[0]] + grown[1] * step]
            letter, more = symbol > BETWEEN, more[row]
            onward = grown + np.array([[0], [1], [0], [0], [0]])
            wrong = np.concatenate([wrong, skipped, grown[:, letter], onward[:, letter & more & ~same]], axis=1)
            exact = onward[:, letter & more & same]
            # After its error a word must match up to and with the next delimiter.
            at, wide, less = grow(text[begin[wrong[0]] + wrong[1] * step], wrong[2], wrong[4])
            whole = wrong[1] == lengths[wrong[0]]
            wrong = np.stack([wrong[0], wrong[1] + 1, at, wrong[3] + less, wide])
            ended = wrong[:, whole & (wide > 0)]
            found.append(np.stack([ended[0], ended[3 if own else 2]]))
            wrong = wrong[:, ~whole & (wide > 0)]
        return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 2


def _near_in_shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """How many indexed words are near each word that asks, and the most frequent of them."""
    words, n, right, asks = (rows.column(x).to_pylist() for x in ("word", "n", "right", "asks"))
    counts = {w: k for w, k, asking in zip(words, n, asks, strict=True) if not asking}
    indexed = sorted(counts)
    index, counts = WordIndex(indexed), np.array([counts[w] for w in indexed], np.int64)
    for side in (True, False):
        own = [w for w, r, asking in zip(words, right, asks, strict=True) if asking and r == side]
        for start in range(0, len(own), SOUGHT):
            row, number = index.near(own[start:start + SOUGHT], side)
            order = np.lexsort((number, -counts[number], row))
            row, first, near = np.unique(row[order], return_index=True, return_counts=True)
            best = number[order][first]
            yield pa.record_batch([pa.array([own[start + i] for i in row], pa.string()), pa.array(near, pa.int64()),
                                   pa.array([indexed[i] for i in best], pa.string()), pa.array(counts[best], pa.int64())],
                                  names=["word", "n_near", "form", "form_n"])


def _near_in_shards(alone: bool):
    """Search runs of whole shards, or each shard alone."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def answered() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting)
            shards = rows.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1 if alone else ()), len(shards)]
            for start, end in zip(edges, edges[1:]):
                yield from _near_in_shard(rows.slice(start, end - start))

        for batch in filter(lambda x: x.num_rows, batches):
            shards = batch.column(0).to_numpy()
            whole = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on in the next batch
            if whole and sum(x.num_rows for x in waiting) + whole >= INDEXED:
                waiting.append(batch.slice(0, whole))
                yield from answered()
                waiting, batch = [], batch.slice(whole)
            waiting.append(batch)
        if waiting:
            yield from answered()

    return found


def _dealt(words: DataFrame) -> DataFrame:
    """Rows (shard, word, n, right, asks): words to index for the halves of any near word, and words that ask by their own."""
    length, word = F.char_length("word"), F.col("word")
    first = lambda n: F.floor(n / 2).cast("int")
    second = lambda n: n - first(n)
    rows = []
    for right, size, cut in ((True, first, lambda k: F.substring(word, F.lit(1), k)),
                             (False, second, lambda k: F.substring(word, length - k + 1, k))):
        place = lambda asks: lambda k: F.struct(F.xxhash64(F.lit(right), cut(k)).alias("shard"), F.lit(right).alias("right"),
                                                F.lit(asks).alias("asks"))
        sizes = F.array_distinct(F.array(*(size(length + i) for i in (-1, 0, 1))))
        rows += [F.transform(sizes, place(False)), F.transform(F.array(size(length)), place(True))]
    return words.select("word", "n", F.explode(F.concat(*rows)).alias("x")).select("x.shard", "word", "n", "x.right", "x.asks")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Rows (word, n_near, form, form_n) for the distinct words that have near ones; ``form`` is the most frequent.

    A half that very many words share is split: its words meet in cells, each of
    which has some of those that ask and some of those that are indexed.
    """
    dealt = _dealt(words)
    crowded = saved(dealt.where("not asks").groupBy("shard").count().where(F.col("count") > INDEXED)
                    .select("shard", F.ceil(F.col("count") / INDEXED).alias("parts")), folder, "crowded")
    deal = lambda rows: rows.repartition(tasks(words.sparkSession), "shard").sortWithinPartitions("shard")
    kind = "word string, n_near long, form string, form_n long"
    if crowded.isEmpty():
        found = deal(dealt).mapInArrow(_near_in_shards(False), kind)
    else:
        own = F.pmod(F.xxhash64("word"), F.col("parts"))
        cells = dealt.join(crowded, "shard").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}) \
            .withColumn("shard", F.when(F.col("asks"), F.xxhash64("shard", "own", "other")).otherwise(F.xxhash64("shard", "other", "own")))
        found = deal(dealt.join(crowded, "shard", "left_anti")).mapInArrow(_near_in_shards(False), kind) \
            .unionByName(deal(cells.select(dealt.columns)).mapInArrow(_near_in_shards(True), kind))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _followed(forms: DataFrame, folder: str) -> DataFrame:
    """Rows (word, root): follow forms to the last; each join doubles the steps taken."""
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       folder, f"roots-{turn}")
        roots, turn = longer.select("word", "root"), turn + 1
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, letters: int = 5, occurrences: int = 3, times: float = 2) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for every word that is long and frequent enough.

    ``n`` counts the word in all texts and ``n_near`` the words near it. Its form
    is the most frequent near word, the first by code points among equals, if that
    is at least ``times`` as frequent as the word. ``root`` is the last word that
    forms lead to, or the word itself. Null and empty texts have no words; a
    repeated row counts as often as it stands in the table.
    """
    folder = run_folder(docs.sparkSession, "spelling")
    words = saved(word_counts(docs).where((F.char_length("word") >= letters) & (F.col("n") >= occurrences)), folder, "words")
    frequent = F.col("form_n") >= times * F.col("n")
    known = saved(words.join(near_words(words, folder), "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")), folder, "near")
    roots = _followed(known.where("form is not null"), folder)
    return known.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
