"""Language identification by cross-parsing against a sample of each language.

A bounded sample of labelled text per language becomes a suffix automaton,
which accepts exactly the substrings of the sample. A text is cut greedily into
the longest phrases that the automaton accepts. Text of the same language needs
few, long phrases; the language with the fewest phrases, normalised to bits per
character, wins. Many stretches of text are parsed in step with table look-ups,
so long texts cost no more per character than short ones.
"""

from __future__ import annotations

import pickle
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import row_slices

#: The sample of a language: so many documents, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 48, 600
#: The transitions of so many letters are in a table; those of rarer ones are in a sorted list.
TABLED = 120
#: Languages whose automata are in memory together, about 7 MB each.
GROUPED = 16
#: A phrase ends at these distances at the latest, in every language alike.
STRETCH = 1024
PAD, UNSEEN, SPACE = range(3)
#: The first row of a language's automaton has no way on: a phrase ended there.
DEAD, ENDED, ROOT = 0, 0, 1


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def code_points(text: bytes | None) -> np.ndarray:
    return np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)


def suffix_automaton(symbols: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest automaton that accepts all substrings.

    Returns the transitions [state, symbol] of symbols below ``width``, and rows
    (state, symbol, next state) for the others.
    """
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], ROOT
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(ROOT)
        at = last
        while at and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at:
            there = moves[at][symbol]
            if length[there] == length[at] + 1:
                link[new] = there
            else:  # only a part of the state's strings can go on: split it
                twin = len(moves)
                moves.append(dict(moves[there]))
                length.append(length[at] + 1)
                link.append(link[there])
                link[there] = link[new] = twin
                while at and moves[at].get(symbol) == there:
                    moves[at][symbol] = twin
                    at = link[at]
        last = new
    table, others = np.zeros((len(moves), width), np.int32), []
    for state, own in enumerate(moves):
        for symbol, to in own.items():
            if symbol < width:
                table[state, symbol] = to
            else:
                others.append((state, symbol, to))
    return table, np.array(others, np.int64).reshape(-1, 3)


class LanguageParser:
    """Suffix automata of several languages over one alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        common = Counter(c for x in samples.values() for c in x.lower() if c.isalpha()).most_common()
        self.alphabet = {c: SPACE + 1 + i for i, (c, _) in enumerate(common)}
        self.size = SPACE + 1 + len(self.alphabet)
        self.width = min(self.size, SPACE + 1 + TABLED)
        self._symbols = None
        tables, lists, self.bits, start = [np.zeros((1, self.width), np.int32)], [np.empty((0, 3), np.int64)], [], 1
        self.starts = []
        for language in self.languages:
            symbols = self.symbols()[code_points(samples[language].encode())]
            table, others = suffix_automaton(symbols.tolist(), self.width)
            table = np.where(table > DEAD, table + start, DEAD)
            table[:, PAD] = np.arange(start, start + len(table))
            self.starts.append(start)
            tables.append(table)
            lists.append(others + [start, 0, start])
            self.bits.append(np.log2(max(2, len(symbols))))
            start += len(table)
        self.table = np.concatenate(tables).astype(np.int32) * self.width
        state, symbol, to = np.concatenate(lists).T
        keys = state * self.width * self.size + symbol
        order = np.argsort(keys)
        self.keys, self.next = keys[order], (to[order] * self.width).astype(np.int32)

    def symbols(self) -> np.ndarray:
        """The symbol of each code point; upper and lower case share one."""
        if self._symbols is not None:
            return self._symbols
        table = np.where(letters(), UNSEEN, SPACE).astype(np.min_scalar_type(self.size))
        for c, symbol in self.alphabet.items():
            for form in (c, c.upper()):
                if len(form) == 1:
                    table[ord(form)] = symbol
        self._symbols = table
        return table

    def listed(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next states by symbols that are not in the table."""
        wanted = state.astype(np.int64) * self.size + symbol
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.next[at], DEAD)

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """The number of phrases [language, stretch] in each row of symbols."""
        roots, alone = ((np.array(self.starts, np.int32) + x) * self.width for x in (ROOT, ENDED))
        again = self.table[np.array(self.starts) + ROOT]
        again = np.where(again > DEAD, again, alone[:, None])  # a symbol that no phrase can start with stands alone
        flat, again = self.table.ravel(), again.ravel()
        state = np.repeat(alone, len(stretches))
        base = np.repeat(np.arange(len(roots), dtype=np.int32) * self.width, len(stretches))
        begun = np.zeros(len(state), np.int32)
        for column in np.ascontiguousarray(stretches.T):
            symbol = np.tile(column, len(roots))
            rare = np.flatnonzero(symbol >= self.width) if len(self.keys) else ()
            if len(rare):
                letter, symbol[rare] = symbol[rare], PAD
                to = self.listed(state[rare], letter)
            state = flat[state + symbol]
            if len(rare):
                state[rare] = to
            stuck = np.flatnonzero(state == DEAD)
            begun[stuck] += 1
            state[stuck] = again[base[stuck] + symbol[stuck]]
            if len(rare):
                lost = to == DEAD
                language = rare[lost] // len(stretches)
                first = self.listed(roots[language], letter[lost])
                state[rare[lost]] = np.where(first > DEAD, first, alone[language])
        return begun.reshape(len(roots), -1)

    def costs(self, points: list[np.ndarray]) -> np.ndarray:
        """Bits a character [language, text] that the phrases of each text take; infinite for empty texts."""
        symbol = self.symbols()
        lengths = np.array([len(x) for x in points])
        rows = -(-lengths // STRETCH)
        stretches = np.zeros((int(rows.sum()), STRETCH), symbol.dtype)
        row = 0
        for own, more in zip(points, rows, strict=True):
            stretches[row:row + more].reshape(-1)[:len(own)] = symbol[own]
            row += more
        found = np.full((len(self.languages), len(points)), np.inf)
        full = np.flatnonzero(rows)
        if len(full):
            counts = np.add.reduceat(self.phrases(stretches), (np.cumsum(rows) - rows)[full], axis=1)
            found[:, full] = counts * np.array(self.bits)[:, None] / lengths[full]
        return found


class LanguageModel:
    """Parsers for groups of languages; with several groups, one is unpacked at a time, so memory stays bounded."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        groups = [self.languages[i:i + GROUPED] for i in range(0, len(self.languages), GROUPED)]
        parsers = (LanguageParser({x: samples[x] for x in own}) for own in groups)
        self.only = next(parsers) if len(groups) == 1 else None
        self.packed = [zlib.compress(pickle.dumps(x), 1) for x in parsers]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text with a score from 0 to 1; ``und`` and 0 without letters."""
        points = [code_points(x) for x in texts]
        known = np.array([len(self.languages) > 0 and letters()[x].any() for x in points], bool)
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if known.any():
            parsers = [self.only] if self.only else (pickle.loads(zlib.decompress(x)) for x in self.packed)
            cost = np.concatenate([x.costs(points) for x in parsers])[:, known]
            names[known] = np.array(self.languages, object)[cost.argmin(axis=0)]
            scores[known] = 1.0
            if len(self.languages) > 1:
                best, second = np.partition(cost, 1, axis=0)[:2]
                scores[known] -= best / second
        return names.tolist(), scores


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, by a checksum of its id; one in four is."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def learn(docs: DataFrame) -> LanguageModel:
    """Fit the parser on a bounded sample of the labelled documents that are not held out.

    The sample takes the beginning of the documents of each language that come
    first by a hash of the id. A language is any value of ``lang``.
    """
    labelled = docs.where("lang is not null and text is not null").where(~held_out(F.col("doc_id")))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where(F.length("text") > 0).select("doc_id", "lang") \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_DOCS)
    ids = [x.doc_id for x in chosen.collect()]
    texts = labelled.where(F.col("doc_id").isin(ids)) \
        .groupBy("doc_id", "lang").agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text")).collect() if ids else []
    samples: dict[str, str] = {}
    for row in sorted(texts):
        samples[row.lang] = samples.get(row.lang, "") + row.text + " "
    return LanguageModel(samples)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, lang_pred, score) for every document.

    The language comes from the whole text alone. Null texts and texts without
    a letter are ``und`` with score 0, as is everything if no document has a
    label. Equal costs go to the first language by name. The score is the share
    of phrase bits that the best language saves against the second best.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1, 4 << 20):
            names, scores = model.value.predict(batch.column(1).to_pylist())
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()),
                                   "score": scores})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")) \
        .mapInArrow(predicted, "doc_id long, lang_pred string, score double") \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents that hold any letter, with their predicted language in ``lang``; all columns stay.

    If no document has a label there is nothing to learn from, and ``lang`` stays null.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text, 4 << 20):
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            if model.value.languages:
                names, _ = model.value.predict(texts)
                batch = batch.set_column(lang, batch.schema.field(lang).name, pa.array(names, pa.string()))
                told = [x != "und" for x in names]
            else:
                told = [bool(letters()[code_points(x)].any()) for x in texts]
            yield batch.filter(pa.array(told, pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
