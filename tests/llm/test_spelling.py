import random
import re
from collections import Counter

import pytest

from churnlens.llm import spelling


def edits(word, letters):
    """All strings one error away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} \
        | {a + c + b for a, b in cuts for c in letters} - {word}


def plain_results(texts, letters=5, occurrences=3):
    lower = lambda x: "".join(c.lower() if c.isascii() else c for c in x)
    n = Counter(w for x in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(x or "")))
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= occurrences}
    alphabet = {c for w in n for c in w}
    near = {w: [v for v in edits(w, alphabet) if v in n and v != w] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n)


def result(docs, **more):
    return sorted(tuple(r) for r in spelling.spelling_variants(docs, **more).collect())


@pytest.mark.parametrize("seed", range(30))
def test_index_finds_all_near_words_once(seed):
    r = random.Random(seed)
    letters = r.choice(["ab", "abcé", "abcdefghÿ漢\U0001f600"])
    words = sorted({"".join(r.choices(letters, k=r.randint(1, 7))) for _ in range(r.choice([1, 5, 200]))})
    asked = [*words, "zz" + words[0], words[0] + "z", "z"]
    index = spelling.WordIndex(words)
    pairs = [(asked[a], words[b]) for side in (True, False) for a, b in zip(*index.near(asked, side), strict=True)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in asked for b in words if a != b and b in edits(a, letters)}


def test_matches_a_plain_search(spark, tables_root, monkeypatch):
    r = random.Random(5)
    stems = ["".join(r.choices("abeoé", k=r.randint(3, 9))) for _ in range(60)]
    texts = [" ".join(r.choices(stems, k=50)) + " " + "".join(r.choices("abeo", k=6)) * 3 for _ in range(60)]
    texts += [None, "", "12 -- ××", "AbeoAbeo, ABEOabe! " * 9, "x" * 2_000 + " " + "x" * 2_001,
              "chained " * 40 + "chainet " * 12 + "chaimet " * 4] * 3
    docs = spark.createDataFrame([(x, 1) for x in texts], "text string, word int").repartition(3)
    want = plain_results(texts)
    assert any(w[1] and w[1] != w[2] for w in want) and len(want) > 40
    assert result(docs) == want
    monkeypatch.setattr(spelling, "INDEXED", 7)  # now many halves are crowded
    assert result(docs) == want


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([("Letter letter LETTER lettter",), ("letter letters letters",), (None,)], "text string")
    assert result(docs, occurrences=1) == plain_results([r.text for r in docs.collect()], occurrences=1)
    assert result(docs.limit(0)) == []
