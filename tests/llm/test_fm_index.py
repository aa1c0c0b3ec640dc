import re

import numpy as np

from churnlens.llm import fm_index


def plain_words(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, window):
    own, hit, found = plain_words(text), set(), set()
    for item, phrase in items:
        phrase = plain_words(phrase)
        size = min(window, len(phrase))
        for a in range(len(phrase) - size + 1 if phrase else 0):
            for b in range(len(own) - size + 1):
                if own[b:b + size] == phrase[a:a + size]:
                    hit |= set(range(b, b + size))
                    found.add(str(item))
    return len(own), hit, sorted(found)


def test_suffix_order():
    symbols = np.random.default_rng(0).integers(0, 3, 500)
    symbols[200:400] = symbols[:200]
    assert fm_index.suffix_order(symbols).tolist() == sorted(range(500), key=lambda i: symbols[i:].tolist())


def test_places_in_copies_empty_texts_and_early_hits():
    shards = [["a b c", "a b c"], ["b a", "", "a b a"], ["", "a b c d", "", "", "a b c d", "c d"], ["", ""], ["a"] * 5]
    random = np.random.default_rng(1)
    shards += [[" ".join(random.choice(["a", "b", "c"], n)) for n in random.integers(0, 40, 6)] for _ in range(60)]
    items = [("1", "a b c"), ("2", "b a"), ("3", "a"), ("4", "c d"), ("5", "a b a b")]
    phrases = fm_index.phrases_of([(i, x.encode()) for i, x in items], 3)
    for texts in shards:
        got = fm_index._marked_shard([x.encode() for x in texts], phrases)
        found = [(n, {w for s in spans for w in range(s["start"], s["end"])}, own) for n, spans, own in got]
        assert found == [plain_hits(x, items, 3) for x in texts]


def test_odd_documents(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    items = [(1, " ".join(plain_words(texts[5])[4:19])), (2, "one"), (2, "one"), (3, None), (4, "..."), (None, "one"),
             (12, "é ß 漢字"), (5, " ".join(plain_words(texts[8])[100:112]).upper()), (6, "never seen words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in fm_index.benchmark_hits(odd_docs, benchmark).collect()}
    for i in set(texts) - {8}:
        n, hit, found = plain_hits(texts[i], [x for x in items if x[0] is not None], 10)
        spans = {w for s in got[i].spans for w in range(s.start, s.end)}
        assert (got[i].n_words, spans, got[i].items) == (n, hit, found)
        assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))
    assert "5" in got[8].items and got[8].n_words == 60_000
    assert fm_index.benchmark_hits(odd_docs, benchmark.limit(0)).where("size(items) > 0").count() == 0
    assert fm_index.benchmark_hits(no_docs, benchmark).count() == 0
    kept = fm_index.without_benchmark_text(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.spans}


def test_several_passes_give_the_same(spark, odd_docs, monkeypatch):
    text = odd_docs.where("doc_id = 5").first().text
    words = text.split()
    items = [(i, " ".join(words[i:i + 12])) for i in range(0, 28, 4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "items_sha256"]
    one = fm_index.contamination(odd_docs, benchmark).select(columns).collect()
    monkeypatch.setattr(fm_index, "PASS_BYTES", 150)
    assert sorted(fm_index.contamination(odd_docs, benchmark).select(columns).collect()) == sorted(one)


def test_several_passes_keep_rows_that_share_an_id_apart(spark, monkeypatch):
    texts = ["a b c d", "c d e", "c d e", "x", "", None]
    docs = spark.createDataFrame([(i, x) for i in (7, None) for x in texts], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "d e"), (4, "b c")], "item_id long, text string")
    one = fm_index.benchmark_hits(docs, benchmark).collect()
    monkeypatch.setattr(fm_index, "PASS_BYTES", 4)
    several = fm_index.benchmark_hits(docs, benchmark).collect()
    assert len(one) == 12 and sorted(map(str, several)) == sorted(map(str, one))


def test_items_without_an_id_are_searched(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (2, "c d"), (3, "e")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "b c"), (None, "c d"), (5, "a b")], "item_id long, text string")
    for pass_bytes in (fm_index.PASS_BYTES, 4):
        monkeypatch.setattr(fm_index, "PASS_BYTES", pass_bytes)
        got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in fm_index.contamination(docs, benchmark).collect()}
        assert got == {1: (3, 1, True), 2: (2, 0, True), 3: (0, 0, False)}
        assert [r.doc_id for r in fm_index.without_benchmark_text(docs, benchmark).collect()] == [3]
