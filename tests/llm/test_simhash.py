import random

import numpy as np
import xxhash

from churnlens.llm import simhash
from churnlens.llm.components import connected_components


def plain_fingerprint(text, k):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, marks, radius):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in zip(ids, marks):
        for j, b in zip(ids, marks):
            if i < j and (a ^ b).bit_count() <= radius and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in ids}


def test_odd_documents(spark, odd_docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id != 8}
    marks = {i: plain_fingerprint(x, 3) for i, x in texts.items()}
    assert {i: int(got[i].fingerprint, 16) for i in texts} == marks
    every = marks | {8: int(got[8].fingerprint, 16)}
    assert {i: r.component_id for i, r in got.items()} == plain_components(list(every), list(every.values()), 3)
    assert got[1].component_id == got[2].component_id == 0 and got[6].component_id == 5
    assert simhash.near_duplicates(no_docs).collect() == []
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.component_id == i}


def near_marks(seed, groups, size):
    """Groups of random fingerprints, each with neighbours that differ in a few bits."""
    r = random.Random(seed)
    marks = []
    for _ in range(groups):
        mark = r.getrandbits(64)
        for _ in range(size):
            marks.append(mark)
            for _ in range(r.randrange(5)):
                mark ^= 1 << r.randrange(64)
    return sorted(set(marks))


def test_links_connect_what_all_pairs_connect(spark, scratch):
    marks = near_marks(1, 60, 12)
    df = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint long")
    want = plain_components(range(len(marks)), marks, 3)
    want = {frozenset(marks[i] for i in want if want[i] == k) for k in set(want.values())}
    for shard_rows in (20_000, 2):  # with the small limit, shards are dealt again and again
        folder = f"{scratch}/{shard_rows}"
        links = simhash.fingerprint_links(df, 3, folder, shard_rows)
        roots = {r.node: r.root for r in connected_components(links, folder).collect()}
        groups = {}
        for m in marks:
            signed = int(np.uint64(m).astype(np.int64))
            groups.setdefault(roots.get(signed, signed), set()).add(m)
        assert {frozenset(x) for x in groups.values()} == want


def test_tree_search_finds_every_neighbour():
    marks = np.array(near_marks(2, 5, 80), np.uint64)
    shards = np.sort(np.arange(len(marks)) % 3)
    found = set()
    for a, b in simhash.BkForest(shards, marks).neighbours(3, most=50):
        found |= set(zip(a.tolist(), b.tolist()))
    assert found == {(i, j) for i in range(len(marks)) for j in range(len(marks)) if i != j
                     and shards[i] == shards[j] and (int(marks[i]) ^ int(marks[j])).bit_count() <= 3}


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links, scratch).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}


def test_repeated_rows_are_kept_once(spark):
    one, two = "a long text about one thing and no other", "quite another text that shares nothing with it"
    rows = [(1, one, 7), (1, one, 7), (2, one, 7), (3, two, 7), (3, one, 7), (4, None, 7), (4, None, 7)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, one), (3, one), (3, two), (4, "")]
