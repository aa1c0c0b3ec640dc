import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm import merkle
from churnlens.llm.common import read


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def grown(nodes):
    """The last node over some digests, and each one's siblings (left, right) by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for way, i in zip(ways, at, strict=True):
            run = runs[i // 3]
            way.append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        nodes, at = [sha(*run) for run in runs], [i // 3 for i in at]
    return nodes[0], ways


def plain_results(rows):
    """The manifest built in memory, level by level."""
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), leaf(r, r.received_text)))
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    within = {name: grown([x[2] for x in sorted(sources[name])]) for name in names}
    root, above = grown([within[name][0] for name in names])
    out = []
    for name, top in zip(names, above, strict=True):
        subroot, ways = within[name]
        for (known, doc_id, own, received), way in zip(sorted(sources[name]), ways, strict=True):
            found = received
            for left, right in way + top:
                found = sha(left, found, right)
            out.append((doc_id if known else None, own, subroot, root, sha(*(a + b for a, b in way + top)), found, found == root))
    return sorted(out, key=str)


def check(docs):
    got = merkle.verified_documents(docs).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_results(docs.collect())
    return got


def test_matches_a_manifest_built_in_memory(spark, tables_root, odd_docs):
    without_lines = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = check(read(spark, f"{tables_root}/sf0.01", "documents").withColumn("received_text", without_lines))
    assert {r.verified for r in got} == {True, False}
    check(odd_docs.withColumns({"received_text": without_lines, "n_chars": F.length("text"), "root": F.lit(1)}))


@pytest.mark.parametrize("sizes", [[1], [2], [4], [1, 1], [10, 1, 1, 28], [1] * 11])
def test_trees_of_all_shapes(spark, sizes):
    rows = [(100 * s + i, f"s{s}" if s else None, "en", 1, f"text {i % 5}") for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    assert all(r.verified for r in check(docs.withColumn("received_text", F.col("text"))))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (None, "a", None, None, None), (None, "b", "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    assert len(check(docs.withColumn("received_text", F.lit("x")))) == 5
    assert all(r.verified for r in merkle.verified_documents(docs).collect())
    assert merkle.verified_documents(docs.limit(0)).count() == 0
