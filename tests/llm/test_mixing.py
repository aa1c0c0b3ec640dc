from pyspark.sql import functions as F

from churnlens.llm import mixing


def levels():
    return {"a": F.col("lang"), "b": F.col("source")}


def plain_budgets(tree, weights, budget, epochs):
    """Share a budget among {name: subtree or tokens} by repeated rounds; returns {path: tokens}."""
    def size(x):
        return sum(map(size, x.values())) if isinstance(x, dict) else x * epochs

    if not isinstance(tree, dict):
        return {(): budget}
    given, open_ = dict.fromkeys(tree, 0.0), set(tree)
    rest = min(budget, size(tree))
    while open_:
        total = sum(weights.get(k, 1.0) for k in open_)
        full = {k for k in open_ if rest * weights.get(k, 1.0) / total >= size(tree[k])}
        if not full:
            given |= {k: rest * weights.get(k, 1.0) / total for k in open_}
            break
        given |= {k: float(size(tree[k])) for k in full}
        rest -= sum(size(tree[k]) for k in full)
        open_ -= full
    return {(k, *path): x for k in tree for path, x in plain_budgets(tree[k], weights, given[k], epochs).items()}


def test_shortages_go_to_siblings_first(spark):
    tree = {"x": {"p": 10, "q": 500, "r": 300}, "y": {"p": 40, "q": 5}, "z": {"s": 1000}}
    rows = [(a, b, n) for a, own in tree.items() for b, n in own.items()]
    supply = spark.createDataFrame(rows, "a string, b string, tokens long")
    weights = {"a": {"x": 2.0, "y": 5.0}, "b": {"q": 3.0}}
    for budget in (0, 50, 300, 900, 1700, 9999):
        for epochs in (1, 3):
            got = {(r.a, r.b): r.budget for r in mixing.leaf_budgets(supply, ["a", "b"], weights, budget, epochs).collect()}
            want = plain_budgets(tree, weights["a"] | weights["b"], budget, epochs)
            assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want), (budget, epochs)


def corpus(spark):
    rows = [(i, "w" * (4 * (1 + i % 7)), "en" if i % 3 else "de", f"s{i % 2}", "k") for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens string")


def test_leaves_meet_their_budgets(spark):
    docs = corpus(spark).repartition(5)
    for share, epochs in ((0.5, 1), (1.5, 3)):
        selection, leaves = mixing.mixture(docs, levels(), {"a": {"de": 3.0}}, share, epochs, seed=5)
        got = {(r.a, r.b): r.n for r in selection.groupBy("a", "b").agg(F.sum("tokens").alias("n")).collect()}
        for leaf in leaves.collect():
            assert leaf.budget - 7 <= got[leaf.a, leaf.b] <= leaf.budget + 1e-6
        assert selection.groupBy("doc.doc_id", "epoch").count().where("count > 1").count() == 0
        again, _ = mixing.mixture(docs.repartition(2), levels(), {"a": {"de": 3.0}}, share, epochs, seed=5)
        pick = lambda x: sorted((r.doc_id, r.epoch) for r in x.select("doc.doc_id", "epoch").collect())
        assert pick(selection) == pick(again)


def test_given_token_counts_replace_the_estimate(spark):
    docs = corpus(spark).withColumn("n", F.when(F.col("lang") == "de", 9).when(F.col("doc_id") != 1, 2))
    selection, leaves = mixing.mixture(docs, levels(), {"a": {"de": 3.0}}, share=0.5, tokens=F.col("n"))
    got = {(r.a, r.b): r.n for r in selection.groupBy("a", "b").agg(F.sum("doc.n").alias("n")).collect()}
    assert all(x.budget - 9 <= got[x.a, x.b] <= x.budget + 1e-6 for x in leaves.collect()) and len(got) == 4
    everything, _ = mixing.mixture(docs, levels(), {}, share=1.0, tokens=F.col("n"))
    assert everything.count() == 2999  # all but the one without a count


def test_odd_documents(spark, odd_docs, no_docs):
    selection, _ = mixing.mixture(odd_docs, levels(), {}, share=1.0)
    assert selection.select("doc.*").columns == odd_docs.columns
    assert {r.doc_id for r in selection.select("doc.doc_id").collect()} == set(range(1, 11))  # all but the null text
    assert mixing.mixture(no_docs, levels(), {}, share=1.0)[0].count() == 0
    assert mixing.mixture(odd_docs, levels(), {}, share=0.0)[0].count() == 0
