"""Mix a corpus to target weights over a tree of groups, within a token budget.

The levels of the tree are columns, for example domain, language and source. The
budget flows from the root to the leaves by the weights of the branches. A
branch that cannot use its share, because all its text is taken for every
allowed epoch, passes the rest to its siblings by their weights; only what the
siblings cannot use either reaches the branches of their ancestors. Each leaf
then takes whole epochs of its documents, and of one more epoch, in a seeded
order, the documents that its remaining tokens still cover.

The order is a seeded hash, so a leaf's selection is a single cut-off value: the
documents are compared with it where they lie, and no text is shuffled. The
cut-off is found from token totals of hash ranges and a look into one range, so
a leaf with a third of the corpus never meets in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import run_folder, saved

#: Ranges of the seeded order in which a leaf's tokens are totalled.
RANGES = 4096


def token_estimate(text: Column) -> Column:
    """About one token for four bytes of UTF-8, and one at least; null texts have none."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4))).cast("long")


def shared_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, up to their ``capacity``, as ``share``.

    Nodes that fill up at the lowest level of the budget get all they can hold;
    the others divide the rest.
    """
    fills = F.col("capacity") / F.col("weight")
    siblings = Window.partitionBy(*parent)
    by_fill = siblings.orderBy(fills, name)
    held = F.coalesce(F.sum("capacity").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(siblings) \
        - F.coalesce(F.sum("weight").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.max(F.when(F.col("own_level") < fills, F.col("own_level"))).over(siblings)
    return nodes.withColumn("own_level", (F.col("budget") - held) / weights) \
        .withColumn("level", level) \
        .withColumn("share", F.when(F.col("own_level") < fills, F.greatest(F.lit(0.0), F.col("level")) * F.col("weight"))
                    .otherwise(F.col("capacity"))) \
        .drop("own_level", "level")


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                 epochs: int) -> DataFrame:
    """The tokens that each leaf may take, as ``budget``; ``supply`` has the levels and ``tokens``.

    ``weights`` gives the weight of values of a level among their siblings;
    values that it does not name weigh 1.
    """
    shares = supply.withColumn("top", F.lit(0)).withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent = ["top", *levels[:depth]]
        weight = reduce(lambda rest, x: F.when(F.col(level) == x[0], F.lit(float(x[1]))).otherwise(rest),
                        weights.get(level, {}).items(), F.lit(1.0))
        nodes = shares.groupBy(*parent, level) \
            .agg((F.sum("tokens") * epochs).cast("double").alias("capacity"), F.max("budget").alias("budget")) \
            .withColumn("weight", weight).where("weight > 0")
        given = shared_out(nodes, parent, level).select(*parent, level, F.col("share").alias("budget"))
        shares = shares.drop("budget").join(given, [*parent, level])
    return shares.drop("top")


def mixture(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float,
            epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Select documents so that the groups' tokens meet the weights; returns the selection and the leaves.

    ``levels`` names the tree's levels from the top, with the expression of each;
    a null value counts as ``unknown``. ``tokens`` is each document's number of
    tokens; without it they are estimated from the bytes of ``text``, so groups
    that differ in bytes a token miss their weights. The budget is ``share`` of
    the corpus's tokens. The selection has a row per document and epoch: ``doc``, a struct of
    the document's columns, ``tokens``, ``epoch`` from 0, and the levels. The
    leaves list each group's supply (``tokens``), ``budget`` and cut-off.
    Repeated rows of one doc_id are taken or left together; documents without
    tokens are never taken.
    """
    folder = run_folder(docs.sparkSession, "mixture")
    names = list(levels)
    group = [F.coalesce(x.cast("string"), F.lit("unknown")).alias(name) for name, x in levels.items()]
    counted = token_estimate(F.col("text")) if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0).cast("long"))
    sized = docs.select(*group, counted.alias("tokens"), F.struct("*").alias("doc"))
    slim = saved(sized.select(*names, "tokens", F.col("doc.doc_id").alias("doc_id")).where("tokens > 0"), folder, "tokens")
    supply = saved(slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")), folder, "supply")
    budget = share * (supply.agg(F.sum("tokens")).first()[0] or 0)
    plan = leaf_budgets(supply, names, weights, budget, epochs) \
        .withColumn("whole", F.least(F.lit(epochs), F.floor(F.col("budget") / F.col("tokens") + 1e-9)).cast("int")) \
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
    plan = saved(plan, folder, "plan")

    # The seeded order of a leaf's last, partial epoch, and the range of it that a document is in.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "doc_id"), 1)
    ordered = slim.join(plan.select(*names, "whole", "rest"), names).withColumn("place", place) \
        .withColumn("range", F.shiftright("place", 63 - RANGES.bit_length() + 1))
    totals = ordered.groupBy(*names, "rest", "range").agg(F.sum("tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*names).orderBy("range"))
    edge = totals.withColumn("before", upto - F.col("held")).where("before <= rest and before + held > rest") \
        .select(*names, "range", "before")
    within = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    cut = ordered.join(edge, [*names, "range"]).withColumn("taken", F.col("before") + within) \
        .groupBy(*names).agg(F.min(F.when(F.col("taken") > F.col("rest"), F.col("place"))).alias("cut"))
    leaves = saved(plan.join(cut, names, "left"), folder, "leaves")

    # A leaf without a cut-off has no partial epoch, or its rest covers everything.
    chosen = sized.where("tokens > 0").withColumn("doc_id", F.col("doc.doc_id")) \
        .join(leaves.select(*names, "whole", "cut"), names).withColumn("place", place)
    copies = F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)
    selection = chosen.withColumn("copies", copies).where("copies > 0") \
        .select(*names, "tokens", "doc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
    return selection, leaves
