"""Merkle manifest of a corpus, with a proof for every document.

Each document is hashed to a leaf. Per source, every three consecutive nodes are
hashed to one until a single node, the source's subroot, remains; the subroots
are hashed to the root in the same way. A proof holds the siblings of each node
on a leaf's way to the root, so one document can be checked without the others.

Proofs are found by pointer jumping. Every inner node starts with the siblings
on the step to its parent. A join of the nodes with themselves appends the
siblings that the node reached so far has, which doubles the distance, so all
reach the root after a number of joins that grows with the logarithm of the
tree's height. The leaves, which are most of the nodes, then take over the way
of their parents. Texts are never shuffled, and no source is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import run_folder, saved, tasks

#: So many nodes are hashed to one.
FAN = 3
#: The tree of subroots; trees of sources are named by ``=`` and the source, or by nothing for a null source.
TOP = "/"
NO_STEPS = "cast(array() as array<struct<left: binary, right: binary>>)"


def digest_of(*parts: Column) -> Column:
    """The SHA-256 of the joined parts in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(text: Column) -> Column:
    """The digest of a document's columns, with another text where wanted; lengths keep the columns apart."""
    parts = []
    for value in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text):
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest_of(*parts)


def hex_of(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0, and ``size``, the rows of the tree.

    Rows are dealt out by ranges of the order, so a large tree is sorted by many
    tasks; only the row counts of the ranges are added up per tree.
    """
    ranged = rows.repartitionByRange(tasks(rows.sparkSession), "tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}),
                   folder, "ordered")
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")) \
        .drop("part", "row", "shift")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """Hash each run of consecutive nodes to their parent, which keeps them in ``below``.

    ``nodes`` has tree, at, size, digest and ``node``, the node's name. Trees that
    have only one node left end here.
    """
    below = F.array_sort(F.collect_list(F.struct("at", "digest", "node")))
    joined = F.array_join(F.transform("below", lambda x: hex_of(x["digest"])), "")
    return nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN).alias("at")) \
        .agg(F.ceil(F.max("size") / FAN).alias("size"), below.alias("below")) \
        .select("tree", "at", "size", F.unhex(digest_of(joined)).alias("digest"),
                F.struct("tree", F.lit(level).alias("level"), "at").alias("node"), "below")


def _grown(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes and all levels of parents above them, lowest first."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(saved(_parents(levels[-1], len(levels)), folder, f"level-{len(levels)}"))
        size = -(-size // FAN)
    return levels


def _steps(parents: DataFrame) -> DataFrame:
    """Rows (node, up, steps): the parent of each node below, and the siblings left and right of the node."""
    joined = lambda nodes: F.unhex(F.array_join(F.transform(nodes, lambda x: F.hex(x["digest"])), ""))
    step = F.struct(joined(F.slice("below", F.lit(1), F.col("pos"))).alias("left"),
                    joined(F.slice("below", F.col("pos") + 2, F.lit(FAN))).alias("right"))
    return parents.select(F.col("node").alias("up"), "below", F.posexplode("below").alias("pos", "own")) \
        .select("own.node", "up", F.array(step).alias("steps"))


def _continued(steps: DataFrame, ways: DataFrame) -> DataFrame:
    """Steps that go on with the steps of the node they lead to; ``up`` is the node they reach then."""
    ways = ways.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
    return steps.join(ways, "up", "left").withColumns({
        "up": F.coalesce("next", "up"), "steps": F.concat("steps", F.coalesce("more", F.expr(NO_STEPS)))}) \
        .drop("next", "more")


def folded(leaf: Column, steps: Column) -> Column:
    """The digest that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda own, x: digest_of(hex_of(x["left"]), own, hex_of(x["right"])))


def proofs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, leaf, received, subroot, root, steps) for every document.

    ``docs`` has doc_id, source, lang, n_chars and text. It may have
    ``received_text``, the text of a copy that is to be checked; ``received`` is
    the leaf that the copy gives, or else the leaf itself. ``steps`` are the
    siblings (left, right) on each step from the leaf to the root, as raw digests.

    A null column counts as such, unlike an empty one. Leaves of a source ascend
    by doc_id, a null first; rows that share an id follow by their digests, and
    each has a proof of its own. Sources ascend by their bytes, a null source
    first. Other columns are ignored. An empty corpus has no rows.
    """
    folder, top_folder = (run_folder(docs.sparkSession, x) for x in ("merkle", "merkle-top"))
    copy = F.col("received_text") if "received_text" in docs.columns else F.col("text")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    hashed = saved(docs.select(tree.alias("tree"), "doc_id", F.unhex(leaf_digest(F.col("text"))).alias("digest"),
                               F.unhex(leaf_digest(copy)).alias("received")), folder, "hashed")
    leaves = saved(numbered(hashed, ["doc_id", "digest", "received"], folder)
                   .withColumn("node", F.struct("tree", F.lit(0).alias("level"), "at")), folder, "leaves")
    sources = _grown(leaves, folder)
    subroots = reduce(DataFrame.unionByName, [x.where("size = 1").select("tree", "digest", "node") for x in sources])
    top = numbered(saved(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest", "node"),
                         top_folder, "subroots"), ["source"], top_folder)
    tops = _grown(saved(top, top_folder, "leaves"), top_folder)
    root = tops[-1].select(hex_of(F.col("digest"))).first()

    none = _steps(_parents(leaves.limit(0), 0))
    inner = sources[2:] + tops[1:]
    ways, distance = reduce(DataFrame.unionByName, map(_steps, inner), none), 1
    while distance < len(inner):
        ways = saved(_continued(ways, ways), folder, f"ways-{distance}")
        distance *= 2
    first = reduce(DataFrame.unionByName, map(_steps, sources[1:2]), none)  # a source's only leaf is its subroot
    placed = leaves.join(first, "node", "left").withColumns({
        "up": F.coalesce("up", "node"), "steps": F.coalesce("steps", F.expr(NO_STEPS))})
    leaf, height = hex_of(F.col("digest")), F.size(F.filter(F.array(*(F.lit(FAN ** k) for k in range(40))),
                                                            lambda x: x < F.col("size")))
    return _continued(placed, ways).select(
        "doc_id", leaf.alias("leaf"), hex_of(F.col("received")).alias("received"),
        folded(leaf, F.slice("steps", F.lit(1), height)).alias("subroot"),
        F.lit(root[0] if root else None).cast("string").alias("root"), "steps")


def verified_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): is each received text the document's?

    ``folded_root`` is what the received document and its proof lead to;
    ``verified`` tells whether that is the root. ``proof_sha256`` is the hash of
    the proof's digests in order. See ``proofs`` for the input.
    """
    siblings = F.array_join(F.transform("steps", lambda x: F.concat(hex_of(x["left"]), hex_of(x["right"]))), "")
    return proofs(docs).select("doc_id", "leaf", "subroot", "root", digest_of(siblings).alias("proof_sha256"),
                               folded(F.col("received"), F.col("steps")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
