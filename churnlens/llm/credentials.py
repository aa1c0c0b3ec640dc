"""Find credentials in documents, weak parts only where they complete each other.

Some secrets can be told alone: assignments to password-like names, access key
ids and long hexadecimal strings. Other parts are too common to report alone: a
user name, a short password or a server address. Such weak parts are reported
only if parts that complete them stand near, within a scope of characters: a
login needs a secret, a secret needs a login, an address needs both.

Positions come from the lengths of what lies between matches. The parts of a
document are linked by an interval join in sorted order: each part looks at the
nearest part of each kind before and after it, so many parts never make pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind of span, the part of a credential that it is, its pattern, the group that is measured, its least length.
KINDS = [
    ("assign", "secret", rf"((?i:password|passwd|secret|token|api_?key)){VALUE}([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", "login", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
    ("login", "login", rf"\b(?i:user|username|login|client_id|account){VALUE}([A-Za-z0-9_.@-]+)", 1, 3),
    ("short_secret", "secret", rf"\b(?i:password|passwd|pwd|pass|secret){VALUE}([^\s\x22\x27,;]+)", 1, 4),
    ("endpoint", "endpoint", r"\b[a-z][a-z0-9+]{1,9}://[^\s\x22\x27<>]+", 0, 8),
]
BASE = 3
#: What tells documents apart.
DOCUMENT = ["doc_id", "text_hash"]
#: Characters between parts that still belong together.
SCOPE = 300


def _matches(text: Column, number: int) -> Column:
    """Each match of a kind with the text before it, as lengths; all matches are leftmost and do not overlap."""
    _, _, pattern, group, _ = KINDS[number]
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.char_length(x))
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.char_length(x))
    rows = F.transform(found, lambda x, i: F.struct(
        F.lit(number).alias("kind"), i.alias("i"), F.get(gaps, i).alias("gap"), x.alias("size"),
        F.get(value, i).alias("value")))
    return F.when(F.rlike(text, F.lit(pattern)), rows).otherwise(F.array().cast(
        "array<struct<kind: int, i: int, gap: int, size: int, value: int>>"))


def credential_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Rows (doc_id, text_hash, kind, start, end) in code points, end exclusive; ``kind`` is the number in ``KINDS``.

    A document without any span has one row of nulls. A null text is empty.
    Rows that share an id are told apart by the hash of their text; the spans
    of equal rows repeat.
    """
    text = F.coalesce("text", F.lit(""))
    matches = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.explode_outer(
        F.concat(*(_matches(text, k) for k in range(len(KINDS))))).alias("x")).select(*DOCUMENT, "x.*")
    by_kind = Window.partitionBy(*DOCUMENT, "kind").orderBy("i")
    copies = F.count("*").over(by_kind.rangeBetween(0, 0))
    placed = matches.withColumn("end", (F.sum(F.col("gap") + F.col("size")).over(by_kind) / copies).cast("long")) \
        .withColumn("start", F.col("end") - F.col("size"))
    long_enough = F.element_at(F.array(*(F.lit(x[4]) for x in KINDS)), F.col("kind") + 1)
    part = F.element_at(F.array(*(F.lit(x[1]) for x in KINDS)), F.col("kind") + 1)
    parts = placed.withColumn("whole", F.col("value") >= long_enough).withColumn("part", F.when(F.col("whole"), part))

    before = Window.partitionBy(*DOCUMENT).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*DOCUMENT).orderBy(F.desc("start"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    near = {}
    for name in ("login", "secret"):
        own = F.col("part") == name
        last = F.max(F.when(own, F.col("end"))).over(before)
        next_ = F.min(F.when(own, F.col("start"))).over(after)
        near[name] = F.coalesce(F.col("start") - last <= scope, F.lit(False)) \
            | F.coalesce(next_ - F.col("end") <= scope, F.lit(False))
    linked = parts.withColumns({f"near_{k}": x for k, x in near.items()})
    complete = F.when(F.col("part") == "login", F.col("near_secret")) \
        .when(F.col("part") == "secret", F.col("near_login")).otherwise(F.col("near_login") & F.col("near_secret"))
    kept = F.col("whole") & ((F.col("kind") < BASE) | complete)
    return linked.select(*DOCUMENT, *(F.when(kept, F.col(x)).alias(x) for x in ("kind", "start", "end")))


def credential_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document with its counts of strong spans, their digest, and all spans as text.

    Spans are ``kind:start:end``, by start and then kind, joined by commas.
    Rows with equal id and text count as one document.
    """
    spans = F.array_sort(F.collect_set(F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))))
    names = F.array(*(F.lit(x[0]) for x in KINDS))
    text = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("all", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind][0]}")
    return credential_spans(docs, scope).groupBy(*DOCUMENT).agg(spans.alias("all")) \
        .select("doc_id", *(count(k) for k in range(BASE)),
                F.sha2(text(F.filter("all", lambda x: x["kind"] < BASE)), 256).alias("base_sha256"),
                text(F.col("all")).alias("spans"))
