"""Prepare a corpus of documents for training, in stages that are each written before the next.

    from corpus_pipeline import run
    run(spark, "/data/tables").show()

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import cross_parsing, fm_index, jobs, mixing, packed_ids, simhash
from churnlens.llm.common import read, run_folder, saved


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, if there are labels to learn from; drop documents without any letter."""
    return cross_parsing.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each component of SimHash near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; count the others' tokens in ``n_tokens``.

    The mixture needs the counts, and works on columns alone. The clean documents
    are written first, so that indexes and tokenizers are not in memory together.
    """
    kept = fm_index.without_benchmark_text(docs, read(spark, sf_dir, "benchmark"))
    return packed_ids.with_token_counts(saved(kept, run_folder(spark, "clean-text"), "documents"), packed_ids.token_file())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select 80% of the tokens so that forms, languages and sources meet their weights, each document once."""
    selection, _ = mixing.mixture(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, share=0.8, epochs=1,
                                  tokens=F.col("n_tokens"))
    return selection.select("doc.*")


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids in packed files; return where each document stands."""
    return packed_ids.packed_corpus(docs, packed_ids.token_file())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixture", mix_sources),
    ("token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the last stage's result."""
    folder = run_folder(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), folder, name)
    return docs
