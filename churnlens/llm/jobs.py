"""Jobs over a folder of tables, one per operator, with their production settings.

Each takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (credentials, cross_parsing, fm_index, main_text, mixing, packed_ids, reputation, simhash, topk,
                           warc)
from churnlens.llm.common import read

URL_RULES = [reputation.Rule("block", "net"), reputation.Rule("allow", "example.net", "/en/"),
             reputation.Rule("block", "example.com", "/de/"), reputation.Rule("allow", "org", "/fr/")]

#: Articles of fewer characters are thin.
THIN = 300

#: The mixture's weights by level; values that are not named weigh 1.
MIX_WEIGHTS = {"domain": {"long": 1.0, "short": 3.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
#: Texts of at least so many bytes are long-form.
LONG_FORM = 8000


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read all records back through the capture index."""
    return warc.archived_pages(read(spark, sf_dir, "pages"))


def pack_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents into packed id files, and list where each document stands in them."""
    return packed_ids.packed_corpus(read(spark, sf_dir, "documents"), packed_ids.token_file())


def find_benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which documents hold passages of the benchmark."""
    return fm_index.contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by url rules and host reputation.

    A fetched page counts as bad if its article is thin: shorter than ``THIN``
    characters. So hosts of empty, generated or navigation pages get a bad name.
    """
    pages = read(spark, sf_dir, "pages")
    outcomes = main_text.extracted(pages.where("html is not null")).select("url", (F.col("n_chars") < THIN).cast("int").alias("bad"))
    return reputation.judged_urls(pages, outcomes, URL_RULES)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return cross_parsing.predicted_languages(read(spark, sf_dir, "documents"))


def find_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials in every document."""
    return credentials.credential_report(read(spark, sf_dir, "documents"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put every document into its component of near-duplicates."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"), shingle_words=3, radius=3)


def mix_levels() -> dict:
    """The tree of the mixture: long-form or short texts, then language, then source."""
    form = F.when(F.octet_length("text") >= LONG_FORM, "long").otherwise("short")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select documents for a budget of 80% of the corpus's tokens, in up to four epochs.

    Returns doc_id, the groups, the token estimate and the epoch of each selected document.
    """
    selection, _ = mixing.mixture(read(spark, sf_dir, "documents"), mix_levels(), MIX_WEIGHTS, share=0.8, epochs=4)
    return selection.select("doc.doc_id", "domain", "lang", "source", "tokens", "epoch")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer every fiftieth vector with its five best others by inner product."""
    rows = read(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return topk.top_k(rows, rows.where("id % 50 = 0"), 5) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article of every page."""
    return main_text.extracted(read(spark, sf_dir, "pages"))
