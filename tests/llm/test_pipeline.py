import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm.common import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(words: str, seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=n))


ENGLISH = "the quick brown fox jumps over lazy dogs while seven wizards hex every bad jukebox and then they went home"
GERMAN = "der schnelle braune fuchs springt über faule hunde während sieben zauberer jede schlechte kiste verhexen und gehen"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture
def tables(spark, scratch):
    def written(rows, benchmark=((1, PASSAGE), (None, PASSAGE[::-1]), (2, None))):
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(benchmark), "item_id long, text string").write.mode("overwrite").parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return written


def survivors(spark, folder):
    """The doc_ids after each stage, and the last stage's rows."""
    docs, kept = read(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    return kept, docs


def rows(labels=True):
    plain = [(i, prose((ENGLISH, GERMAN)[i % 2], i), ("en", "de")[i % 2] if labels else None, "web", 1) for i in range(10)]
    odd = [(20, None, "en", "web", 0), (21, "12 34 -- !", None, None, 0), (22, "", "en", None, 0),
           (23, plain[3][1], "de", "copy", 1), (24, plain[3][1], None, "copy", 1),
           (25, prose(ENGLISH, 40) + " " + PASSAGE + " " + prose(ENGLISH, 41), "en", "web", 1),
           (None, prose(ENGLISH, 50) + " " + PASSAGE.upper(), "en", "web", 1), (26, PASSAGE[::-1], "en", "web", 1),
           (5, "Clean text that shares its id with another row: " + prose(ENGLISH, 60), "en", "web", 1),
           (27, prose(GERMAN, 70) + " " + PASSAGE, "de", "web", 1), (27, prose(GERMAN, 80), "de", "web", 1)]
    return plain + odd


@pytest.mark.parametrize("labels", [True, False])
def test_which_documents_survive(spark, tables, labels):
    given = rows(labels) if labels else [(a, b, None, d, e) for a, b, _, d, e in rows()]
    kept, last = survivors(spark, tables(given))
    known = [i for i, text, *_ in given if text and any(c.isalpha() for c in text)]
    assert kept["language"] == sorted(known, key=str)
    without_copies = [i for i in known if i not in (23, 24)]
    assert kept["near_duplicates"] == sorted(without_copies, key=str)
    clean = sorted([*range(10), 5, 27])  # of the rows with id 27 only the clean one stays, and the one without an id goes
    assert kept["decontamination"] == sorted(clean, key=str)
    assert set(kept["mixture"]) <= set(clean) and kept["token_ids"] == kept["mixture"] and kept["mixture"]
    assert last.where(F.col("n_tokens") < 2).count() == 0


def test_empty_tables(spark, tables):
    kept, _ = survivors(spark, tables([], benchmark=[]))
    assert not any(kept.values())


def test_run_returns_the_last_stage(spark, tables):
    assert {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(corpus_pipeline.run(spark, tables(rows())).columns)
