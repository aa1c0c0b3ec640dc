import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards hex every bad jukebox".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, repeats, a very long text, and columns named like results."""
    texts = [None, "", " \n\t ", "12 34 !?", "one", prose(1, 40), prose(1, 40), prose(2, 30) + "\x00\x1c\x85   é ß 漢字",
             prose(3, 60_000), "A" * 50_000, prose(4, 12) + " \U0001f600 İ ΑΣ"]
    rows = [(i, x, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, 0, "x", 1, 2.5, "y")
            for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, "
                                       "fingerprint string, component_id long, score double, place string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
