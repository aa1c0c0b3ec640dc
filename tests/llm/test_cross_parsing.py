import numpy as np

from churnlens.llm import cross_parsing as cp


def plain_phrases(text, sample):
    """Greedy longest phrases of the text that occur in the sample."""
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample and end - start > 1:
            count, start = count + 1, end - 1
    return count


def test_phrases_match_their_definition():
    samples = {"x": "abcabdabeabc", "y": "aabbaabbccddee"}
    parser = cp.LanguageParser(samples)
    for text in ("abcabd", "aabb", "ccddeeabc", "abeabcabd", "eeeee"):
        symbols = parser.symbols()[cp.code_points(text.encode())][None, :]
        assert parser.phrases(symbols)[:, 0].tolist() == [plain_phrases(text, samples[x]) for x in "xy"]


def test_every_letter_of_the_samples_counts():
    random = np.random.default_rng(0)
    signs = [chr(0x4E00 + i) for i in range(900)]
    words = {x: ["".join(random.choice(signs, 3)) for _ in range(300)] for x in ("x", "y", "z")}  # made-up languages
    text = lambda x, n: "".join(random.choice(words[x], n))
    samples = {x: text(x, 1500) for x in words} | {"latin": "abc def ghi " * 3000}
    parser = cp.LanguageParser(samples)
    for x in words:
        own = text(x, 100)
        symbols = parser.symbols()[cp.code_points(own.encode())][None, :]
        assert parser.phrases(symbols)[:, 0].tolist() == [plain_phrases(own, samples[y]) for y in parser.languages]
        assert cp.LanguageModel(samples).predict([text(x, 20).encode() for _ in range(50)])[0] == [x] * 50


def test_many_languages_take_little_memory(monkeypatch):
    random = np.random.default_rng(2)
    words = {f"l{i:03}": ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(300)]
             for i in range(100)}  # made-up languages
    text = lambda x, n: " ".join(random.choice(words[x], n))
    samples = {x: text(x, 1000) for x in words}
    model, texts = cp.LanguageModel(samples), [text(x, 30).encode() for x in words] + [None, b"", b"12"]
    names, scores = model.predict(texts)
    assert names == [*words, "und", "und", "und"] and scores[:100].min() > 0
    assert model.only is None and sum(map(len, model.packed)) < 60e6
    monkeypatch.setattr(cp, "GROUPED", 100)
    whole = cp.LanguageModel(samples).predict(texts)
    assert whole[0] == names and (whole[1] == scores).all()


def test_held_out_accuracy(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    got = cp.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count() > 100


def test_labels_of_held_out_documents_do_not_matter(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet")
    changed = docs.selectExpr("doc_id", "text", "if(pmod(crc32(cast(doc_id as string)), 4) = 2, 'zz', lang) as lang")
    assert sorted(cp.predicted_languages(docs).collect()) == sorted(cp.predicted_languages(changed).collect())


def test_odd_documents(spark, odd_docs, no_docs):
    got = {r.doc_id: r for r in cp.predicted_languages(odd_docs).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 11
    kept = cp.with_known_language(odd_docs)
    assert kept.columns == odd_docs.columns and {(r.doc_id, r.lang) for r in kept.collect()} == {(i, "en") for i in range(4, 11)}
    assert cp.predicted_languages(no_docs).count() == 0
    unlabelled = odd_docs.withColumn("lang", odd_docs.lang.substr(9, 1)).where("lang is null")
    assert {r.lang_pred for r in cp.predicted_languages(unlabelled).collect()} == {"und"}
