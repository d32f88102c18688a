"""The stages of the corpus pipeline, on texts made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline
from martkit.llm import language, search

#: Names that the operators use for columns of their own.
CLASHING = ["score", "kept", "first", "fp", "base", "n_words", "lang_pred", "spans", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("abcdefgh" if i % 2 else "mnopqrst", k=5)) for _ in range(60)) for i in range(40)]
    texts[5] = texts[5] + " mail ann@mail.example"
    texts += [texts[0], texts[5], None, "", "²³ 12", "Too short"]
    rows = [(i, t, "ab"[i % 2], "s", len(t or ""), *["mine"] * len(CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([*rows, rows[3]], schema).repartition(3).cache()


def test_stages_keep_all_columns_and_decide(spark, docs):
    left = {}
    for name, stage in pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        left[name] = rows = kept.collect()
        assert all(r[c] == "mine" for r in rows for c in CLASHING)
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in left.items()}
    assert ids["language"] == sorted([*range(42), 3, 45])
    assert ids["quality rules"] == sorted([*range(42), 3])
    assert len(ids["near duplicates"]) == len(set(ids["near duplicates"])) and not {40, 41} & set(ids["near duplicates"])
    assert len(left["personal data"]) == docs.count()
    changed = {r.doc_id: r for r in left["personal data"]}[5]
    assert changed.text.endswith("mail <email>") and changed.n_chars == len(changed.text)


def test_stages_on_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("doc_id < 0"), "").count() == 0


def test_digits_that_are_no_letters_have_no_language(spark):
    texts = spark.createDataFrame([(1, "²³ 12"), (2, "½ ①"), (3, "abc")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(texts, {"a": "abc abd"}).collect()}
    assert found == {1: "und", 2: "und", 3: "a"}


def test_empty_vectors_are_searched_as_zeros(spark):
    vectors = spark.createDataFrame([(1, []), (2, []), (3, [])], "vec_id long, embedding array<double>")
    rows = search.top_inner_products(vectors, vectors["vec_id"] == 1, 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [(1, 1, 2, 0), (1, 2, 3, 0)]
