from __future__ import annotations

import corpus_pipeline

from .rows import SCHEMA, documents, passage


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up additions: no letters, a copy of another document, and a passage two documents share.
    shared = passage(40, "shared")
    extra = documents(spark, [(9_001, "123 !"), (9_002, "Quite " + passage(60, "own") + " " + shared), (9_003, passage(90, "else") + " " + shared)])
    copy = docs.filter("doc_id = 0").selectExpr("9004L", "text", "lang", "source", "n_chars")
    docs = docs.union(extra).union(copy)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert ", ".join(f"{c} {t.replace('bigint', 'long')}" for c, t in docs.dtypes) == SCHEMA, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert 9_001 not in left and 9_004 not in left
    assert left[9_002].endswith(shared) and left[9_003].strip() == passage(90, "else")
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == len(left)


def test_documents_with_null_and_repeated_ids_are_kept(spark, sf0001):
    a, b, c, d = (passage(60, tag) for tag in "abcd")
    docs = documents(spark, [(None, a), (None, b), (5, c), (5, d), (5, d), (6, c), (7, a)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (5, c), (5, d), (7, a)]

    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    docs = documents(spark, [(None, a), (None, f"{b} {item}"), (5, c), (5, f"{d} {item}")])
    left = corpus_pipeline.drop_benchmark_items(spark, docs, sf0001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, a), (5, c)]


def test_other_columns_come_through_and_unlabelled_documents_stay(spark, sf0001):
    docs = documents(spark, [(1, passage(60, "a")), (2, passage(60, "b") + " " + passage(25, "a")), (3, "12 !")], lang=None)
    docs = docs.selectExpr("*", "77 as score", "'own' as passages", "5 as lang_pred", "doc_id as `a.b`")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
    left = docs.orderBy("doc_id").collect()
    assert [tuple(r)[5:] for r in left] == [(77, "own", 5, 1), (77, "own", 5, 2)]
    assert left[1].text.strip() == passage(60, "b") and left[1].n_chars == len(left[1].text)
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), sf0001).collect() == []
