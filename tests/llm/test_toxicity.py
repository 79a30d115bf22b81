from __future__ import annotations

from pyspark.sql import functions as F

from wattlake.llm.toxicity import learn_toxicity, score_toxicity

from .rows import ODD, documents


def made_up(spark):
    """Documents of plain sentences; every fourth has one with an offending word, made up for the test."""
    rows = [(i, f"Plain word{i % 7} here. Some other{i % 5} text." + (" You utter gromble!" if i % 4 == 0 else "") + " The end.") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    return documents(spark, rows), labels


def test_finds_toxic_documents_and_their_sentences(spark):
    docs, labels = made_up(spark)
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).filter("doc_id >= 160").collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in rows)
    assert all([s.text for s in r.offending] == ["You utter gromble"] and r.offending[0].sentence == 2 for r in rows if r.predicted)


def test_odd_rows_and_missing_labels(spark):
    docs, labels = made_up(spark)
    model = learn_toxicity(docs, labels)
    rows = score_toxicity(documents(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []
    none = learn_toxicity(docs, labels.filter(F.lit(False)))
    assert score_toxicity(docs.limit(3), none).filter("predicted = 1").count() == 0
