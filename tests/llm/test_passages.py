from __future__ import annotations

from wattlake.llm.passages import cut_repeated_passages

from .rows import ODD, documents, passage, words


def expected(rows, window):
    """Judge every window of every text against all earlier ones."""
    lowest = -(2**63)
    rows = [(lowest if i is None else i, words(t)) for i, t in rows]
    first = {}
    for i, ws in rows:
        for at in range(len(ws) - window + 1):
            key = tuple(ws[at : at + window])
            first[key] = min(first.get(key, (i, at)), (i, at))
    out = []
    for i, ws in rows:
        gone = set()
        for at in range(len(ws) - window + 1):
            if first[tuple(ws[at : at + window])] < (i, at):
                gone.update(range(at, at + window))
        out.append((i, len(ws), len(gone), [w for k, w in enumerate(ws) if k not in gone]))
    return sorted(out)


def found(df):
    return sorted((-(2**63) if r.doc_id is None else r.doc_id, r.passages.n_words, r.passages.n_removed, words(r.text)) for r in df.collect())


def test_odd_rows_equal_brute_force(spark):
    for blocks in (1, 5):
        assert found(cut_repeated_passages(documents(spark, ODD), n_blocks=blocks)) == expected(ODD, 20)


def test_given_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found(cut_repeated_passages(docs, window=12)) == expected([(r.doc_id, r.text) for r in docs.collect()], 12)


def test_untouched_text_and_factors(spark):
    rows = {r.doc_id: r for r in cut_repeated_passages(documents(spark, [(1, passage(30, "a") + "  end\n"), (2, "my  " + passage(30, "a") + " own")])).collect()}
    assert rows[1].text == passage(30, "a") + "  end\n" and not rows[1].passages.factors
    assert rows[2].text == "my  own"
    assert [tuple(f) for f in rows[2].passages.factors] == [(1, 30, 1, 0)]


def test_empty_table_and_clashing_column(spark):
    from pyspark.sql import functions as F

    docs = documents(spark, []).withColumn("passages", F.lit(1))
    assert cut_repeated_passages(docs).collect() == []
