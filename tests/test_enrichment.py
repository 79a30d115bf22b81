"""Enrichment: golden rows, counts against a pandas merge, and name-clash rules."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.brute import enriched_count
from wattlake.operators.joins import clash_renames, left_join
from wattlake.plans import enrichment
from wattlake.plans.enrichment import enrich
from wattlake.plans.scores import stack_scores
from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("null_safe", [True, False])
def test_row_count_matches_pandas_merge(spark, data_root, which, null_safe):
    d = f"{data_root}/{which}"
    job = enrichment.usage_score_enrichment if null_safe else enrichment.usage_score_enrichment_sql_nulls
    n = job(spark, d).count()
    exp = enriched_count(
        pd.read_parquet(f"{d}/usage_daily.parquet"),
        pd.read_parquet(f"{d}/model_catalog.parquet"),
        pd.read_parquet(f"{d}/score_files.parquet"),
        "energy_score_data_02_26",
        null_safe,
    )
    assert n == exp


def test_fanout_and_coverage_agree_with_enrichment(spark, sf001):
    enriched = enrichment.usage_score_enrichment(spark, sf001)
    fan = enrichment.score_fanout_by_key(spark, sf001).collect()
    assert sum(r.n_enriched_rows for r in fan) == enriched.count()
    cov = enrichment.score_coverage_by_deployment(spark, sf001).collect()
    assert sum(r.n_score_rows for r in cov) == enriched.filter("score_file_id IS NOT NULL").count()


def golden_inputs(spark):
    # Made-up usage lines, catalog and score files covering mapping, fan-out and NULL keys.
    usage = spark.createDataFrame(
        [
            (1, "2026-01-05", "m-one", 10),
            (2, "2026-01-07", "m-two", 30),
            (3, "not-a-date", "m-three", 80),
            (4, "2026-01-13", "M-TWO", 90),
            (5, "2026-01-14", None, 100),
        ],
        "usage_id bigint, Date string, Model string, requests bigint",
    )
    catalog = spark.createDataFrame(
        [("m-one", "Text_Generation", "https://hub.example/org/one"),
         ("m-two", "Reasoning", "https://hub.example/org/two"),
         ("m-three", "Sentence_Similarity", "https://hub.example/vec/three")],
        "Model string, Task string, HF_URL string",
    )
    files = spark.createDataFrame(
        [(1, "f", "text_generation.csv", "model,total_gpu_energy_wh\norg/one,100.5\norg/two,7.0\n"),
         (2, "f", "reasoning.csv", "stars,total_gpu_energy_wh,model\n2,80,org/x\n4,20,org/two\n"),
         (3, "f", "sentence.similarity.csv", "model,total_gpu_energy_wh\nvec/three,0.5\nnoslash,1.5\n")],
        "file_id bigint, folder string, file_name string, body string",
    )
    return usage, catalog, files


def test_golden_rows(spark):
    usage, catalog, files = golden_inputs(spark)
    keyed = apply_catalog(usage, catalog).withColumn("AIE_name", last_segment("HF_URL"))
    scores = stack_scores(files).drop("folder", "file_name").withColumnsRenamed({"file_id": "score_file_id", "row_no": "score_row_no"})
    out = enrich(keyed, scores)
    got = sorted((r.usage_id, r.AIE_name, r.type, r.model_y, r.total_gpu_energy_wh) for r in out.collect())
    assert got == [
        (1, "one", "text_generation", "org/one", 100.5),
        (2, "two", "reasoning", "org/two", 20.0),
        (2, "two", "text_generation", "org/two", 7.0),
        (3, "three", "sentence.similarity", "vec/three", 0.5),
        (4, None, "sentence.similarity", "noslash", 1.5),
        (5, None, "sentence.similarity", "noslash", 1.5),
    ]
    assert "model_y" in out.columns and "Model" in out.columns
    strict = enrich(keyed, scores, null_safe=False)
    assert strict.count() == 6 and strict.filter("usage_id = 4 AND model_y IS NULL").count() == 1


def test_clash_renames():
    lmap, rmap = clash_renames(["Model", "v", "Date"], ["model", "v", "x"])
    assert lmap == {"v": "v_x"} and rmap == {"model": "model_y", "v": "v_y"}
    with pytest.raises(ValueError):
        clash_renames(["v", "v_x"], ["v"])


def test_null_safe_left_join_counts(spark):
    left = spark.createDataFrame([(1, None), (2, None)], "id int, k string")
    right = spark.createDataFrame([(None, 1), (None, 2), (None, 3)], "k string, w int")
    assert left_join(left, right, "k", "k").count() == 6
    assert left_join(left, right, "k", "k", null_safe=False).count() == 2


def test_enriched_profile_lists_pass_through_columns(spark, sf001):
    rows = enrichment.enriched_profile(spark, sf001).collect()
    assert {r.n_rows for r in rows} == {enrichment.usage_score_enrichment(spark, sf001).count()}
    cols = {r.column_name for r in rows}
    assert {"model_y", "Model", "score_file_id", "gpu_model", "Unnamed: 0"} <= cols
