"""Tasks that hold usage lines stay small however large the table is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattlake.operators import gather
from wattlake.plans import alternatives, history, totals, usage

QUERIES = {
    "usage_export_upsert": usage.usage_export_upsert,
    "duplicate_usage_lines": usage.duplicate_usage_lines,
    "usage_revision_history": history.usage_revision_history,
    "latency_percentiles_by_deployment": lambda spark, d: totals.latency_summaries(usage.usage_export_upsert(spark, d).withColumn("month", F.lit("2026-01"))),
    "usage_totals_as_reported": history.usage_totals_as_reported,
    "greener_model_alternatives": alternatives.greener_model_alternatives,
}


@pytest.mark.parametrize("name", QUERIES)
def test_tasks_follow_the_number_of_lines(spark, sf0001, monkeypatch, capsys, name):
    monkeypatch.setattr(gather, "ROWS_PER_TASK", 50)
    QUERIES[name](spark, sf0001).explain()
    tasks = -(-usage.usage(spark, sf0001).count() // 50)
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
