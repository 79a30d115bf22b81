"""Physical plans: broadcasts where sides are small, no Python evaluation, no cartesian joins."""

from __future__ import annotations

from wattlake.plans import enrichment, usage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_enrichment_broadcasts_both_side_inputs(spark, sf001):
    p = plan_text(enrichment.usage_score_enrichment(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p
    assert not any(b in p for b in BAD)


def test_reports_do_not_build_multiplied_rows(spark, sf001):
    for job in (enrichment.score_coverage_by_deployment, enrichment.score_fanout_by_key):
        p = plan_text(job(spark, sf001))
        assert "BroadcastHashJoin" in p and not any(b in p for b in BAD)


def test_projection_reaches_the_scan(spark, sf001):
    p = plan_text(usage.usage_dates_parsed(spark, sf001))
    assert "ReadSchema: struct<usage_id:bigint,Date:string,ingested_at:timestamp_ntz>" in p


def test_grouped_jobs_combine_map_side(spark, sf001):
    for job in (usage.usage_export_upsert, usage.duplicate_usage_lines):
        p = plan_text(job(spark, sf001))
        assert "partial_" in p and "Window" not in p and not any(b in p for b in BAD)
    p = plan_text(usage.unmapped_deployments(spark, sf001))
    # The only window is the key check over the small catalog, before its broadcast.
    assert "partial_" in p and p.count("Window [") == 1 and "BroadcastHashJoin" in p
