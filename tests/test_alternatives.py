"""Model suggestions and alternatives, against plain comparisons of all pairs."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.test_footprint import current_records
from wattlake.plans import scores, usage
from wattlake.plans.alternatives import catalog_match_suggestions, frugal_models, greener_model_alternatives, similar_names


def grams(name):
    reduced = re.sub("[^a-z0-9]", "", re.sub("[A-Z]", lambda m: m.group().lower(), name.split("/")[-1]))
    return {reduced[i : i + 3] for i in range(len(reduced) - 2)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suggestions_equal_comparing_all_names(spark, request, which):
    d = request.getfixturevalue(which)
    published = {(r.model, r.model_name) for r in scores.stacked_scores(spark, d).collect() if r.model_name is not None}
    expected = []
    for (name,) in usage.unmapped_deployments(spark, d).select("Model").collect():
        found = []
        for model, part in published if name is not None else ():
            own, other = grams(name), grams(part)
            if own & other:
                found.append((-len(own & other) / len(own | other), model))
        expected += [(name, rank, model, -s) for rank, (s, model) in enumerate(sorted(found)[:3], 1)]
    got = sorted(map(tuple, catalog_match_suggestions(spark, d).collect()))
    assert got and got == sorted(expected)


def test_spelling_changes_no_suggestion(spark):
    # Made-up names, one of them without any piece in common and two too short for one.
    names = ["Orca-Chat 7B", "x/orca_chat.7b\t", "ORCA chat-7b", "zzzz", "ab", "", None]
    models = [("a/orca-chat-70b", "orca-chat-70b"), ("b/orca", "orca"), ("c/ORCA", "ORCA"), ("d/chat-7b", "chat-7b"), ("e/ab", "ab")]
    got = similar_names(spark.createDataFrame([(n,) for n in names], "n string"), spark.createDataFrame(models, "m string, p string"), most=3).collect()
    by_name = defaultdict(list)
    for r in sorted(got, key=lambda r: r.rank):
        by_name[r.name].append(r.candidate)
    assert by_name == dict.fromkeys(names[:3], ["a/orca-chat-70b", "d/chat-7b", "b/orca"])


def test_names_are_cut_into_pieces_once_each(spark, capsys):
    # Made-up deployments, each on many lines: comparing them must not go back to the lines.
    lines = spark.range(1000).selectExpr("concat('orca-chat-', id % 3) n")
    found = similar_names(lines, spark.createDataFrame([("a/orca-chat-1", "orca-chat-1")], "m string, p string"))
    assert found.count() == 3
    found.explain()
    assert "Range" not in capsys.readouterr().out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_alternatives_equal_comparing_all_models(spark, request, which):
    d = request.getfixturevalue(which)
    own, others = defaultdict(list), defaultdict(list)
    for r in scores.stacked_scores(spark, d).collect():
        if r.total_gpu_energy_wh is not None:
            own[r.model_name, r.type].append(r.total_gpu_energy_wh)
            others[r.type, r.model, r.model_name].append(r.total_gpu_energy_wh)
    records, expected = current_records(spark, d), {}
    for name, rows in records.dropna(subset=["AIE_name"]).groupby("AIE_name"):
        requests = rows["requests"].dropna()
        for (model_name, kind), wh in own.items():
            if model_name != name:
                continue
            mean = sum(wh) / len(wh)
            lower = sorted((sum(x) / len(x), m) for (t, m, n), x in others.items() if t == kind and m is not None and n != name and sum(x) / len(x) < mean)
            for rank, (alternative_wh, model) in enumerate(lower[:3], 1):
                total = int(requests.sum()) if len(requests) else None
                expected[name, kind, rank] = (total, mean, model, alternative_wh, None if total is None else total / 1000 * (mean - alternative_wh))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in greener_model_alternatives(spark, d).collect()}
    assert got and got.keys() == expected.keys()
    for key, (requests, wh, model, alternative_wh, saving) in expected.items():
        assert got[key] == (requests, pytest.approx(wh), model, pytest.approx(alternative_wh), saving if saving is None else pytest.approx(saving))


def test_few_models_suffice_whichever_name_is_left_out(spark):
    rows = [("t", f"{c}/m{i}", f"m{i}", float((7 * i + 3 * c) % 11)) for i in range(9) for c in range(4)] + [("t", "plain", None, 0.5), ("t", None, None, 0.1)]
    kept = frugal_models(spark.createDataFrame(rows, "type string, model string, model_name string, total_gpu_energy_wh double"), 3).collect()
    assert len(kept) <= 12
    for name in {r[2] for r in rows} - {None}:
        lowest = sorted((wh, m) for _, m, n, wh in rows if m and n != name)[:3]
        assert sorted((r.wh, r.model) for r in kept if r.model_name != name)[:3] == lowest
