"""From files on disk to enriched rows: usage export CSV, score folder, catalog."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wattlake.operators.quality import freshness_report
from wattlake.plans.enrichment import enrich_usage
from wattlake.plans.scores import stack_scores
from wattlake.sources.csv_files import read_csv
from wattlake.sources.score_folder import folder_files, read_file_bodies

# Made-up export, score files and catalog; names and numbers are invented for the test.
USAGE_CSV = """Date,Model,requests
2026-01-05,orca-70b,10
2026-01-06,velox120,20
2026-01-07,velox20,30
2026-01-08,/model/hark-turbo,40
2025-02-11,mistle-24b,70
not-a-date,emb-large,80
2026-01-13,VELOX20,90
2026-01-14,NA,100
"""
SCORES = {
    "text_generation.csv": "model,energy_wh\nnimbus/Orca-70B,100.5\nvelox/velox-20b,7.0\n",
    "reasoning.csv": "stars,energy_wh,model\n2,80,velox/velox-120b\n4,20,velox/velox-20b\n",
    "sentence.similarity.csv": "model,energy_wh\nopenvec/emb-large,0.5\nnoslash,1.5\n",
}
CATALOG = [
    ("orca-70b", "Text_Generation", "https://hub.example/nimbus/Orca-70B"),
    ("velox120", "Reasoning", "https://hub.example/velox/velox-120b"),
    ("velox20", "Reasoning", "https://hub.example/velox/velox-20b"),
    ("/model/hark-turbo", "Automatic_Speech_Recognition", "https://hub.example/kestrel/hark-turbo"),
    ("mistle-24b", "Reasoning", "https://hub.example/mistle/Mistle-24B"),
    ("emb-large", "Sentence_Similarity", "https://hub.example/openvec/emb-large"),
]


def test_files_to_enriched_rows(spark, scratch):
    exports = os.path.join(scratch, "exports")
    folder = os.path.join(scratch, "energy_score_data_01_26")
    os.makedirs(exports)
    os.makedirs(folder)
    with open(os.path.join(exports, "usage 2026-01 (1).csv"), "w") as f:
        f.write(USAGE_CSV)
    for name, body in SCORES.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)

    usage = read_csv(spark, exports)
    assert dict(usage.dtypes) == {"Date": "string", "Model": "string", "requests": "bigint"}
    files = folder_files(read_file_bodies(spark, folder), "energy_score_data_01_26").withColumn(
        "file_id", F.monotonically_increasing_id()
    )
    scores = (
        stack_scores(files, pass_through=True)
        .drop("folder", "file_name")
        .withColumnsRenamed({"file_id": "score_file_id", "row_no": "score_row_no"})
    )
    catalog = spark.createDataFrame(CATALOG, "Model string, Task string, HF_URL string")
    out = enrich_usage(usage, scores, catalog)

    got = sorted(
        (r.requests, r.Task, r.AIE_name, r.model_y, r.type, r.energy_wh, r.stars)
        for r in out.collect()
    )
    assert got == sorted([
        (10, "Text_Generation", "Orca-70B", "nimbus/Orca-70B", "text_generation", "100.5", None),
        (20, "Reasoning", "velox-120b", "velox/velox-120b", "reasoning", "80", "2"),
        (30, "Reasoning", "velox-20b", "velox/velox-20b", "reasoning", "20", "4"),
        (30, "Reasoning", "velox-20b", "velox/velox-20b", "text_generation", "7.0", None),
        (40, "Automatic_Speech_Recognition", "hark-turbo", None, None, None, None),
        (70, "Reasoning", "Mistle-24B", None, None, None, None),
        (80, "Sentence_Similarity", "emb-large", "openvec/emb-large", "sentence.similarity", "0.5", None),
        (90, None, None, "noslash", "sentence.similarity", "1.5", None),
        (100, None, None, "noslash", "sentence.similarity", "1.5", None),
    ])
    dates = {r.requests: r.Date for r in out.select("requests", "Date").collect()}
    assert dates[10] == dt.datetime(2026, 1, 5) and dates[80] is None
    assert freshness_report(out, "Date", "2026-01-01").collect()[0].has_current_month_data is True
    assert freshness_report(out, "Date", "2025-02-28").collect()[0].has_current_month_data is True
    assert freshness_report(out, "Date", "2026-02-01").collect()[0].has_current_month_data is False
