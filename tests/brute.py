"""Brute-force versions of the score and enrichment jobs in plain Python and pandas.

They follow the same written rules with the standard library's CSV reader
and a pandas merge (which, like the library's default, matches missing keys
to each other), so the Spark jobs can be checked against them.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd

MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def parse_body(body: str) -> tuple[list[str], list[list[str | None]]]:
    if body.startswith("﻿"):
        body = body[1:]
    # Python's reader also ends a record at a lone CR, which is text here, so it is put aside.
    lone = re.sub(r"\r(?!\n)", "\ue000", body)
    recs = [[f.replace("\ue000", "\r") for f in r] for r in csv.reader(io.StringIO(lone, newline="")) if r != []]
    if not recs:
        return [], []
    named = [n if n != "" else f"Unnamed: {i}" for i, n in enumerate(recs[0])]
    header = [n if named[:i].count(n) == 0 else f"{n}.{named[:i].count(n)}" for i, n in enumerate(named)]
    rows = [[None if v in MISSING else v for v in r] for r in recs[1:]]
    return header, rows


def selected(folder: str, name: str, wanted: str) -> bool:
    return folder == wanted and name.endswith(".csv") and not name.startswith(".")


def to_long(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def to_double(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v):
        return None
    return float(v)


def stacked(files: pd.DataFrame, folder: str) -> pd.DataFrame:
    out = []
    for f in files.itertuples():
        if not selected(f.folder, f.file_name, folder):
            continue
        header, rows = parse_body(f.body)
        for i, r in enumerate(rows, start=1):
            cells = dict(zip(header, r))
            model = cells.get("model")
            if model is None:
                company, name = None, None
            elif "/" in model:
                company, name = model.split("/", 1)
            else:
                company, name = model, None
            out.append({
                "score_file_id": f.file_id, "score_row_no": i,
                "type": re.sub(r"\.[^.]*$", "", f.file_name),
                "model_y": model, "Company": company, "model_name": name,
                "total_gpu_energy_wh": to_double(cells.get("total_gpu_energy_wh")),
                "energy_score": to_long(cells.get("energy_score")),
            })
    return pd.DataFrame(out)


def enriched_count(usage: pd.DataFrame, catalog: pd.DataFrame, files: pd.DataFrame, folder: str, null_safe: bool = True) -> int:
    """Row count of the enrichment by a pandas merge."""
    u = usage[["usage_id", "Model", "HF_URL"]].copy()
    cat = catalog.set_index("Model")["HF_URL"]
    mapped = u["Model"].map(cat)
    hit = u["Model"].isin(cat.index) & mapped.notna()
    u.loc[hit, "HF_URL"] = mapped[hit]
    u["AIE_name"] = u["HF_URL"].map(lambda s: None if s is None or (isinstance(s, float)) else s.split("/")[-1])
    s = stacked(files, folder)
    if not null_safe:
        s = s[s["model_name"].notna()]
        left_null = u[u["AIE_name"].isna()]
        right = u[u["AIE_name"].notna()].merge(s, left_on="AIE_name", right_on="model_name", how="left")
        return len(right) + len(left_null)
    return len(u.merge(s, left_on="AIE_name", right_on="model_name", how="left"))
