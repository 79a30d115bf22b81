from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from wattlake.llm.infill import fill_in_middle, restore_text

from .rows import ODD, documents

# Made-up texts: several scripts, missing last line ends, and marks within a text.
TEXTS = [None, "", "\n", "\n\n", "one line", "é\nb\r\n\n日本語 🎉\nlast", "x<P>y\n", "a\n<\n<S\n<S>", "<M\n>\n", "🎉" * 50 + "\n" + "ß\n" * 40, "<P<S<M\nP>S>\n"]


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (doc_id, len(units), "plain", None, None, text)
    if order % 100 < 50:
        return (doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("unit", ["lines", "chars"])
def test_equal_to_cutting_lists_of_units(spark, sf0001, unit):
    rows = [(i + 37 * turn, t) for i, t in enumerate(TEXTS, 100) for turn in range(20)] + ODD
    rows += [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(100).collect()]
    made = fill_in_middle(documents(spark, rows), unit=unit)
    found = made.withColumn("back", restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted((expected(i, t, unit) for i, t in rows), key=repr)
    assert sorted(r.back for r in found) == sorted(t or "" for _, t in rows)


def test_shares_marks_and_empty_table(spark):
    docs = documents(spark, [(i, f"a{i}\nb\nc") for i in range(400)]).withColumn("output", F.lit(1))
    made = fill_in_middle(docs, percent=30, suffix_first_percent=0, marks=("(pre)", "(suf)", "(mid)"))
    forms = {r["form"]: r["count"] for r in made.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 80 < forms["psm"] < 160
    assert made.filter("form = 'psm' and not startswith(output, '(pre)')").count() == 0
    assert fill_in_middle(docs.limit(0)).collect() == []
