"""Small made-up document tables with odd rows, and words as the operators see them."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, lang="en"):
    """A documents table of (doc_id, text) rows."""
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in texts], SCHEMA)


def passage(n: int, tag: str) -> str:
    return " ".join(f"{tag}{i}" for i in range(n))


#: Made-up rows: nulls, empty and very long texts, repeated rows, ties and unusual white space.
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, passage(30, "a")),
    (5, "x " + passage(30, "a") + "\n\ny  z"),
    (5, "x " + passage(30, "a") + "\n\ny  z"),
    (6, "again " * 500),
    (7, passage(25, "b") + " " + passage(25, "b")),
    (8, passage(15, "a") + " " + passage(15, "b")),
    (9, "é\x0b日本 \xa0 word"),
    (10, passage(20_000, "long")),
    (11, passage(25, "a") + " " + passage(20, "b")),
    (None, passage(22, "a")),
]
