"""Add columns computed from a text column, batch by batch, without moving rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_text_columns(docs: DataFrame, text_col: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """All columns of ``docs`` plus those that ``compute`` makes of the texts.

    ``fields`` lists the new columns as ``name type, ...``.  An input column
    that has the name of a new one, in any case, is replaced.
    """
    names = [f.split()[0] for f in _top_level(fields)]
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in names}]
    docs = docs.select(*[f"`{c}`" for c in kept])
    at = len(kept) if text_col not in kept else kept.index(text_col)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(at))], names=[*kept, *names])

    return docs.mapInArrow(batches, StructType([*docs.schema, *StructType.fromDDL(fields)]))


def _top_level(fields: str) -> list[str]:
    """Split a field list at its outer commas."""
    out, depth = [""], 0
    for c in fields:
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth:
            out.append("")
        else:
            out[-1] += c
    return [f.strip() for f in out]
