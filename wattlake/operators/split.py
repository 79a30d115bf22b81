"""Split a delimited identifier column into named columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import count_char
from wattlake.operators.checks import fail_when


def split_columns(
    df: DataFrame,
    col: str,
    sep: str = "/",
    into: tuple[str, str] = ("Company", "model_name"),
    strict: bool = True,
) -> DataFrame:
    """Split ``col`` at ``sep`` into two named columns, keeping ``col``.

    'a/b' gives ('a', 'b'), 'a/' gives ('a', ''), 'a' gives ('a', NULL) and
    NULL gives (NULL, NULL).  A value with more than one ``sep`` fails the
    query when ``strict``; otherwise its parts after the second are dropped.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    parts = F.split(F.col(col), "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep)
    first, second = into
    out = df
    if strict:
        out = fail_when(
            out,
            count_char(F.col(col), sep) > 1,
            F.concat(F.lit(f"{col} has more than one '{sep}': "), F.col(col)),
        )
    return out.withColumns({first: F.get(parts, 0), second: F.get(parts, 1)})
