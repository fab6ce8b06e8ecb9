"""Evaluating costly column expressions once per row.

When a filter sits above a projection, Catalyst pushes the filter below it and
substitutes each aliased column with its defining expression. For a parsed
JSON column that means one ``from_json`` call per reference in the filter and
again in the projection. A one-row generator is a boundary that substitution
does not cross, so the parse runs once and the filter reads its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """The same rows and columns, with the ``computed`` columns evaluated exactly once per row.

    Only the computed columns pass through the generator; the other columns
    stay plain references, so columns nobody reads are still pruned from the
    scan.
    """
    plain = [F.col(f"`{c}`") for c in df.columns if c not in computed]
    once = F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in computed])))
    return df.select(*plain, once).select(*df.columns)
