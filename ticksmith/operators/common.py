"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def once(df: DataFrame) -> DataFrame:
    """Evaluate the columns of ``df`` exactly once per row.

    Catalyst pushes filters below projections by inlining the projected
    expressions; for columns derived from one parsed payload that would repeat
    the parse for every reference. A one-row ``stack`` generator is a boundary
    that filters on its outputs cannot cross, so later filters read the
    computed values instead of re-deriving them.
    """
    names = ", ".join(f"`{c}`" for c in df.columns)
    return df.selectExpr(f"stack(1, {names}) AS ({names})")
