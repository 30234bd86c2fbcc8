"""Topic names: ``{exchange}_{method}`` or ``{exchange}_{method}_{interval}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(topic: Column) -> Column:
    """Topic split on every underscore; empty pieces are kept."""
    return F.split(topic, "_", -1)


def interval_piece_ok(piece: Column) -> Column:
    """A third piece must be decimal digits naming a positive int."""
    return F.coalesce(piece.rlike("^[0-9]+$") & (piece.try_cast("int") > 0), F.lit(False))


def topic_fields(topic: Column) -> dict[str, Column]:
    """Expressions for n_parts, valid, exchange, method and interval_min of a topic."""
    p = pieces(topic)
    n = F.size(p)
    third = F.get(p, 2)
    valid = F.coalesce((n == 2) | ((n == 3) & interval_piece_ok(third)), F.lit(False))
    return {
        "n_parts": n.cast("int"),
        "valid": valid,
        "exchange": F.when(valid, F.get(p, 0)),
        "method": F.when(valid, F.get(p, 1)),
        "interval_min": F.when(valid & (n == 3), third.try_cast("int")),
    }


def is_spread_topic(topic: Column) -> Column:
    """Exactly two pieces, the second exactly ``Spread``."""
    p = pieces(topic)
    return F.coalesce((F.size(p) == 2) & (F.get(p, 1) == "Spread"), F.lit(False))


def topic_name(exchange: Column, method: Column, interval_min: Column) -> Column:
    """``exchange_method``, plus ``_interval`` when an interval is given."""
    return F.concat_ws("_", exchange, method, interval_min.cast("string"))
