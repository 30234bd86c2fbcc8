"""Builders for small made-up inputs used by the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

from ticksmith.schemas import MESSAGES

T = 1530000000  # 2018-06-26 08:00:00 UTC


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def spread_record(topic, pair, t, bid, ask, offset, partition=0, key=None, extra=()):
    """A spread record as the topic source delivers it (invented values)."""
    value = json.dumps([t, bid, ask, pair, *extra]).encode()
    return (topic, (key or pair).encode(), value, partition, offset, ts(t + 1))


def raw_record(topic, value: bytes | None, offset, key=b"P", partition=0, log_time=T + 100):
    return (topic, key, value, partition, offset, ts(log_time))


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
