"""Copies that arrive late, times out of range, large sums and later poll runs."""

from __future__ import annotations

import decimal
import json
from pathlib import Path

import pyarrow.parquet as pq
from helpers import T, messages, raw_record, spread_record, ts

from ticksmith.operators import decode as D
from ticksmith.operators.catalog import ohlcv_bars
from ticksmith.operators.model import classifier_accuracy, next_return_classifier
from ticksmith.operators.spreads import exact_mean
from ticksmith.plans import feeds
from ticksmith.schemas import TABLES
from ticksmith.streaming.state import InputTable


def test_time_out_of_range_is_quarantined_and_others_decode(spark):
    log = messages(spark, [
        raw_record("Kestrel_Spread", b'[1e30, "1.5", "1.6", "P"]', 1),
        spread_record("Kestrel_Spread", "P", T, "1.5", "1.6", 2)])
    assert [(r.offset, r.reason) for r in D.malformed_quarantine(log).collect()] == [(1, "bad_time")]
    assert D.quote_decode(log).count() == 1


def test_mean_of_sums_beyond_eighteen_digits(spark):
    rows = spark.createDataFrame([(decimal.Decimal("3000000000000000000.00000001"), 3_000_000_000), (decimal.Decimal("-1"), 8),
                                  (decimal.Decimal("2"), 3)], "total decimal(31,8), n long")
    found = [r[0] for r in rows.select(exact_mean(rows.total, rows.n)).collect()]
    assert found == [decimal.Decimal(1_000_000_000), decimal.Decimal("-0.125"), decimal.Decimal("0.666666666667")]


def _polls(spark, folder, poll_id, at, bars):
    # made-up poll bodies
    _write_polls(spark, folder, [(poll_id, "OHLC", 1, at, json.dumps({"error": [], "result": {"P": bars, "last": 1}}))])


def _write_polls(spark, folder, polls):
    rows = [(poll_id, "Kestrel", "P", method, interval, 0, ts(at), 200, body) for poll_id, method, interval, at, body in polls]
    spark.createDataFrame(rows, TABLES["poll_responses"]).write.parquet(f"{folder}/poll_responses.parquet")


def test_candles_of_an_earlier_run_stay(spark, scratch):
    def bar(start, close):
        return [start, "1", "2", "1", close, "1", "5", 3]

    _polls(spark, f"{scratch}/a", 1, T + 100, [bar(T, "1.1"), bar(T + 60, "1.2")])
    _polls(spark, f"{scratch}/b", 2, T + 200, [bar(T + 60, "1.3"), bar(T + 120, "1.4")])
    for folder in ("a", "b", "b"):
        table = feeds.candle_ingest(spark, f"{scratch}/{folder}", f"{scratch}/candles")
    assert sorted(float(r.close) for r in table.collect()) == [1.1, 1.3, 1.4]


def _body(elements):
    return '{"error": [], "result": {"P": ' + elements + ', "last": 1}}'


def test_quote_records_keep_price_texts_and_report_every_reject(spark, scratch):
    # made-up poll bodies
    for day, price in (("a", "2558.00"), ("b", "2559.10")):
        _write_polls(spark, f"{scratch}/{day}", [
            (1, "Spread", None, T, _body(f'[[{T}, {price}, "2560.0"], ["x", "1", "2"]]')),
            (2, "Spread", None, T, _body("[]")),
            (3, "Spread", None, T, _body('[["x", "1", "2"]]')),
            (4, "Spread", None, T, "{"),
        ])
        spark.createDataFrame([], TABLES["ticker_frames"]).write.parquet(f"{scratch}/{day}/ticker_frames.parquet")
    for day in ("a", "b", "b"):
        records = feeds.quote_feed_ingest(spark, f"{scratch}/{day}", f"{scratch}/out", name=day)
    assert sorted(r.value for r in records.collect()) == [
        f'[{T},"2558.00","2560.0","P"]', f'[{T},"2559.10","2560.0","P"]']
    rejects = InputTable(f"{scratch}/out/rejects").read(spark, "b")
    assert {(r.source_id, r.reason) for r in rejects.collect()} == {
        (2, "no_usable_rows"), (3, "no_usable_rows"), (4, "unparsable_body")}


def test_candle_records_keep_values_as_written_and_report_every_reject(spark, scratch):
    # made-up poll bodies
    bar = f'[{T}, "1.0", 1.50, "1", "1.10", "1", "5.000", 3]'
    _write_polls(spark, f"{scratch}/in", [(1, "OHLC", 5, T, _body(f"[{bar}]")), (2, "OHLC", None, T, _body(f"[{bar}]")),
                                          (3, "OHLC", 5, T, _body("[[1]]"))])
    records = feeds.candle_feed_ingest(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.poll_id, r.value) for r in records] == [(1, f'[{T},"1.0",1.50,"1","1.10","1","5.000",3,"P"]')]
    rejects = InputTable(f"{scratch}/out/rejects").read(spark).collect()
    assert {(r.source_id, r.reason) for r in rejects} == {(2, "no_interval"), (3, "no_usable_rows")}


def test_topic_files_in_name_order_hold_each_keys_records_in_time_order(spark, odd, scratch):
    feeds.keyed_topic_sink(spark, odd, f"{scratch}/sink")
    for topic in Path(f"{scratch}/sink").glob("input=*/batch=*/topic=*"):
        last: dict[bytes, float] = {}
        for file in sorted(topic.glob("*.parquet")):
            for row in pq.read_table(file, partitioning=None).to_pylist():
                time = json.loads(row["value"])[0]
                assert time >= last.get(row["key"], 0)
                last[row["key"]] = time
        assert last


def test_next_run_starts_from_the_advanced_cursor(spark, scratch):
    # made-up poll bodies
    _write_polls(spark, f"{scratch}/in", [(1, "Spread", None, T, _body(f'[[{T}, "1", "2"]]'))])
    spark.createDataFrame([], TABLES["feed_cursors"]).write.parquet(f"{scratch}/in/feed_cursors.parquet")
    assert feeds.incremental_cursor(spark, f"{scratch}/in", f"{scratch}/cursors").count() == 1
    assert feeds.incremental_cursor(spark, f"{scratch}/in", f"{scratch}/cursors").count() == 0


def test_trades_of_one_time_and_sequence_number_are_ordered_by_id(spark):
    rows = [(k, "Kestrel", "P", ts(T), 1, decimal.Decimal(k), decimal.Decimal(1), "BUY", ts(T)) for k in (2, 3, 1)]
    bar = ohlcv_bars(spark.createDataFrame(rows, TABLES["trades"])).first()
    assert (bar.open, bar.close) == (1, 3)


def test_model_learns_a_direction_that_follows_the_last_return(spark):
    # made-up bars whose next direction repeats the last one
    rows = [("Kestrel", "P", 5, ts(T + 300 * k), int(k * k % 7 > 2), 0.01 if k * k % 7 > 2 else -0.01,
             100.0, 100.0 + k % 3, 110.0, 90.0, 1.0, 50.0 + k % 5) for k in range(300)]
    features = spark.createDataFrame(rows, (
        "exchange string, pair string, interval_min int, ts timestamp, label int, ret_1 double, close double, ma_20 double, "
        "bb_upper double, bb_lower double, atr_14 double, rsi_14 double"))
    quality = classifier_accuracy(next_return_classifier(features)).first()
    assert quality.n_test > 50 and quality.accuracy > 0.95 > quality.majority_share
