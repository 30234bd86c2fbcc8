"""Hand-worked cases of the spread board, board rules, archive keys and bad input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import T, messages, raw_record, spread_record, ts
from ticksmith.operators import board as B
from ticksmith.operators import decode as D
from ticksmith.operators import spreads as S


def case_a(spark):
    rows = [
        spread_record("Kestrel_Spread", "XBTUSD", T + 1, "100.00", "100.10", 1),
        spread_record("Kestrel_Spread", "XBTUSD", T + 4, "100.00", "100.30", 2),
        spread_record("Kestrel_Spread", "XBTUSD", T + 5, "100.10", "100.60", 4),
        spread_record("Kestrel_Spread", "XBTUSD", T + 14, "100.20", "100.30", 5),
        spread_record("Kestrel_Spread", "XBTUSD", T + 15, "100.20", "100.40", 6),
    ]
    return D.quote_spread(messages(spark, rows))


def test_sliding_windows_case_a(spark):
    quotes = case_a(spark)
    got = {r.window_end: (r.n_quotes, r.avg_spread) for r in S.avg_spread(quotes).collect()}
    assert got == {
        ts(T + 5): (2, Decimal("0.200000000000")), ts(T + 10): (3, Decimal("0.300000000000")),
        ts(T + 15): (4, Decimal("0.250000000000")), ts(T + 20): (3, Decimal("0.266666666667")),
        ts(T + 25): (2, Decimal("0.150000000000")), ts(T + 30): (1, Decimal("0.200000000000")),
    }
    total = S.spread_sum_count(quotes).agg(F.sum("n_quotes")).first()[0]
    assert total == 3 * quotes.count()


def test_board_case_a_default_and_late_as_of(spark):
    quotes = case_a(spark)
    row = S.spread_board(quotes).first()
    assert (row.window_end, row.n_quotes, row.spread, row.below_avg) == (ts(T + 20), 3, Decimal("0.20000000"), True)
    assert row.avg_spread == Decimal("0.266666666667")
    late = S.spread_board(quotes, as_of=ts(T + 60)).first()
    assert (late.window_end, late.n_quotes) == (ts(T + 30), 1)


def test_board_with_copies_removed_only_in_window(spark):
    quotes = case_a(spark)
    doubled = quotes.unionByName(quotes)
    row = S.spread_board(doubled, distinct_on=D.QUOTE_ID).first()
    assert row.n_quotes == 3


def test_signal_is_numeric_and_ties_are_red(spark):
    rows = [("X", "P1", Decimal("10.0"), Decimal("9.5"), False), ("X", "P2", Decimal("1"), Decimal("1"), False),
            ("X", "P3", Decimal("0.5"), Decimal("1"), True), ("X", "P4", None, Decimal("1"), False)]
    board = spark.createDataFrame(rows, "exchange string, pair string, spread decimal(21,8), "
                                        "avg_spread decimal(25,12), below_avg boolean")
    got = {r.pair: r.signal for r in B.spread_signal(board).collect()}
    assert got == {"P1": "red", "P2": "red", "P3": "green", "P4": "red"}
    assert S.below_average(F.lit(Decimal("10.0")), F.lit(Decimal("19.0")), F.lit(2)) is not None


def test_crossed_quote_and_tie_break(spark):
    rows = [spread_record("Kestrel_Spread", "P", T + 1, "100.20", "100.10", 7),
            spread_record("Kestrel_Spread", "P", T + 1, "100.00", "100.50", 9)]
    quotes = D.quote_spread(messages(spark, rows))
    latest = S.latest_quote(quotes).first()
    assert latest.seq == 9 and latest.spread == Decimal("0.50000000")
    spreads = sorted(r.spread for r in quotes.collect())
    assert spreads[0] == Decimal("-0.10000000")


def test_change_flags_compare_numbers(spark):
    boards = spark.createDataFrame(
        [("X", "P", ts(T + 5), Decimal("1.0"), Decimal("2"), Decimal("1")),
         ("X", "P", ts(T + 10), Decimal("1.00"), Decimal("2"), Decimal("1")),
         ("X", "P", ts(T + 15 + 86400 * 3), Decimal("1.1"), Decimal("2"), Decimal("1"))],
        "exchange string, pair string, window_end timestamp, bid decimal(20,8), ask decimal(20,8), "
        "avg_spread decimal(25,12)")
    flags = [r.bid_changed for r in B.change_flags(boards).orderBy("window_end").collect()]
    assert flags == [False, False, True]


def test_display_names_hide_unlisted(spark):
    board = spark.createDataFrame(
        [("Kestrel", "XBTUSD", ts(T), Decimal(1), Decimal(2), Decimal(1), Decimal(1), 1, False),
         ("Corvid", "BCH-USD", ts(T), Decimal(1), Decimal(2), Decimal(1), Decimal(1), 1, False)],
        "exchange string, pair string, window_end timestamp, bid decimal(20,8), ask decimal(20,8), "
        "spread decimal(21,8), avg_spread decimal(25,12), n_quotes bigint, below_avg boolean")
    instruments = spark.createDataFrame(
        [("Kestrel", "XBTUSD", "Bitcoin", 1), ("Kestrel", "XETHUSD", "Ether", 2)],
        "exchange string, pair string, display_name string, display_rank int")
    named = B.board_display_names(board, instruments).collect()
    assert [(r.pair, r.display_name) for r in named] == [("XBTUSD", "Bitcoin")]


def test_bad_input_reasons(spark):
    # Made-up malformed payloads, one per quarantine reason.
    rows = [
        raw_record("Kestrel_Depth", b'"asks"', 1),
        raw_record("ticks", b"[1530000001, \"1\", \"2\", \"P\"]", 2),
        raw_record("a_b_c_d", b"[1530000001, \"1\", \"2\", \"P\"]", 3),
        raw_record("Kestrel_Spread", b'"asks"', 4),
        raw_record("Kestrel_Spread", b'{"a": 1}', 5),
        raw_record("Kestrel_Spread", b"[1,", 6),
        raw_record("Kestrel_Spread", b"[]", 7),
        raw_record("Kestrel_Spread", b'["x", "1", "2", "P"]', 8),
        raw_record("Kestrel_Spread", b'[1530000001, "1", "2"]', 9),
        raw_record("Kestrel_Spread", b'[1530000001, "n/a", "2", "P"]', 10),
        raw_record("Kestrel_Spread", b"\xff\xfe[1530000001, \"1\", \"2\", \"P\"]", 11),
        raw_record("Kestrel_Spread", b'[1530000001, 1.50, "2", " P "]', 12),
        raw_record("Kestrel_Spread", None, 13),
    ]
    msgs = messages(spark, rows)
    reasons = {r.offset: r.reason for r in D.malformed_quarantine(msgs).collect()}
    assert reasons == {2: "bad_topic", 3: "bad_topic", 4: "not_an_array", 5: "not_an_array", 6: "not_an_array",
                       7: "bad_time", 8: "bad_time", 9: "missing_pair", 10: "bad_price", 11: "not_an_array",
                       13: "not_an_array"}
    good = D.quote_decode(msgs).collect()
    assert [(r.seq, r.pair, r.bid) for r in good] == [(12, "P", Decimal("1.50000000"))]
    repaired = [r.value for r in D.malformed_quarantine(msgs).collect() if r.offset == 11][0]
    assert repaired.startswith("�")


def test_payload_parse_keeps_number_text(spark):
    rows = [raw_record("Kestrel_Spread", b'[1772409601, 2558.00, "x", null, [1.50, 2], {"b": 1e3, "a": " x,]"}, [], true]', 1),
            raw_record("Kestrel_Spread", b"NaN", 2)]
    got = {r.offset: r.elements for r in D.payload_parse(messages(spark, rows)).collect()}
    assert got[1] == ["1772409601", "2558.00", "x", None, "[1.50,2]", '{"b":1e3,"a":" x,]"}', "[]", "true"]
    assert got[2] is None
