"""Fixed schemas of the landed tables and of the typed tables the jobs produce."""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
SPREAD = T.DecimalType(21, 8)
SPREAD_SUM = T.DecimalType(31, 8)
MEAN_SPREAD = T.DecimalType(25, 12)
VOLUME = T.DecimalType(30, 8)

LEVEL = T.StructType([T.StructField("price", PRICE), T.StructField("size", PRICE)])
BOOK_SIDE = T.ArrayType(LEVEL)

# Raw topic records, with the columns of Spark's Kafka source.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

POLL_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("interval_min", T.IntegerType()),
    T.StructField("since", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TICKER_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("size", PRICE),
    T.StructField("taker_side", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CANDLES = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("interval_min", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", VOLUME),
    T.StructField("n_trades", T.LongType()),
])

ORDERBOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("bids", BOOK_SIDE),
    T.StructField("asks", BOOK_SIDE),
])

NEWS_ITEMS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("assets", T.ArrayType(T.StringType())),
    T.StructField("headline", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("price_decimals", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("display_rank", T.IntegerType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("interval_min", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

FEED_CURSORS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("cursor", T.TimestampType()),
])

TABLES = {
    "messages": MESSAGES,
    "poll_responses": POLL_RESPONSES,
    "ticker_frames": TICKER_FRAMES,
    "trades": TRADES,
    "candles": CANDLES,
    "orderbooks": ORDERBOOKS,
    "news_items": NEWS_ITEMS,
    "instruments": INSTRUMENTS,
    "subscriptions": SUBSCRIPTIONS,
    "feed_cursors": FEED_CURSORS,
}
