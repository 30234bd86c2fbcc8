"""Cross-market views: exchange rates, stale pairs, news with prevailing quotes,
the Corvid-Kestrel price gap, lateness, spread percentiles and spread/return correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import floor_time, micros, parse_duration_us, utc_date
from ticksmith.operators.asof import asof_latest
from ticksmith.operators.cursor import max_before
from ticksmith.operators.spreads import KEY, latest_quote, quote_order_key


def instrument_mids(quotes: DataFrame, instruments: DataFrame, as_of) -> DataFrame:
    """Latest mid per listed instrument at or before ``as_of`` (a timestamp column or literal)."""
    inst = instruments.select(*KEY, "base_asset", "quote_asset").dropDuplicates(KEY)
    listed = quotes.join(inst.select(*KEY), KEY, "left_semi").where(F.col("ts") <= as_of)
    latest = latest_quote(listed)
    mids = latest.select(*KEY, ((F.col("bid") + F.col("ask")) / F.lit(2)).cast("double").alias("mid"))
    return mids.join(inst, KEY)


def usd_prices(mids: DataFrame) -> DataFrame:
    """usd(asset): mean mid over the asset's USD instruments; USD itself is 1."""
    usd = mids.where(F.col("quote_asset") == "USD").groupBy(F.col("base_asset").alias("asset")).agg(
        F.avg("mid").alias("usd"), F.count(F.lit(1)).alias("n_usd"))
    one = mids.sparkSession.createDataFrame([("USD", 1.0, 0)], "asset string, usd double, n_usd long")
    return usd.where(F.col("asset") != "USD").unionByName(one)


def exchange_rate(quotes: DataFrame, instruments: DataFrame, base: str, quote: str, as_of_df: DataFrame) -> DataFrame:
    """Rate of ``base`` in ``quote`` at ``as_of``: mean of direct mids, else crossed through USD."""
    as_of = as_of_df.select("as_of")
    mids = instrument_mids(quotes.crossJoin(F.broadcast(as_of)), instruments, F.col("as_of"))
    direct = mids.where((F.col("base_asset") == base) & (F.col("quote_asset") == quote)).agg(
        F.avg("mid").alias("direct"), F.count(F.lit(1)).alias("n_direct"))
    usd = usd_prices(mids)
    b = usd.where(F.col("asset") == base).select(F.col("usd").alias("ub"), F.col("n_usd").alias("nb"))
    q = usd.where(F.col("asset") == quote).select(F.col("usd").alias("uq"), F.col("n_usd").alias("nq"))
    one = as_of.join(direct, how="cross").join(b, how="left").join(q, how="left")
    cross = F.when(F.col("ub").isNotNull() & F.col("uq").isNotNull() & (F.col("uq") != 0),
                   F.col("ub") / F.col("uq"))
    used = F.coalesce(F.col("nb"), F.lit(0)) + F.coalesce(F.col("nq"), F.lit(0))
    return one.select(
        F.lit(base).alias("base_asset"), F.lit(quote).alias("quote_asset"), "as_of",
        F.when(F.col("n_direct") > 0, F.col("direct")).otherwise(cross).alias("rate"),
        F.when(F.col("n_direct") > 0, F.col("n_direct")).otherwise(used).cast("int").alias("n_sources"))


def exchange_rates_all(quotes: DataFrame, instruments: DataFrame, base: str, as_of_df: DataFrame) -> DataFrame:
    """Rates of ``base`` against every other asset that has a USD price."""
    mids = instrument_mids(quotes.crossJoin(F.broadcast(as_of_df.select("as_of"))), instruments, F.col("as_of"))
    usd = usd_prices(mids)
    b = usd.where(F.col("asset") == base).select(F.col("usd").alias("ub"))
    others = usd.where(F.col("asset") != base)
    return others.crossJoin(b).select(F.lit(base).alias("base_asset"), F.col("asset").alias("quote_asset"),
                                      F.when(F.col("usd") != 0, F.col("ub") / F.col("usd")).alias("rate"))


def stale_pairs(quotes: DataFrame, instruments: DataFrame, as_of_df: DataFrame, threshold_us: int) -> DataFrame:
    """Online Kestrel and Corvid instruments with their last quote time and idleness at ``as_of``."""
    online = instruments.where((F.col("status") == "online") & F.col("exchange").isin("Kestrel", "Corvid")) \
        .select(*KEY)
    seen = quotes.crossJoin(F.broadcast(as_of_df.select("as_of"))).where(F.col("ts") <= F.col("as_of")) \
        .groupBy(*KEY).agg(F.max("ts").alias("last_ts"))
    out = online.join(seen, KEY, "left").crossJoin(F.broadcast(as_of_df.select("as_of")))
    idle = micros(F.col("as_of")) - micros(F.col("last_ts"))
    return out.select(*KEY, "last_ts", idle.alias("idle_us"),
                      (F.col("last_ts").isNull() | (idle > F.lit(threshold_us))).alias("is_stale"))


def usd_quotes(quotes: DataFrame, instruments: DataFrame, exchanges: list[str]) -> DataFrame:
    inst = instruments.where((F.col("quote_asset") == "USD") & F.col("exchange").isin(*exchanges)) \
        .select(*KEY, "base_asset").dropDuplicates(KEY)
    return quotes.join(inst, KEY).withColumn("mid", (F.col("bid") + F.col("ask")) / F.lit(2))


def cross_exchange_gap(quotes: DataFrame, instruments: DataFrame, max_age: str = "60 seconds",
                       bucket: str = "1 minute") -> DataFrame:
    """Hourly gap in basis points between Corvid mids and the prevailing Kestrel mid of the asset.

    A match with a mid of 0 counts, but has no gap.
    """
    max_age_us = parse_duration_us(max_age)
    corvid = usd_quotes(quotes, instruments, ["Corvid"]).select("base_asset", "ts", F.col("mid").alias("c_mid"))
    kestrel = usd_quotes(quotes, instruments, ["Kestrel"]).select(
        "base_asset", F.col("ts").alias("k_ts"), "seq", "partition", F.col("mid").alias("k_mid"))
    key = quote_order_key(F.col("k_ts"), F.col("seq"), F.col("partition"))
    matched = asof_latest(corvid, kestrel, ["base_asset"], "ts", "k_ts", key, ["k_mid"], bucket)
    fresh = matched.where(F.col("match").isNotNull()
                          & (micros(F.col("match.k_ts")) >= micros(F.col("ts")) - F.lit(max_age_us)))
    c_mid, k_mid = F.col("c_mid").cast("double"), F.col("match.k_mid").cast("double")
    gap = F.try_divide(c_mid - k_mid, k_mid) * F.lit(10000.0)
    hourly = fresh.select("base_asset", floor_time(F.col("ts"), 3_600_000_000).alias("hour"), gap.alias("g"))
    return hourly.groupBy("base_asset", "hour").agg(
        F.count(F.lit(1)).alias("n_matched"), F.avg("g").alias("avg_gap_bp"), F.max(F.abs("g")).alias("max_abs_gap_bp"))


def event_quote_asof(news: DataFrame, quotes: DataFrame, instruments: DataFrame,
                     bucket: str = "1 minute") -> DataFrame:
    """For each news item, mentioned asset and USD instrument: the latest quote at or before publication."""
    assets = news.select("news_id", "published_at", F.explode("assets").alias("raw"))
    assets = assets.select("news_id", "published_at", F.upper(F.trim(F.col("raw"))).alias("asset")) \
        .where(F.col("asset") != "").dropDuplicates(["news_id", "asset"])
    inst = instruments.where(F.col("quote_asset") == "USD").select(*KEY, F.col("base_asset").alias("asset")) \
        .dropDuplicates(KEY)
    left = assets.join(inst, "asset")
    right = quotes.select(*KEY, F.col("ts").alias("quote_ts"), "seq", "partition", "bid", "ask")
    key = quote_order_key(F.col("quote_ts"), F.col("seq"), F.col("partition"))
    matched = asof_latest(left, right, KEY, "published_at", "quote_ts", key, ["bid", "ask"], bucket)
    return matched.select("news_id", "asset", *KEY, "published_at", F.col("match.quote_ts").alias("quote_ts"),
                          F.col("match.bid").alias("bid"), F.col("match.ask").alias("ask"))


def late_quote_count(records: DataFrame, delay: str = "10 seconds", bucket: str = "10 seconds") -> DataFrame:
    """Per pair: quotes, quotes an event-time watermark of ``delay`` would call late, and the worst lateness.

    Arrival order is (timestamp, topic, partition, offset). The running maximum
    of earlier quote times is global; it is computed per arrival-time bucket
    with the maximum of all earlier buckets carried in.
    """
    delay_us = parse_duration_us(delay)
    staged = records.select(*KEY, "timestamp", "topic", "partition", "seq", micros(F.col("ts")).alias("ts_us"))
    ranked = max_before(staged, [], ["timestamp", "topic", "partition", "seq"], "ts_us", "timestamp",
                        parse_duration_us(bucket))
    lateness = F.col("max_before") - F.col("ts_us")
    late = F.col("max_before").isNotNull() & (F.col("ts_us") < F.col("max_before") - F.lit(delay_us))
    return ranked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count(F.when(late, True)).alias("n_late"),
        F.max(F.when(late, lateness)).alias("max_lateness_us"))


def spread_percentiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate spread percentiles per pair from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; relative rank error is 1 / ``accuracy``.
    """
    q = quotes.withColumn("day", utc_date(F.col("ts")))
    stats = q.groupBy(*KEY, "day").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return stats.select(*KEY, "day", "n_quotes", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                        F.col("_p")[2].alias("p99"))


def metric_correlation(quotes: DataFrame, bars: DataFrame, interval_min: int = 5) -> DataFrame:
    """Per pair: Pearson correlation of a bar's mean spread with the next bar's return.

    Pairs with bars of other intervals only have ``n_bars`` 0.
    """
    step = interval_min * 60_000_000
    b = bars.where(F.col("interval_min") == interval_min).select(*KEY, "ts", "close")
    spreads = quotes.select(*KEY, floor_time(F.col("ts"), step).alias("ts"), "spread") \
        .groupBy(*KEY, "ts").agg(F.avg("spread").cast("double").alias("metric"))
    nxt = b.select(*KEY, F.timestamp_micros(micros(F.col("ts")) - F.lit(step)).alias("ts"),
                   F.col("close").alias("next_close"))
    rows = b.join(spreads, [*KEY, "ts"], "left").join(nxt, [*KEY, "ts"], "left")
    rows = rows.select(*KEY, "metric", (F.try_divide("next_close", "close") - F.lit(1)).cast("double")
                       .alias("next_return"))
    both = F.col("metric").isNotNull() & F.col("next_return").isNotNull()
    agg = rows.groupBy(*KEY).agg(
        F.count(F.when(both, True)).alias("n_bars"),
        F.covar_pop(F.when(both, F.col("metric")), F.when(both, F.col("next_return"))).alias("_covar"),
        F.stddev_pop(F.when(both, F.col("metric"))).alias("_sm"),
        F.stddev_pop(F.when(both, F.col("next_return"))).alias("_sr"))
    corr = F.try_divide(F.col("_covar"), F.col("_sm") * F.col("_sr"))  # null where either never varies
    found = agg.select(*KEY, "n_bars", F.when(F.col("n_bars") >= 2, corr).alias("corr"))
    return bars.select(*KEY).distinct().join(found, KEY, "left").select(
        *KEY, F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"), "corr")
