"""Jobs over the raw topic records: decoding, quarantine and record-level views.

Each job takes the data folder holding the landed tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.operators import decode as D
from ticksmith.session import fresh_dir
from ticksmith.sources import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages", spread=True)


def quote_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid spread records of the topic log as typed quotes."""
    return D.quote_decode(messages(spark, root))


def quote_spread(spark: SparkSession, root: str) -> DataFrame:
    """Typed quotes with their exact bid-ask spread."""
    return D.quote_spread(messages(spark, root))


def malformed_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records with a bad topic or an undecodable value, each with its reason.

    They are written to a quarantine table (a fresh folder under the shared
    root by default) and read back from it.
    """
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    rejected = D.malformed_quarantine(messages(spark, root))
    rejected.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(rejected.schema).parquet(out_dir)


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each record value as an array of JSON element texts."""
    return D.payload_parse(messages(spark, root))


def topic_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each topic split into exchange, method and interval."""
    return D.topic_parts(messages(spark, root))


def topic_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Records kept for archiving once depth topics are dropped."""
    return D.topic_exclusion(messages(spark, root))


def epoch_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar parts of each record's epoch time."""
    return D.epoch_date_parts(messages(spark, root))


def payload_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each valid spread record re-serialized as canonical JSON."""
    return D.payload_encode(D.quote_decode(messages(spark, root)))


def subscription_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records of feeds on the active watchlist."""
    return D.subscription_filter(messages(spark, root), read_table(spark, root, "subscriptions"))


def replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent copies of a quote collapsed into one row with a copy count."""
    return D.replay_dedup(D.quote_decode(messages(spark, root)))
