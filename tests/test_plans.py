"""Physical-plan checks: the hot paths stay in the JVM, push filters down and prune partitions."""

from __future__ import annotations

from helpers import plan_text
from ticksmith.plans import  quotes


def test_topic_predicate_reaches_the_scan(spark, sf001):
    text = plan_text(quotes.quote_decode(spark, sf001))
    assert "StringEndsWith(topic,_Spread)" in text
    assert "ReadSchema: struct<topic:string,value:binary,partition:int,offset:bigint>" in text
