"""Kafka source and sink options (no broker is needed to build them)."""

from __future__ import annotations

import pytest
from tickvault.sources.topic import kafka_options


def test_source_options_defaults_and_cap():
    options = kafka_options("broker:9092", "trades.raw")
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "trades.raw",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    capped = kafka_options("broker:9092", "trades.raw", starting_offsets="earliest", max_offsets_per_trigger=500)
    assert capped["maxOffsetsPerTrigger"] == "500" and capped["startingOffsets"] == "earliest"
    assert kafka_options("b:1", "t", min_partitions=96)["minPartitions"] == "96"


@pytest.mark.parametrize("bootstrap, topic", [("", "trades.raw"), ("broker:9092", "")])
def test_source_options_need_broker_and_topic(bootstrap, topic):
    with pytest.raises(ValueError):
        kafka_options(bootstrap, topic)
