"""The Kafka event-log builders fail clearly when the connector is absent."""

from __future__ import annotations

import pytest

from meterline.sources import connectors


def test_kafka_reader_names_the_missing_source(spark):
    try:
        connectors.kafka_event_log(spark, "localhost:9", "billing.events")
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        pytest.skip("a Kafka connector is installed; the reader was built")
