"""Test that streams match batch results regardless of micro-batch boundaries, redelivery, replay or restarts."""

import json
import os
import re
import time
from datetime import datetime
from pathlib import Path

import pytest
from paysieve.plans import ingest_sql, streams, streams_sql
from paysieve.plans.inputs import read_table, load_saved_ensemble
from paysieve.runtime import create_local_df
from paysieve.schema import FIELDS, POSITION
from paysieve.streaming import monitors
from paysieve.streaming.transport import (
    from_kafka_records,
    parse_kafka_address,
)
from tests.support import assert_matches_sql, make_messages


@pytest.fixture
def recorded(spark, awkward_tables):
    return read_table(spark, awkward_tables, "tx_messages")


@pytest.fixture(scope="module")
def served(spark, awkward_tables):
    return load_saved_ensemble(spark, awkward_tables)


MONITORS = {
    "alerts": (monitors.hourly_alerts, streams_sql.HOURLY_ALERTS),
    "latest": (monitors.latest_score, streams_sql.LATEST_LIVE_SCORE),
    "volume": (
        lambda stream, _: monitors.sliding_volume(stream),
        streams_sql.SLIDING_VOLUME,
    ),
    "health": (
        lambda stream, _: monitors.stream_health(stream),
        streams_sql.STREAM_HEALTH,
    ),
}


def test_published_messages_decode_to_source_rows(spark, awkward_tables):
    published = streams.stream_publish(spark, awkward_tables).toArrow()
    source_sql = f"SELECT tx_id, {ingest_sql.PRESENT_FIELDS} FROM card_transactions"
    assert_matches_sql(published.select(["tx_id", *FIELDS]), source_sql, awkward_tables)
    assert (
        published.group_by(list(POSITION)).aggregate([]).num_rows == published.num_rows
    )
    assert set(published["msg_partition"].to_pylist()) == {0, 1, 2}


def test_parses_kafka_addresses_and_records(spark):
    assert parse_kafka_address("kafka://one:9092,two:9092/payments") == (
        "one:9092,two:9092",
        "payments",
    )
    assert parse_kafka_address("kafka://one:9092") == ("one:9092", "transactions")
    assert parse_kafka_address("/shared/messages") is None
    record = (2, 7, datetime(2025, 1, 1), "ねこ".encode())
    records_df = create_local_df(
        spark,
        [record],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    messages_df = from_kafka_records(records_df)
    assert (
        messages_df.dtypes == make_messages(spark, []).dtypes
        and messages_df.first().payload == "ねこ"
    )
