"""Tests for framed Avro messages. All corrupt payloads here are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import encode_varint
from tests.helpers import (
    assert_rows_equal,
    at,
    make_event,
    make_df,
    read_rows,
    query_duckdb,
    collect_tuples,
    make_uuid,
)
from watchtally.functions.avro import AvroField, decode_records, encode_records
from watchtally.functions.times import MAX_MILLIS
from watchtally.operators import wire
from watchtally.operators.delivery import topic_health
from watchtally.queries import ingestion
from watchtally.queries.raw_events_sql import CURRENT_EVENTS
from watchtally.schemas import EVENT, EVENT_KEY, MESSAGE, parse_schema_fields
from watchtally.sources.inputs import VIEW_EVENTS
from watchtally.sources.registry import parse_record_fields
from watchtally.sources.topics import from_kafka_records

# The event in `test_encoding_matches_known_bytes`, as serialized by Apache Avro's Java library.
KNOWN_MESSAGE = bytes.fromhex(
    "0000000001"
    "4830303030303030302d303030302d343030302d383030302d303030303030303030303031"
    "0c757365722d310e6d6f7669652d31008088a9ce9863021273657373696f6e2d310000"
)
FIELDS = (
    AvroField("text", "string", null_branch=0),
    AvroField("number", "long", null_branch=1),
    AvroField("choice", "enum", ("A", "B")),
)


def writer_schemas(data_dir):
    return {
        int(r["schema_ref"]): r["schema_json"]
        for r in read_rows(data_dir, "writer_schemas")
    }


def test_encoding_matches_known_bytes(spark, registry):
    row = make_event(
        "2024-01-01T12:00", "user-1", event_id=make_uuid(1), session_id="session-1"
    )
    encoded_df = wire.encode_events(make_df(spark, [row]), registry)
    assert collect_tuples(encoded_df, "msg_key", "msg_value") == [
        (b"user-1", KNOWN_MESSAGE)
    ]


def test_encoding_matches_reference_encoder(spark, any_dir):
    schema = writer_schemas(any_dir)[1]
    expected = [
        {name: row[name] for name in EVENT_KEY}
        | {"key_hex": row["user_id"].encode().hex()}
        | {"value_hex": brute_force.encode_message(row, 1, schema).hex()}
        for row in query_duckdb(any_dir, CURRENT_EVENTS)
    ]
    assert_rows_equal(ingestion.encode_events(spark, any_dir), expected)


def test_decoding_matches_reference_decoder(spark, any_dir):
    schemas = writer_schemas(any_dir)
    deliveries = read_rows(any_dir, "topic_messages")
    messages = {(row["partition_no"], row["msg_offset"]): row for row in deliveries}
    expected = [
        {"partition_no": partition, "msg_offset": offset}
        | brute_force.decode_message(message["msg_value"], schemas)
        for (partition, offset), message in messages.items()
    ]
    assert {row["error"] for row in expected} == {
        None,
        "bad_frame",
        "unknown_schema",
        "bad_body",
    }
    assert_rows_equal(ingestion.decode_messages(spark, any_dir), expected)


@pytest.mark.parametrize("schema_id", [1, 2, 4_000_000_000])
def test_encode_decode_round_trip(spark, registry, awkward_dir, schema_id):
    events_df = VIEW_EVENTS.read(spark, awkward_dir).select(*parse_schema_fields(EVENT))
    messages_df = wire.encode_events(events_df, registry, schema_id).select("msg_value")
    assert_rows_equal(
        wire.decode_messages(messages_df, registry).select(*events_df.columns),
        events_df,
    )


def test_corrupt_payloads_are_flagged_as_bad_body(spark, registry):
    ts_bytes = encode_varint(1_704_110_400_000)
    corrupt_payloads = [
        *(KNOWN_MESSAGE[:length] for length in range(5, len(KNOWN_MESSAGE))),
        KNOWN_MESSAGE + b"\0",
        KNOWN_MESSAGE.replace(b"\x0cuser-1", encode_varint(-6) + b"user-1"),
        KNOWN_MESSAGE.replace(b"\x0cuser-1", encode_varint(2**62) + b"user-1"),
        KNOWN_MESSAGE.replace(b"user-1", b"use\xed\xa0\x80"),
        KNOWN_MESSAGE.replace(b"\0" + ts_bytes, encode_varint(6) + ts_bytes),
        KNOWN_MESSAGE.replace(ts_bytes, encode_varint(MAX_MILLIS + 1)),
        KNOWN_MESSAGE.replace(ts_bytes, encode_varint(-(2**63))),
        KNOWN_MESSAGE.replace(ts_bytes, b"\x80" * 10 + b"\0"),
        KNOWN_MESSAGE[:-2] + encode_varint(2**31) + b"\0",
        KNOWN_MESSAGE[:-1] + encode_varint(2),
    ]
    messages_df = make_df(
        spark, [(value,) for value in corrupt_payloads], "msg_value BINARY"
    )
    result_df = wire.decode_messages(messages_df, registry).drop("msg_value").distinct()
    assert collect_tuples(result_df) == [(1, "bad_body", *[None] * 9)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.sampled_from("AB"),
        ),
        min_size=2,
    )
)
def test_kernels_round_trip_arbitrary_values(rows):
    dtypes = pa.string(), pa.int64(), pa.string()
    columns = {
        f.name: pa.array(v, dtype) for f, v, dtype in zip(FIELDS, zip(*rows), dtypes)
    }
    decoded, valid = decode_records(encode_records(columns, FIELDS)[1:], FIELDS)
    assert valid.all()
    assert list(zip(*(column.to_pylist() for column in decoded.values()))) == rows[1:]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=14)))
def test_random_bytes_do_not_corrupt_adjacent_records(random_records):
    valid_record = b"\x02\x04ok\x00\x05\x02"
    decoded, valid = decode_records(
        pa.array([valid_record, *random_records, valid_record]), FIELDS
    )
    for row in (0, -1):
        assert valid[row]
        assert [column[row].as_py() for column in decoded.values()] == ["ok", -3, "B"]


def test_batch_of_empty_records_is_invalid():
    _, valid = decode_records(pa.array([b"", b""]), FIELDS)
    assert not valid.any()


def test_encoding_rejects_unknown_enum_symbol():
    with pytest.raises(ValueError, match="'C' does not fit"):
        encode_records({"choice": pa.array(["A", "C"])}, FIELDS[2:])


def test_nested_schemas_are_rejected():
    with pytest.raises(ValueError, match="unsupported"):
        parse_record_fields(
            '{"fields": [{"name": "tags", "type": {"type": "array", "items": "int"}}]}'
        )


def test_topic_health(spark, registry):
    user_key = b"user-1"
    deliveries = [
        (0, 0, user_key),
        (0, 0, user_key),
        (0, 4, user_key),
        (1, 9, user_key),
        (1, 10, None),
    ]
    rows = [
        (offset, partition, at("2025-03-01"), key, KNOWN_MESSAGE)
        for partition, offset, key in deliveries
    ]
    rows.append((5, 0, at("2025-03-01"), None, b"junk"))
    assert collect_tuples(topic_health(make_df(spark, rows, MESSAGE), registry)) == [
        (0, 3, 1, 1, 0, 0, 3),
        (1, 2, 0, 0, 1, 1, 0),
    ]


def test_topic_health_accounts_for_every_delivery(spark, any_dir):
    report = collect_tuples(
        ingestion.build_topic_health_report(spark, any_dir), "messages", "redeliveries"
    )
    assert sum(map(sum, report)) == len(read_rows(any_dir, "topic_messages"))


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages_df = from_kafka_records(
        make_df(spark, [(b"k", b"v", 2, 7, at("2025-03-01"))], kafka_schema)
    )
    assert_rows_equal(
        messages_df, make_df(spark, [(7, 2, at("2025-03-01"), b"k", b"v")], MESSAGE)
    )
