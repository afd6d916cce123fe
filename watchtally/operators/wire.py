"""Encode and decode events as framed Avro: magic byte 0, a four-byte schema id, then the record."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions import avro
from watchtally.functions.columns import compute_once
from watchtally.functions.times import MAX_MILLIS, MIN_MILLIS
from watchtally.schemas import EVENT, parse_schema_fields
from watchtally.sources.registry import Registry

HEADER_BYTES = 5
DEFAULT_SCHEMA_ID = 1

# The wire format stores the event time as `timestamp`, in epoch milliseconds.
_WIRE_EVENT_SCHEMA = EVENT.replace("event_time TIMESTAMP", "timestamp BIGINT")
_ARROW_TYPES = {"STRING": pa.string(), "INT": pa.int32(), "BIGINT": pa.int64()}
# Reader defaults for fields missing from the writer schema. Unlisted fields default to null.
_DEFAULTS = {"movie_id": "", "progress_seconds": 0}


def encode_events(
    events: DataFrame, registry: Registry, schema_id: int = DEFAULT_SCHEMA_ID
) -> DataFrame:
    """Add ``msg_key`` (UTF-8 user id) and ``msg_value`` (the event encoded with ``schema_id``)."""
    fields = registry[schema_id]
    field_names = [field.name for field in fields]

    @F.arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        return avro.encode_records(dict(zip(field_names, columns)), fields)

    header = F.lit(schema_id.to_bytes(HEADER_BYTES, "big"))
    record = encode_avro(*map(_wire_value, fields))
    return events.withColumns(
        {
            "msg_key": F.col("user_id").cast("binary"),
            "msg_value": F.concat(header, record),
        }
    )


def _wire_value(field: avro.AvroField) -> Column:
    if field.name == "timestamp":
        return F.unix_millis("event_time")
    if field.name in parse_schema_fields(EVENT):
        return F.col(field.name)
    return F.lit(None).cast("bigint" if field.kind in ("int", "long") else "string")


def decode_messages(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add ``schema_id``, ``error`` and the nine event fields, which are null if decoding fails.

    ``error`` is ``bad_frame``, ``unknown_schema`` or ``bad_body``. Messages are decoded in a single
    pass, each with its own writer schema, and fields are resolved by name.
    """
    is_framed = (
        f"length(msg_value) >= {HEADER_BYTES} AND substr(msg_value, 1, 1) = X'00'"
    )
    schema_id = F.expr(
        f"if({is_framed}, bigint(conv(hex(substr(msg_value, 2, 4)), 16, 10)), NULL)"
    )
    record = _record_reader(registry)(
        "schema_id", F.expr(f"substr(msg_value, {HEADER_BYTES + 1})")
    )
    error = F.expr(f"""
        CASE WHEN schema_id IS NULL THEN 'bad_frame'
             WHEN record IS NULL THEN 'unknown_schema'
             WHEN record.valid AND record.timestamp BETWEEN {MIN_MILLIS} AND {MAX_MILLIS} THEN NULL
             ELSE 'bad_body' END
    """)
    field_exprs = {name: f"record.{name}" for name in parse_schema_fields(EVENT)}
    field_exprs["event_time"] = "timestamp_millis(record.timestamp)"
    fields = (
        f"if(error IS NULL, {expr}, NULL) AS {name}"
        for name, expr in field_exprs.items()
    )
    return (
        messages.withColumn("schema_id", schema_id)
        .select("*", compute_once(record.alias("record")))
        .withColumn("error", error)
        .selectExpr("*", *fields)
        .drop("record")
    )


def _record_reader(registry: Registry):
    """Build a UDF that decodes a body by schema id, returning null for an unknown schema."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in parse_schema_fields(_WIRE_EVENT_SCHEMA).items()
    }
    record_type = pa.struct({**types, "valid": pa.bool_()})
    defaults = {
        name: pa.scalar(_DEFAULTS.get(name), dtype) for name, dtype in types.items()
    }

    def decode_bodies(bodies: pa.Array, schema_id: int) -> pa.Array:
        decoded, is_valid = avro.decode_records(bodies, registry[schema_id])
        columns = {
            name: pa.repeat(value, len(bodies)) for name, value in defaults.items()
        }
        columns.update(decoded)
        arrays = [columns[name].cast(dtype) for name, dtype in types.items()]
        return pa.StructArray.from_arrays(
            [*arrays, pa.array(is_valid)], fields=list(record_type)
        )

    @F.arrow_udf(f"STRUCT<{_WIRE_EVENT_SCHEMA}, valid BOOLEAN>")
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        records_by_schema = [
            (
                decode_bodies(bodies.filter(ids == sid), sid)
                if sid in registry
                else pa.nulls(n, record_type)
            )
            for sid, n in zip(*np.unique(ids, return_counts=True))
        ]
        return pa.concat_arrays(records_by_schema).take(
            np.argsort(np.argsort(ids, kind="stable"))
        )

    return decode_avro
