"""Registry of the Avro writer schemas used to encode events."""

import json

from pyspark.sql import DataFrame

from watchtally.functions.avro import AvroField

# Cap the registry size because it is serialized with every task.
MAX_SCHEMAS = 10_000
SUPPORTED_AVRO_TYPES = ("string", "int", "long", "enum")

Registry = dict[int, tuple[AvroField, ...]]


def load_registry(writer_schemas: DataFrame) -> Registry:
    """Return the fields of each registered schema, keyed by schema ID."""
    rows = writer_schemas.select("schema_ref", "schema_json").take(MAX_SCHEMAS + 1)
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(f"the registry holds more than {MAX_SCHEMAS} schemas")
    return {int(row.schema_ref): parse_record_fields(row.schema_json) for row in rows}


def parse_record_fields(schema_json: str) -> tuple[AvroField, ...]:
    """Parse a flat Avro record schema of string, integer and enum fields, which may be nullable."""
    record = json.loads(schema_json)
    return tuple(
        _parse_field(field["name"], field["type"]) for field in record["fields"]
    )


def _parse_field(name: str, avro_type: str | list | dict) -> AvroField:
    null_branch = None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        null_branch = avro_type.index("null")
        avro_type = avro_type[1 - null_branch]
    type_spec = avro_type if isinstance(avro_type, dict) else {"type": avro_type}
    if type_spec["type"] not in SUPPORTED_AVRO_TYPES:
        raise ValueError(f"field {name} has the unsupported Avro type {avro_type}")
    return AvroField(
        name, type_spec["type"], tuple(type_spec.get("symbols", ())), null_branch
    )
