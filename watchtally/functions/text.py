"""Normalization of IDs, search queries and binary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_uuid(uuid_col: str) -> Column:
    """Normalize a plain or hyphenated UUID to lowercase 8-4-4-4-12 format."""
    hyphenated = F.regexp_replace(
        uuid_col, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.lower(
        F.when(F.octet_length(uuid_col) == 32, hyphenated).otherwise(F.col(uuid_col))
    )


def name_based_uuid(name: Column) -> Column:
    """Derive a deterministic version 3 UUID from ``name``, so task retries produce the same ID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def normalize_search_query(query_col: str) -> Column:
    """Lowercase a search query, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(query_col), r"[ \t\n\r]+", " "))


def lower_hex(binary_col: Column | str) -> Column:
    return F.lower(F.hex(binary_col))
