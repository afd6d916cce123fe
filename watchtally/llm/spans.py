"""Summaries of the spans that a scan found in each document."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_digest(base_kinds: Sequence[str]) -> list[Column]:
    """Summarize sorted ``spans`` as counts per base kind, a base span hash and all spans as text."""

    def serialize_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    ]
