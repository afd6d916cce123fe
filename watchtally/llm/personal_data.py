"""PII detection and redaction using broad candidate patterns and a boosted tree classifier."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.llm.batches import slice_by_size
from watchtally.llm.boosting import Tree, fit_trees, predict_log_odds
from watchtally.llm.corpus import uniform_draw, text_or_empty
from watchtally.llm.personal_candidates import (
    CANDIDATE_PATTERNS,
    KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    extract_features,
    prefilter_lines,
)
from watchtally.llm.svm import platt_slope, sigmoid
from watchtally.sources.scratch import materialize

SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, probability: DOUBLE>>"
)
SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "probability": "double",
}
SLICE_BYTES = 1 << 21
SPANS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class Redactor:
    """A PII model: boosted trees, a calibration slope and a probability threshold per kind."""

    trees: list[Tree]
    slope: float
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's rule-based spans plus the likeliest candidates that add coverage."""
        found, candidates = [[] for _ in texts], []
        for index, text in enumerate(texts):
            for line in prefilter_lines(text):
                found[index] += [
                    (span, 1.0) for span in find_rule_based_spans(text, *line)
                ]
                candidates += [
                    (index, span) for span in find_candidate_spans(text, *line)
                ]
        accepted = [[] for _ in texts]
        for batch in batched(candidates, SPANS_PER_STEP):
            features = np.array(
                [extract_features(texts[index], span) for index, span in batch]
            )
            for (index, span), prob in zip(
                batch, self.probabilities(features).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    accepted[index].append((span, prob))
        return list(map(_resolve_overlaps, texts, found, accepted))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * predict_log_odds(self.trees, features))


def fit_redactor(
    labelled: DataFrame, precision: float = 0.97, max_candidates: int = 20_000
) -> Redactor:
    """Train a redactor on at most ``max_candidates`` from texts with labelled PII ``spans``.

    A candidate is positive if it matches a label's ``kind``, ``start`` and ``end``. A quarter of
    the texts is held out to calibrate the trees and to select, per kind, the lowest threshold of at
    least 0.5 that reaches ``precision``. If none does, all candidates of that kind are rejected.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {
                    "fold": row["fold"],
                    "features": bytes(extract_features(row["text"], span)),
                    "right": _as_label(span) in (row["spans"] or ()),
                }
                for row in batch.to_pylist()
                for line in prefilter_lines(row["text"])
                for span in find_candidate_spans(row["text"], *line)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    texts = labelled.select(
        uniform_draw("text").alias("fold"), text_or_empty().alias("text"), "spans"
    )
    schema = "fold DOUBLE, features BINARY, right BOOLEAN"
    candidates = materialize(texts.mapInArrow(featurize_batches, schema))
    sample_key = uniform_draw("fold", "features")
    sampled = candidates.filter(sample_key * candidates.count() < 2 * max_candidates)
    if not (
        rows := sampled.orderBy(sample_key, "right").limit(max_candidates).collect()
    ):
        return Redactor([], 1.0, dict.fromkeys(CANDIDATE_PATTERNS, np.inf))

    features = np.array([np.frombuffer(row.features, np.uint8) for row in rows])
    labels, held_out = np.array([(row.right, row.fold < 0.25) for row in rows]).T
    trees = fit_trees(features[~held_out], labels[~held_out])
    log_odds = predict_log_odds(trees, features[held_out])
    labels = labels[held_out]
    kinds = features[held_out, 0]
    slope = platt_slope(log_odds, labels)
    thresholds = {}
    for kind in CANDIDATE_PATTERNS:
        mask = kinds == KINDS.index(kind)
        thresholds[kind] = _find_precision_threshold(
            sigmoid(slope * log_odds[mask]), labels[mask], precision
        )
    return Redactor(trees, slope, thresholds)


def redact(docs: DataFrame, redactor: Redactor) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the redacted ``text`` for each row of ``docs``.

    Spans have a ``kind``, ``start`` and ``end`` in code points and a ``probability``, and are sorted
    by start, then kind. Rule-based spans are always kept, with probability 1, even if they overlap.
    Each run of overlapping spans is replaced in the text by the first one's kind, e.g. ``[EMAIL]``.

    The result depends only on the full text, so duplicate rows get the same result and other columns
    are ignored. Null and empty texts are unchanged and have no spans. Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        span_batches = (
            redactor.find(texts[chunk].to_pylist())
            for chunk in slice_by_size(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(s, pa.list_(pa.struct(SPAN_FIELDS))) for s in span_batches]
        )

    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
            pa.string(),
        )

    findings = docs.select(
        "doc_id",
        "text",
        F.arrow_udf(detect_spans, SPANS_SCHEMA)(text_or_empty()).alias("spans"),
    )
    redacted_text = F.arrow_udf(mask_texts, "string")("text", "spans")
    return findings.select("doc_id", "spans", redacted_text.alias("text"))


def _as_label(span: Span) -> dict:
    return span._replace(kind=span.kind.removeprefix("likely_"))._asdict()


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in 1 - np.geomspace(0.5, 1e-4, 40):
        if (
            selected := labels[probs >= threshold]
        ).size and selected.mean() >= precision:
            return float(threshold)
    return np.inf


def _resolve_overlaps(
    text: str, found: list[tuple[Span, float]], accepted: list[tuple[Span, float]]
) -> list:
    """Add accepted candidates by descending probability, skipping any already fully covered."""
    if accepted:
        covered = np.zeros(len(text), bool)
        for span, _ in found:
            covered[span.start : span.end] = True
        for span, prob in sorted(accepted, key=lambda pair: (-pair[1], pair[0])):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                found.append((span, prob))
    found.sort(key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind)))
    return [(*span, prob) for span, prob in found]


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += text[offset : span["start"]], f"[{span['kind'].upper()}]"
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]]) if spans else text
