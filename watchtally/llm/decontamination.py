"""Detect and remove documents that contain exact or approximate copies of benchmark items."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from watchtally.llm.batches import (
    normalize_texts,
    build_normalization_table,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from watchtally.llm.corpus import text_or_empty
from watchtally.llm.edit_index import EditIndex, PackedTexts
from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.sources.scratch import materialize

LEAKS_SCHEMA = "content STRUCT<hash: LONG, size: INT>, item_id LONG, distance LONG"
SLICE_BYTES = 1 << 20


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag rows of ``docs`` that contain a benchmark item. Options are passed to ``find_leaks``.

    Returns one row per input row with ``doc_id``, ``contaminated``, the sorted ``item_ids``, and
    the minimum ``edit_distance`` (null if clean). Matching uses the full text and ignores other
    columns. Null and empty texts are clean, and duplicate rows get the same result. Duplicate items
    count once, and an item with a null id flags a row without appearing in ``item_ids``. An empty
    benchmark flags nothing, and empty input produces empty output.
    """
    return _with_leaks(docs, find_leaks(docs, benchmark, **options)).select(
        "row.doc_id",
        F.isnotnull("edit_distance").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edit_distance",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that ``flag_contamination`` marks as clean, with their columns unchanged."""
    docs_with_leaks = _with_leaks(docs, find_leaks(docs, benchmark, **options))
    return docs_with_leaks.filter("edit_distance IS NULL").select("row.*")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.1,
    target_recall: float = 0.95,
    min_item_chars: int = 24,
    block_chars: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Return the text's ``content`` key, ``item_id`` and ``distance`` for every benchmark match.

    Texts are normalized to lowercase letters and digits, with one space between words. An item has
    leaked if a substring of a text is within ``max_edit_ratio`` edits per character of it. Exact
    copies are always found, edited copies are found with ``target_recall``, and every match is
    verified by exact edit distance. Items shorter than ``min_item_chars`` are skipped because they
    would match by chance.

    The corpus is never shuffled. It is scanned once per ``block_chars`` characters of the
    benchmark, which bounds the size of the index sent to each task.
    """
    char_table = build_normalization_table(np.strings.isalnum)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    texts = docs.select(_content_key(), text_or_empty().alias("text"))
    leaks = [texts.selectExpr("content", "0L AS item_id", "0L AS distance").limit(0)]
    for block in range(n_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block
        ).collect()
        item_ids, item_texts = _collect_benchmark_items(
            rows, char_table, min_item_chars
        )
        if item_ids:
            index = EditIndex(item_texts, max_edit_ratio, target_recall, seed)
            leaks.append(materialize(_search_texts(texts, char_table, index, item_ids)))
    return reduce(DataFrame.union, leaks)


def _content_key() -> Column:
    size = F.octet_length(text_or_empty()).alias("size")
    return F.struct(F.xxhash64(text_or_empty()).alias("hash"), size).alias("content")


def _collect_benchmark_items(
    rows: list[Row], char_table: np.ndarray, min_chars: int
) -> tuple[list[int], PackedTexts]:
    """Return ids and normalized texts of items of at least ``min_chars``, in deterministic order."""
    rows = sorted(rows, key=lambda row: row.text)
    code_points, offsets = normalize_texts([row.text for row in rows], char_table)
    lengths = np.diff(offsets) - 1
    eligible = np.flatnonzero(lengths >= min_chars)
    texts = PackedTexts(
        code_points[concat_ranges(offsets[eligible], lengths[eligible])],
        lengths_to_offsets(lengths[eligible]),
    )
    return [rows[i].item_id for i in eligible], texts


def _search_texts(
    texts: DataFrame, char_table: np.ndarray, index: EditIndex, item_ids: list[int]
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_size(batch["text"], SLICE_BYTES)
            ):
                if matches := index.search(
                    PackedTexts(*normalize_texts(chunk["text"].to_pylist(), char_table))
                ):
                    yield pa.record_batch(
                        {
                            "content": chunk["content"].take(
                                [text_idx for text_idx, _ in matches]
                            ),
                            "item_id": pa.array(
                                [item_ids[item_idx] for _, item_idx in matches],
                                pa.int64(),
                            ),
                            "distance": list(matches.values()),
                        }
                    )

    return texts.mapInArrow(search_partition, LEAKS_SCHEMA)


def _with_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and join the aggregated leaks for its text."""
    leak_summary = materialize(
        leaks.groupBy("content").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("edit_distance"),
        )
    )
    keyed_docs = docs.select(_content_key(), F.struct("*").alias("row"))
    return look_up(
        keyed_docs,
        leak_summary,
        "content",
        "row.doc_id",
        is_broadcastable(leak_summary),
    )
