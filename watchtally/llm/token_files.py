"""Read and write a tokenized corpus, storing ids as frequency ranks so that most fit in one byte.

A corpus directory contains two Parquet tables. ``vocabulary`` maps each ``rank`` to its
``token_id`` and ``frequency``. ``tokens`` has one row per document, sorted by ``doc_id`` across
files in file name order. Each row holds ``n_tokens`` and the Stream VByte-encoded ranks as separate
``control`` and ``data`` bytes. Parquet is only a container, used because it provides atomic commits
on any storage that Spark can write to.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.llm import stream_vbyte
from watchtally.llm.batches import list_array, lengths_to_offsets, slice_by_size
from watchtally.llm.corpus import text_or_empty
from watchtally.llm.tokenizing import PACKED_ID, packed_ids, unpack_ids
from watchtally.operators.ordering import prefix_sum_across_partitions
from watchtally.session import overriding
from watchtally.sources.scratch import materialize, materialized

TOKENS_SCHEMA = "doc_id LONG, n_tokens LONG, control BINARY, data BINARY"
VOCABULARY_SCHEMA = "rank LONG, token_id LONG, frequency LONG"
SLICE_TOKENS = 1 << 18
SLICE_BYTES = SLICE_TOKENS * PACKED_ID.itemsize
# Each row is a full document, so Spark's default buffers would each use tens of megabytes per task.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def write_token_files(
    docs: DataFrame, corpus_dir: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each document in full, append ``end_id``, and write to a new ``corpus_dir``.

    Texts are tokenized once, and only the encoded rows are sorted. A null or empty text produces
    only ``end_id``. Rows are not deduplicated. Ties on ``doc_id`` are broken by a hash of the
    tokens, and null ids sort last. Other columns are ignored, and empty input writes empty tables.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ids = packed_ids(text_or_empty(), tokenizer_json, end_id).alias("ids")
    row_id = F.monotonically_increasing_id().alias("row")
    tokenized = docs.select(F.col("doc_id").cast("long"), ids, row_id)
    with (
        overriding(docs.sparkSession, SMALL_BATCH_CONF),
        materialized(tokenized, **FILE_OPTIONS) as tokenized,
    ):
        vocabulary = _rank_by_frequency(tokenized)
        vocabulary_df = docs.sparkSession.createDataFrame(vocabulary, VOCABULARY_SCHEMA)
        vocabulary_df.coalesce(1).write.parquet(f"{corpus_dir}/vocabulary")
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("control", "data"), "row"
        encoded = _encode(tokenized, vocabulary["token_id"].to_numpy())
        sorted_docs = (
            encoded.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("row")
        )
        sorted_docs.write.options(**FILE_OPTIONS).parquet(f"{corpus_dir}/tokens")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``n_tokens``, ``ids`` and ``ids_crc32``.

    ``part`` and ``row`` are the source file name and row index. The checksum is computed over the
    ids as little-endian 32-bit integers. Spark only decodes for the columns that a query uses.
    """
    vocabulary = (
        spark.read.schema(VOCABULARY_SCHEMA)
        .parquet(f"{corpus_dir}/vocabulary")
        .toArrow()
    )
    rank_to_id = vocabulary.sort_by("rank")["token_id"].to_numpy().astype("<i4")

    def decode_chunks(
        control: pa.Array, data: pa.Array, counts: pa.Array
    ) -> Iterator[tuple]:
        for row_slice in slice_by_size(data, SLICE_TOKENS):
            lengths = counts[row_slice].to_numpy()
            ranks = stream_vbyte.decode(control[row_slice], data[row_slice], lengths)
            yield rank_to_id.take(ranks), lengths_to_offsets(lengths)

    def decode_ids(control: pa.Array, data: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [list_array(*chunk) for chunk in decode_chunks(control, data, counts)]
        )

    def compute_checksums(
        control: pa.Array, data: pa.Array, counts: pa.Array
    ) -> pa.Array:
        chunks = decode_chunks(control, data, counts)
        checksums = (
            zlib.crc32(ids[start:end])
            for ids, offsets in chunks
            for start, end in pairwise(offsets)
        )
        return pa.array(checksums, pa.int64())

    encoded_cols = "control", "data", "n_tokens"
    tokens = spark.read.schema(TOKENS_SCHEMA).parquet(f"{corpus_dir}/tokens")
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(decode_ids, "array<int>")(*encoded_cols).alias("ids"),
        F.arrow_udf(compute_checksums, "long")(*encoded_cols).alias("ids_crc32"),
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.row_index").alias("row"),
    )


def token_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token offset ``start``, ``n_tokens`` and ``ids_crc32``."""
    with overriding(spark, SMALL_BATCH_CONF):
        doc_metadata = materialize(read_token_files(spark, corpus_dir).drop("ids"))
    with_offsets = prefix_sum_across_partitions(doc_metadata, "n_tokens", ["row"])
    return with_offsets.select(
        "doc_id", F.col("before").alias("start"), "n_tokens", "ids_crc32"
    )


def _rank_by_frequency(tokenized: DataFrame) -> pa.Table:
    """Rank the observed token ids by descending frequency, breaking ties by id.

    The collected result is bounded by the tokenizer's vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(batch["ids"], SLICE_BYTES):
                counts = np.bincount(
                    unpack_ids(batch["ids"][row_slice])[0], minlength=len(totals)
                )
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partition_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id LONG, count LONG"
    )
    frequencies = (
        partition_counts.groupBy("token_id")
        .agg(F.sum("count").alias("frequency"))
        .toArrow()
    )
    ranked = frequencies.sort_by(
        [("frequency", "descending"), ("token_id", "ascending")]
    )
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _encode(tokenized: DataFrame, rank_to_id: np.ndarray) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_size(batch["ids"], SLICE_BYTES)
            ):
                ids, counts = unpack_ids(chunk["ids"])
                control, data = stream_vbyte.encode(id_to_rank.take(ids), counts)
                columns = [chunk["doc_id"], counts, control, data, chunk["row"]]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "control", "data", "row"]
                )

    return tokenized.mapInArrow(encode_batches, f"{TOKENS_SCHEMA}, row LONG")
