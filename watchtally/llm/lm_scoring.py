"""Document likelihood scoring with a recurrent language model trained on the corpus.

Each frequent word has a dedicated token. Other words are hashed into shared tokens by their first
and last byte, and split the token's probability in proportion to their smoothed counts. This keeps
the network small for any vocabulary size and its scores comparable to the unigram baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.batches import (
    SMALL_BATCH_CONF,
    SPACE,
    binary_array,
    flatten_bytes,
    flat_items,
    list_array,
    lengths_to_offsets,
    find_indices,
    slice_by_size,
)
from watchtally.llm.corpus import text_or_empty
from watchtally.llm.gru import END_TOKEN, Network
from watchtally.session import overriding
from watchtally.sources.scratch import materialize, new_run_folder

SMOOTHING = 0.1
NUM_HASH_BUCKETS = 509
# Limit word length to bound the size of the vocabulary shipped with each task.
MAX_VOCAB_WORD_BYTES = 48
SLICE_BYTES = 1 << 20
SLICE_TOKENS = 1 << 21
# Target number of tokens per replica in each round, with at most one replica per core.
TOKENS_PER_REPLICA = 1_000_000
AVERAGING_TASKS = 4
ENCODED_SCHEMA = (
    "row LONG, doc_id LONG, held_out BOOLEAN, tokens ARRAY<SHORT>, unlisted ARRAY<BINARY>, "
    "log_counts DOUBLE, log_masses DOUBLE"
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words``, their ``counts``, and each token's smoothed count (``masses``).

    The first word is the empty string, which marks the end of a document.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    train_tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden_size: int = 16,
    own_tokens: int = 2048,
    listed_words: int = 1 << 19,
    rounds: int = 4,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    Training runs one epoch split into ``rounds``, averaging the model replicas after each round.
    Counts for the top ``listed_words`` words are shipped with the tasks; exact counts for
    out-of-vocabulary (OOV) words come from a join.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and two log10 probabilities: ``base_score`` from unigram counts
    with add-0.1 smoothing, and ``score`` from the network. Null or empty text has only the end
    token, and long texts are not truncated. Duplicate rows are all used in training and get the
    same scores up to rounding. A null ``held_out`` is treated as false. Other columns are ignored.
    Empty input produces empty output.
    """
    if (
        not 0
        < own_tokens
        <= min(listed_words, np.iinfo(np.int16).max - NUM_HASH_BUCKETS)
    ):
        raise ValueError(
            "own_tokens must be among the listed words and fit 16-bit tokens"
        )
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    df = docs.select(
        F.col("doc_id").cast("long"), held_out, text_or_empty().alias("text")
    )
    with overriding(docs.sparkSession, SMALL_BATCH_CONF):
        counts = materialize(_count_words(df.filter("NOT held_out")))
        vocabulary = _build_vocabulary(counts, own_tokens, listed_words)
        encoded = _encode_documents(df, vocabulary, rounds)

    network = Network.from_frequencies(vocabulary.masses, hidden_size, seed)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_replicas = min(
        vocabulary.train_tokens // (rounds * TOKENS_PER_REPLICA) + 1, num_cores
    )
    for i in range(rounds):
        train_df = encoded.filter((F.col("turn") == i) & ~F.col("held_out"))
        network = _train_round(
            network, train_df, num_replicas, learning_rate * (1 - i / rounds)
        )

    smoothed_total = vocabulary.train_tokens + SMOOTHING * (vocabulary.distinct + 1)
    oov_stats = _count_oov_words(encoded, counts)
    scored = _score_with_network(encoded, network).join(oov_stats, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(smoothed_total))).alias(
            "base_score"
        ),
        (F.col("log_tokens") + log_counts - F.col("log_masses")).alias("score"),
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, ending each with an empty word. Return the words and per-text offsets."""
    words, lengths = [], []
    for s in slice_by_size(texts, SLICE_BYTES):
        # Append two spaces: one terminates the last word, the other marks the empty end word.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts[s]).cast("string"), " ", " "
        )
        data, offsets = flatten_bytes(padded)
        in_word = (data != SPACE) & (data - ord("\t") > ord("\r") - ord("\t"))
        is_word_start = in_word & ~np.roll(in_word, 1)
        is_word_start[offsets[1:] - 1] = True
        word_starts = np.flatnonzero(is_word_start)
        word_offsets = (
            np.cumsum(in_word, dtype=np.int32)[word_starts] - in_word[word_starts]
        )
        words.append(
            binary_array(data[in_word], np.append(word_offsets, word_offsets[-1]))
        )
        lengths.append(np.diff(np.searchsorted(word_starts, offsets)))
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return encoded, lengths_to_offsets(np.concatenate(lengths))


def _hash_to_bucket(words: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(words)
    first, last = np.append(data, np.uint8(0))[[offsets[:-1], offsets[1:] - 1]].astype(
        np.int64
    )
    return pa.array(
        np.where(np.diff(offsets), (first * 131 + last) % NUM_HASH_BUCKETS, 0)
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = _words(batch["text"])
            yield pa.record_batch(
                {"word": words.dictionary, "count": np.bincount(words.indices)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word BINARY, count LONG"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, own_tokens: int, listed_words: int
) -> Vocabulary:
    eligible = counts.filter(F.length("word") <= MAX_VOCAB_WORD_BYTES)
    # Prefilter on a lower bound for the count so that tasks do not each return a full top-k list.
    histogram = (
        eligible.groupBy(F.floor(F.log2("count")).alias("power")).count().collect()
    )
    min_count, num_above = 0, 0
    for power, n in sorted(histogram, reverse=True):
        min_count = 2**power if num_above < listed_words else min_count
        num_above = num_above + n
    is_end = F.length("word") == 0
    top_words = (
        eligible.filter(is_end | (F.col("count") >= min_count))
        .orderBy(is_end.desc(), F.desc("count"), "word")
        .limit(listed_words)
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    top_counts = top_words["count"].to_numpy()

    bucket = F.arrow_udf(_hash_to_bucket, "long")("word").alias("token")
    stats = (
        counts.select(bucket, "count")
        .groupBy("token")
        .agg(F.sum("count"), F.count("*"))
    )
    bucket_ids, totals, distinct_counts = (
        column.to_numpy() for column in stats.toArrow().columns
    )
    bucket_masses = np.full(NUM_HASH_BUCKETS, SMOOTHING)
    bucket_masses[bucket_ids] += totals + SMOOTHING * distinct_counts
    word_masses = top_counts[:own_tokens] + SMOOTHING
    np.subtract.at(
        bucket_masses, _hash_to_bucket(words[:own_tokens]).to_numpy(), word_masses
    )
    masses = np.concatenate(
        [word_masses if len(word_masses) else [SMOOTHING], bucket_masses]
    )
    return Vocabulary(
        words, top_counts, masses, int(totals.sum()), int(distinct_counts.sum())
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, rounds: int
) -> DataFrame:
    """Write each row's tokens, log sums and OOV words, partitioned by training round (``turn``)."""
    own_tokens = len(vocabulary.masses) - NUM_HASH_BUCKETS

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
        log_masses = np.log10(vocabulary.masses)
        for batch in batches:
            words, offsets = _words(batch["text"])
            distinct = words.dictionary
            indices = words.indices.to_numpy()
            rank = find_indices(distinct, vocabulary.words)
            hash_ids = own_tokens + _hash_to_bucket(distinct).to_numpy()
            token_ids = np.where(
                (rank >= 0) & (rank < own_tokens), rank, hash_ids
            ).astype(np.int16)
            token_ids[indices[-1]] = END_TOKEN
            oov = np.flatnonzero((rank < 0)[indices])
            columns = {
                "tokens": list_array(token_ids[indices], offsets),
                "unlisted": list_array(
                    distinct.take(indices[oov]), oov.searchsorted(offsets)
                ),
                "log_counts": np.add.reduceat(log_counts[rank][indices], offsets[:-1]),
                "log_masses": np.add.reduceat(
                    log_masses[token_ids][indices], offsets[:-1]
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names[:3]} | columns
            )

    indexed = docs.select(F.monotonically_increasing_id().alias("row"), "*")
    round_idx = F.pmod(F.hash("row"), F.lit(rounds))
    encoded = indexed.mapInArrow(encode_batches, ENCODED_SCHEMA).withColumn(
        "turn", round_idx
    )
    path = new_run_folder(docs.sparkSession, "encoded")
    encoded.write.partitionBy("turn").parquet(path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(path)


def _train_round(
    network: Network, train_df: DataFrame, num_replicas: int, learning_rate: float
) -> Network:
    """Train one replica per partition of ``train_df`` and average them, weighted by token count."""

    def to_record_batch(total: np.ndarray, num_tokens: int) -> pa.RecordBatch:
        return pa.record_batch(
            {"total": [total.astype(float).tobytes()], "tokens": [num_tokens]}
        )

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = []

        def iter_token_streams() -> Iterator[np.ndarray]:
            for batch in batches:
                stream, _ = flat_items(batch["tokens"])
                token_counts.append(len(stream))
                yield stream

        weights = network.trained(iter_token_streams(), learning_rate).weights
        yield to_record_batch(weights * sum(token_counts), sum(token_counts))

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(network.weights))
        num_tokens = 0
        for batch in batches:
            total += (
                flatten_bytes(batch["total"])[0]
                .view(float)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
            num_tokens += pc.sum(batch["tokens"]).as_py()
        yield to_record_batch(total, num_tokens)

    schema = "total BINARY, tokens LONG"
    shards = train_df.select("row", "tokens").repartition(num_replicas)
    replicas = (
        shards.sortWithinPartitions(F.xxhash64("row"))
        .drop("row")
        .mapInArrow(train_replica, schema)
    )
    partial_sums = (
        replicas.repartition(AVERAGING_TASKS).mapInArrow(sum_weights, schema).collect()
    )
    if not (num_tokens := sum(row.tokens for row in partial_sums)):
        return network
    mean_weights = sum(np.frombuffer(row.total) for row in partial_sums) / num_tokens
    return Network(network.layout, mean_weights.astype(np.float32))


def _score_with_network(encoded: DataFrame, network: Network) -> DataFrame:
    def score_batch(tokens: pa.Array) -> pa.Array:
        chunks = (flat_items(tokens[s]) for s in slice_by_size(tokens, SLICE_TOKENS))
        return pa.array(
            np.concatenate([network.log_likelihoods(*c) for c in chunks]) / np.log(10)
        )

    return encoded.withColumns(
        {
            "n_tokens": F.size("tokens").cast("long"),
            "n_listed": (F.size("tokens") - F.size("unlisted")).cast("long"),
            "log_tokens": F.arrow_udf(score_batch, "double")("tokens"),
        }
    ).drop("tokens", "unlisted")


def _count_oov_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each row's OOV words seen in training and compute their contribution to its score.

    Frequent words are in the vocabulary, so this join has almost no hot keys.
    """
    oov_words = encoded.select("row", F.explode("unlisted").alias("word"))
    gain = F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain")
    matched = oov_words.join(counts.hint("shuffle_hash"), "word")
    return matched.groupBy("row").agg(F.count("*").alias("n_found"), gain)
