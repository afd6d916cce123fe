"""Token files round-trip the exact IDs the tokenizer library produces for each full text."""

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.helpers import collect_dicts
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from watchtally.llm import stream_vbyte
from watchtally.llm.token_files import read_token_files, token_index, write_token_files
from watchtally.llm.tokenizing import CachingEncoder

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'<|aB1é \u0085 　\x1c\U0001f600",
    "  ",
    "'s",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_and_encoder(name="byte_bpe_50k.json"):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def reference_token_ids(text):
    return [
        *library_and_encoder()[0].encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_stream_vbyte_byte_layout():
    values = np.array([1, 256, 65536, 2**32 - 1, 7, 9])
    control, data = stream_vbyte.encode(values, np.array([5, 0, 1]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b"", b"\0"]
    assert [payload.hex() for payload in data.to_pylist()] == [
        "010001000001ffffffff07",
        "",
        "09",
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 32).map(lambda bits: 2**bits - 1)), min_size=1))
def test_stream_vbyte_round_trip(lists):
    values = np.array(sum(lists, []), np.uint32)
    counts = np.array(list(map(len, lists)))
    decoded = stream_vbyte.decode(*stream_vbyte.encode(values, counts), counts)
    assert decoded.tolist() == values.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = library_and_encoder(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        pa.concat_arrays(list(encoder.encode(pa.array(texts)))).to_pylist() == expected
    )


def test_writes_all_rows_in_order_with_frequent_ids_in_one_byte(spark, tmp_path):
    rows = [
        make_document(n * 37 % 101, generate_text(n, n)) for n in range(101)
    ] + make_edge_case_documents()
    write_token_files(make_corpus_df(spark, rows), f"{tmp_path}/out", tokenizer_file())

    stored = collect_dicts(
        read_token_files(spark, f"{tmp_path}/out").orderBy("part", "row")
    )
    expected = [(row[0], reference_token_ids(row[1])) for row in rows]
    assert sorted(((row["doc_id"], row["ids"]) for row in stored), key=str) == sorted(
        expected, key=str
    )
    table = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("out/tokens/*.parquet")))
    )
    assert table["doc_id"].to_pylist() == [
        *range(101),
        *range(900, 906),
        905,
        905,
        None,
        None,
    ]
    assert sum(map(len, table["data"].to_pylist())) < 1.2 * sum(
        table["n_tokens"].to_pylist()
    )

    index = token_index(spark, f"{tmp_path}/out").orderBy("start").collect()
    starts = accumulate((len(row["ids"]) for row in stored), initial=0)
    assert list(map(tuple, index)) == [
        (row["doc_id"], start, len(row["ids"]), checksum(row["ids"]))
        for row, start in zip(stored, starts)
    ]


def test_token_ids_pass_through_jvm_as_binary_in_small_batches(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_write = DataFrameWriter.parquet
    original_batch_size = spark.conf.get(conf_key)
    dtypes = {}
    batch_sizes = []

    def record_write(writer, *args, **kwargs):
        dtypes.update(writer._df.dtypes)
        batch_sizes.append(int(spark.conf.get(conf_key)))
        original_write(writer, *args, **kwargs)

    texts = ["", generate_text(1), None, "", generate_text(2)]
    docs = make_corpus_df(
        spark, [make_document(*row) for row in enumerate(texts)]
    ).coalesce(1)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    write_token_files(docs, f"{tmp_path}/out", tokenizer_file(), end_id=70_000)
    index = token_index(spark, f"{tmp_path}/out").orderBy("start").collect()

    expected = [checksum([*reference_token_ids(text)[:-1], 70_000]) for text in texts]
    assert [row.ids_crc32 for row in index] == expected
    assert dtypes["ids"] == "binary" and "ids_crc32" in dtypes
    assert max(batch_sizes) <= 128 and spark.conf.get(conf_key) == original_batch_size


def test_empty_corpus_writes_empty_files(spark, tmp_path):
    write_token_files(make_corpus_df(spark, []), f"{tmp_path}/out", tokenizer_file())
    assert token_index(spark, f"{tmp_path}/out").isEmpty()
