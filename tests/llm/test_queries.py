"""Validate the built-in queries on sample tables against Python references or held-out rows."""

import os
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from tests.helpers import assert_rows_equal, read_rows, collect_dicts, collect_tuples
from tests.llm import (
    test_embedding_dedup,
    test_lm_scoring,
    test_personal_data,
    test_secret_scan,
    test_simhash,
)
from tests.llm.helpers import split_words
from tests.llm.test_token_files import checksum, reference_token_ids
from watchtally.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return collect_tuples(read_rows(folder, "documents"))


def test_embedding_duplicates(spark, folder):
    vectors = collect_tuples(read_rows(folder, "embeddings"), "vec_id", "embedding")
    expected = test_embedding_dedup.brute_force(vectors, 0.95)
    assert collect_tuples(queries.embedding_duplicates(spark, folder)) == expected


def test_deduplicated_lines(spark, folder, rows):
    result = collect_dicts(queries.deduplicated_lines(spark, folder))
    input_lines = {line for row in rows for line in row[1].splitlines()}
    output_lines = [line for row in result for line in row["text"].splitlines()]
    assert len(result) == len(rows) and len(output_lines) == len(set(output_lines))
    assert set(output_lines) < input_lines and len(output_lines) > 0.85 * len(
        input_lines
    )


def test_secret_findings(spark, folder, rows):
    result = queries.secret_findings(spark, folder).drop("spans", "verdicts")
    assert collect_tuples(result) == collect_tuples(
        test_secret_scan.base_digest(*row[:2]) for row in rows
    )


def test_source_mix(spark, folder, rows):
    plan = collect_dicts(queries.source_mix(spark, folder))
    assert collect_tuples(plan, "doc_id", "size") == [
        (row[0], len(split_words(row[1]))) for row in rows
    ]
    sampled_words = Counter()
    targets = {row["source"]: row["target"] for row in plan}
    for row in plan:
        sampled_words[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan))
    assert sampled_words == pytest.approx(targets, abs=max(row["size"] for row in plan))


def test_benchmark_leaks(spark, folder, rows):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        (item_id, normalize(text))
        for item_id, text in collect_tuples(read_rows(folder, "benchmark"))
    ]
    texts = [(row[0], normalize(row[1])) for row in rows]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_tuples(queries.benchmark_leaks(spark, folder), "doc_id", "item_ids")
        == expected
    )


def test_document_languages(spark, folder, rows):
    result = queries.document_languages(spark, folder)
    predictions = collect_tuples(result.filter("held_out"), "doc_id", "lang_pred")
    held_out = [(row[0], row[2]) for row in rows if zlib.crc32(b"%d" % row[0]) % 4 == 2]
    assert len(predictions) == len(held_out) and len(
        {*predictions} & {*held_out}
    ) >= 0.95 * len(held_out)


def test_encoded_documents(spark, folder, rows):
    token_ids = [reference_token_ids(row[1]) for row in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert collect_tuples(queries.encoded_documents(spark, folder)) == expected


def test_language_model_scores(spark, folder, rows):
    scores = collect_dicts(queries.language_model_scores(spark, folder))
    expected = test_lm_scoring.reference_base_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in scores], expected
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )


def test_simhash_duplicates(spark, folder, rows):
    components = collect_tuples(test_simhash.brute_force(rows))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in components
    ]
    assert collect_tuples(queries.simhash_duplicates(spark, folder)) == expected


def test_personal_data_findings(spark, folder, rows):
    result = collect_tuples(queries.personal_data_findings(spark, folder))
    expected = collect_tuples(
        test_personal_data.reference_base_digest(*row[:2]) for row in rows
    )
    assert [row[:-1] for row in result] == expected
    for row, (*_, spans) in zip(rows, result):
        assert not spans or re.search("[0-9]{2}", row[1])
        assert "card" in spans or not re.search(r"(?<!\S)[0-9]{16}(?!\S)", row[1])
