"""Each pipeline stage's output feeds the next, including for edge-case rows and columns."""

from collections import Counter

import corpus_pipeline
from tests.helpers import collect_tuples, write_rows
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_token_files import checksum, reference_token_ids
from watchtally.sources.scratch import materialize

BENCHMARK_ITEM = generate_text("exam", 25)


def write_benchmark(directory):
    write_rows(
        f"{directory}/benchmark.parquet",
        [(1, BENCHMARK_ITEM)],
        "item_id BIGINT, text STRING",
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [make_document(n, generate_text(n, 80), "en", "web") for n in range(30)]
    rows += [
        make_document(n, generate_text(n, 80, "fr"), "fr", "books")
        for n in range(30, 60)
    ]
    rows += [
        make_document(60, rows[0][1].upper()),
        make_document(61, f"{generate_text(61)} {BENCHMARK_ITEM}"),
    ]
    write_benchmark(tmp_path)
    outputs = [
        make_corpus_df(
            spark, rows + [row for row in make_edge_case_documents() if row[0] != 904]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))

    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, lang_filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(doc_id for (doc_id,) in collect_tuples(output, "doc_id"))
        for output in outputs
    )
    assert raw - lang_filtered == Counter([900, 901, 902, None])
    assert lang_filtered - deduplicated == Counter([60, 905])
    assert deduplicated - decontaminated == Counter([61])
    assert mixed[30] == 3 and mixed.keys() <= decontaminated.keys()
    texts = collect_tuples(outputs[4], "doc_id", "text")
    expected = Counter(
        (doc_id, checksum(reference_token_ids(text))) for doc_id, text in texts
    )
    assert Counter(collect_tuples(outputs[5], "doc_id", "ids_crc32")) == expected


def test_empty_corpus_produces_empty_index(spark, tmp_path):
    write_benchmark(tmp_path)
    write_rows(f"{tmp_path}/documents.parquet", [], DOCUMENT_SCHEMA)
    index = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and index.isEmpty()
    )
