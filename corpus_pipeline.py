"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last return rows from their input and preserve its schema. Every stage handles nulls, duplicate rows
and texts of any length, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from watchtally.llm import decontamination, language_id, mixing, simhash
from watchtally.llm.corpus import read_table
from watchtally.llm.queries import encode_and_index
from watchtally.sources.scratch import materialize, new_run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Unlabelled rows are classified too, but if no row has a label, no language is recognised.
    """
    return language_id.filter_identified(docs, language_id.fit_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights 5, 2, 1, 5, ... Drop empty texts."""
    return mixing.mix_documents(docs, mixing.assign_cyclic_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return the file index."""
    return encode_and_index(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the token file index.

    Each stage's result is materialized under the stage name in a new ``output`` folder, created in
    the shared folder by default. Token files are written to its ``token_files`` subfolder.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_run_folder(spark, "corpus")
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir), f"{output}/{name}")
    index = last_stage(spark, docs, sf_dir, f"{output}/token_files")
    return materialize(index, f"{output}/{last_name}")
