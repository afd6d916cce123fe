"""Tests for partitioned tables, serving stores and the export folder, including failure recovery."""

import json
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    make_arrow_table,
    at,
    list_parquet_files,
    day,
    make_df,
    collect_tuples,
    write_rows,
)
from watchtally.schemas import METRICS, TOP_MOVIES
from watchtally.sources import partitioned
from watchtally.sources.files import Folder
from watchtally.sources.jdbc import JdbcServingStore
from watchtally.sources.partitioned import MergeOnReadTable, PartitionedTable
from watchtally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    keeps_only_its_result,
    materialize,
    new_run_folder,
    get_shared_folder,
)

FIRST = day("2024-01-01")
SECOND = day("2024-01-02")
THIRD = day("2024-01-03")
NOON = at("2024-01-03T12:00")
NUMBERS_SCHEMA = "number INT, day DATE"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, f"{tmp_path}/table", NUMBERS_SCHEMA, "day"
    )
    partitioned_table.append(
        make_df(spark, [(1, FIRST), (2, SECOND), (3, THIRD)], NUMBERS_SCHEMA)
    )
    return partitioned_table


def make_ranking_rows(*movies, ranking_date=FIRST):
    return [
        (ranking_date, rank, movie, 7, NOON) for rank, movie in enumerate(movies, 1)
    ]


def make_serving_tables(spark, ranking_rows, dau=1.0):
    return {
        TOP_MOVIES: make_df(spark, ranking_rows, TOP_MOVIES.schema),
        METRICS: make_df(
            spark, [(FIRST, "DAU", "scope", "all", dau, NOON)], METRICS.schema
        ),
    }


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = PartitionedTable(spark, f"{tmp_path}/absent", NUMBERS_SCHEMA, "day")
    assert missing_table.read().dtypes == [("number", "int"), ("day", "date")]
    assert missing_table.read().isEmpty() and missing_table.read([FIRST]).isEmpty()
    with pytest.raises(FileNotFoundError):
        missing_table.existing()


def test_read_prunes_partitions(table):
    files = table.read([SECOND, day("2030-01-01")]).inputFiles()
    assert files and all("day=2024-01-02" in name for name in files)


def test_replace_overwrites_or_clears_only_target_partitions(spark, table):
    original_files = list_parquet_files(f"{table.path}/day={THIRD}")
    for _ in range(2):
        table.replace(
            make_df(spark, [(10, FIRST), (30, THIRD)], NUMBERS_SCHEMA), [FIRST, SECOND]
        )
        assert collect_tuples(spark.read.parquet(table.path)) == [
            (3, THIRD),
            (10, FIRST),
        ]
    assert list_parquet_files(f"{table.path}/day={THIRD}") == original_files


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = make_df(spark, [(0, FIRST)], NUMBERS_SCHEMA).withColumn(
        "number", F.expr("int(1 / number)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, [FIRST, SECOND])
    assert table.read().count() == 3


def test_supports_min_and_max_partition_dates(spark, table):
    boundary_rows = [(0, day("0001-01-01")), (9, day("9999-12-31"))]
    table.replace(
        make_df(spark, boundary_rows, NUMBERS_SCHEMA), [d for _, d in boundary_rows]
    )
    assert (
        collect_tuples(table.read(table.partitions() - {FIRST, SECOND, THIRD}))
        == boundary_rows
    )


def test_prepare_recovers_interrupted_rewrite(table, monkeypatch):
    def truncate_then_interrupt(_, partitions):
        table._empty(partitions)
        raise KeyboardInterrupt

    doubled_df = table.read([FIRST, SECOND]).withColumn("number", F.col("number") * 2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_overwrite", truncate_then_interrupt)
        table.rewrite(doubled_df, [FIRST, SECOND], tag="doubling")
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(table.read([FIRST]), [FIRST])

    table.prepare()
    assert collect_tuples(table.read()) == [(2, FIRST), (3, THIRD), (4, SECOND)]
    assert table.last_tag() == "doubling"


def test_rewrite_recovery_with_different_schema_preserves_columns(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_overwrite", lambda *_: 1 / 0)
        table.rewrite(table.read([FIRST]), [FIRST])
    PartitionedTable(spark, table.path, "other INT, day DATE", "day").prepare()
    assert collect_tuples(table.read([FIRST])) == [(1, FIRST)]


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, table):
    orphaned_dir = (
        f"{table.path}/_temporary/0/task_202401010000_0000_m_000000/day={FIRST}"
    )
    write_rows(f"{orphaned_dir}/part-0.parquet", [(10,)], "number INT")
    table.append_missing(
        make_df(spark, [(1, FIRST), (10, FIRST)], NUMBERS_SCHEMA), ["number"]
    )
    assert collect_tuples(table.read([FIRST])) == [(1, FIRST), (10, FIRST)]


def test_appends_are_merged_on_read_and_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    def get_daily_max(df):
        return df.groupBy("day").agg(F.max("number").alias("number"))

    monkeypatch.setattr(partitioned, "APPENDS_PER_FOLD", 3)
    table = MergeOnReadTable(
        spark, str(tmp_path), NUMBERS_SCHEMA, "day", combine=get_daily_max
    )
    file_counts = []
    for number in (5, 5, 2):
        table.append(make_df(spark, [(number, FIRST)], NUMBERS_SCHEMA))
        table.fold([FIRST, SECOND])
        file_counts.append(len(list_parquet_files(tmp_path)))
        assert collect_tuples(table.read()) == [(5, FIRST)]
    assert file_counts == [1, 2, 1]


def test_successful_rewrite_removes_staging_files(table):
    table.rewrite(table.read([FIRST]), [FIRST])
    assert all(name.startswith("day=") for name in list_parquet_files(table.path))


@pytest.mark.parametrize("raises", [False, True])
def test_put_in_place_overwrites_target_when_plain_rename_fails(
    spark, tmp_path, raises
):
    def fail_rename(source, target):
        return raises and filesystem.create(target, False)

    (tmp_path / "draft").write_text("new")
    (tmp_path / "final").write_text("old")
    folder = Folder(spark, str(tmp_path))
    filesystem = folder._system
    delegated_methods = {
        name: getattr(filesystem, name) for name in ("exists", "isDirectory", "getUri")
    }
    folder._system = SimpleNamespace(rename=fail_rename, **delegated_methods)
    folder.put_in_place("draft", "final")
    folder._system = filesystem
    assert (folder.names(), folder.read_text("final")) == (["final"], "new")


class InProcessStore(JdbcServingStore):
    """Test store that replaces JDBC with in-process DuckDB, whose SQL is PostgreSQL-compatible."""

    def __init__(self, spark, database):
        super().__init__(spark, "unused")
        self.database = database

    def _stage(self, df, table):
        staged_df = df.withColumnRenamed("value", "value_numeric")
        self.database.cursor().from_arrow(staged_df.union(staged_df).toArrow()).create(
            table
        )

    def _query(self, statement):
        return self.spark.createDataFrame(self.database.sql(statement).to_arrow_table())

    def _connect(self):
        cursor = self.database.cursor()
        return SimpleNamespace(
            setAutoCommit=lambda _: cursor.begin(),
            createStatement=lambda: cursor,
            commit=cursor.commit,
            rollback=cursor.rollback,
            close=cursor.close,
        )


def test_jdbc_publish_is_atomic(spark):
    with duckdb.connect() as database:
        store = InProcessStore(spark, database)

        def read_top_movies():
            return (
                database.sql("FROM top_movies_daily ORDER BY rank")
                .to_arrow_table()
                .to_pylist()
            )

        store.publish(make_serving_tables(spark, make_ranking_rows("a", "b")))
        store.publish(make_serving_tables(spark, make_ranking_rows("z")))
        with pytest.raises(duckdb.ConstraintException):
            store.publish(
                make_serving_tables(spark, make_ranking_rows("never"), dau=None),
                replacing=[FIRST],
            )
        assert (
            read_top_movies()
            == make_arrow_table(
                make_ranking_rows("z", "b"), TOP_MOVIES.schema
            ).to_pylist()
        )

        snapshot = store.read()
        store.publish(
            make_serving_tables(spark, make_ranking_rows("y"), dau=2.0),
            replacing=[FIRST],
        )
        assert collect_tuples(snapshot[TOP_MOVIES]) == make_ranking_rows("z", "b")
        assert collect_tuples(snapshot[METRICS], "value_numeric") == [(1.0,)]
        assert [row["movie_id"] for row in read_top_movies()] == ["y"]
        assert len(database.sql("SHOW TABLES").fetchall()) == 3


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first_path = new_run_folder(spark, "job")
    second_path = new_run_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_nested_steps_clean_up_intermediate_results(spark):
    def input_files_exist(df):
        return all(
            Path(name.removeprefix("file://")).exists() for name in df.inputFiles()
        )

    def run_outer_step(df):
        intermediate_dfs.append(keeps_only_its_result(materialize)(df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    intermediate_dfs = []
    result_df = keeps_only_its_result(run_outer_step)(spark.range(3))
    assert (
        result_df.count() == 6
        and input_files_exist(result_df)
        and not input_files_exist(intermediate_dfs[0])
    )


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
