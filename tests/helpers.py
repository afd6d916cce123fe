"""Helpers for building small test tables and comparing results."""

import itertools
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from watchtally import schemas

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_event_id_counter = itertools.count(1)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text):
    return date.fromisoformat(text)


def from_epoch_seconds(seconds):
    return EPOCH + timedelta(seconds=seconds)


def make_uuid(number):
    return f"00000000-0000-4000-8000-{number:012d}"


def make_event(time, user, kind="VIEW_STARTED", movie="movie-1", **overrides):
    """Build a view event row, by default with a unique id and ingested at its event time."""
    return {
        "event_id": make_uuid(next(_event_id_counter)),
        "user_id": user,
        "movie_id": movie,
        "event_type": kind,
        "event_time": at(time),
        "device_type": "DESKTOP",
        "session_id": f"session-{user}",
        "progress_seconds": 0,
        "search_query": "something" if kind == "SEARCHED" else None,
        "ingested_at": at(time),
    } | overrides


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL schema of ``name TYPE`` pairs."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in schemas.parse_schema_fields(schema).items()
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark, rows, schema=schemas.VIEW_EVENT):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_rows(path, rows, schema=schemas.VIEW_EVENT):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(result):
    """Collect a result as a list of dicts with timezone-aware timestamps."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_tuples(result, *columns):
    """Collect a result as sorted tuples, optionally selecting only the given columns."""
    rows = [
        tuple(row[name] for name in columns or row) for row in collect_dicts(result)
    ]
    return sorted(rows, key=_row_sort_key)


def query_duckdb(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_rows_equal(actual, expected):
    """Assert equal columns and rows, ignoring row order and float error from summation order."""
    actual = collect_dicts(actual)
    expected = collect_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert not actual or list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])}"
    for got, wanted in zip(collect_tuples(actual), collect_tuples(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} instead of {wanted}"


def list_parquet_files(folder):
    """List relative paths of the Parquet files under a folder. They change when it is rewritten."""
    return sorted(
        str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")
    )


def corrupt_parquet_files(folder):
    """Overwrite the Parquet files under a folder with invalid bytes so that any read fails."""
    assert list_parquet_files(folder)
    for name in list_parquet_files(folder):
        Path(folder, name).write_bytes(b"not Parquet")


def _collect_stage_attempts(spark, action):
    sc = spark.sparkContext._jsc.sc()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    status_store = sc.statusStore()
    jobs = range(first_job_id, sc.dagScheduler().numTotalJobs())
    stages = {
        stage
        for job in jobs
        for stage in converters.asJava(status_store.job(job).stageIds())
    }
    # Long sessions evict skipped stages first, even recent ones. They read no data, so ignore them.
    retained_stages = filter(spark.sparkContext.statusTracker().getStageInfo, stages)
    attempts = [status_store.lastStageAttempt(stage) for stage in retained_stages]
    num_completed = sum(
        attempt.status().toString() == "COMPLETE" for attempt in attempts
    )
    assert num_completed == sum(
        status_store.job(job).numCompletedStages() for job in jobs
    )
    return attempts


def count_records_read(spark, action):
    """Run an action and return the number of records its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_attempts(spark, action))


def count_bytes_written(spark, action):
    """Run an action and return its total shuffle write and output bytes."""
    stages = _collect_stage_attempts(spark, action)
    return sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def _row_sort_key(row):
    exact_first = sorted(
        row, key=lambda value: isinstance(value, float) or value is None
    )
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in exact_first
    ]
