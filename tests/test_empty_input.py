"""Check that every query handles empty input tables."""

import inspect

import pytest

from tests.awkward import WRITER_SCHEMAS
from tests.helpers import write_rows
from watchtally.queries import (
    alerting,
    estimates,
    ingestion,
    learning,
    product,
    publishing,
    raw_events,
    requests,
    telemetry,
    viewing,
)
from watchtally.sources import inputs

EVENT_MODULES = (
    ingestion,
    raw_events,
    product,
    publishing,
    viewing,
    estimates,
    learning,
)
QUERIES = [
    function
    for module in (*EVENT_MODULES, requests, telemetry, alerting)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for _, table in inspect.getmembers(
        inputs, lambda member: isinstance(member, inputs.Input)
    ):
        rows = (
            [("1", "events", WRITER_SCHEMAS[1])]
            if table is inputs.WRITER_SCHEMAS
            else []
        )
        write_rows(
            f"{input_dir}/{table.name}.parquet/part-0.parquet", rows, table.schema
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def counts(spark, empty_dir, run_ahead):
    return run_ahead(lambda query: query(spark, empty_dir).count())


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_input(request, counts, query):
    assert counts[request.node.name].result() == (
        3 if query is alerting.sli_gate else 0
    )
