"""JDBC serving store for a relational database such as PostgreSQL."""

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.schemas import (
    COHORTS,
    METRICS,
    SECTIONS,
    SERVING_COLUMN_RENAMES,
    TOP_MOVIES,
    Section,
    parse_schema_fields,
)
from watchtally.session import run_concurrently
from watchtally.sources.scratch import materialize

# Serving table names that downstream applications query.
TABLE_NAMES = {
    METRICS: "metrics_daily",
    TOP_MOVIES: "top_movies_daily",
    COHORTS: "retention_cohort_daily",
}

_SQL_TYPES = {
    "STRING": "TEXT",
    "DOUBLE": "DOUBLE PRECISION",
    "TIMESTAMP": "TIMESTAMPTZ",
}


class JdbcServingStore:
    """A JDBC-backed ``ServingStore``. Requires the database's JDBC driver on the classpath.

    Executors write to per-run staging tables, which are then upserted in a single transaction.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def publish(
        self, dfs: Mapping[Section, DataFrame], replacing: Collection[date] = ()
    ) -> None:
        run_id = uuid.uuid4().hex
        staging = {section: f"{TABLE_NAMES[section]}_{run_id}" for section in dfs}
        try:
            run_concurrently(
                self.spark, (partial(self._stage, dfs[s], staging[s]) for s in dfs)
            )
            self._transact(build_publish_statements(staging, replacing))
        finally:
            self._transact(
                f"DROP TABLE IF EXISTS {table}" for table in staging.values()
            )

    def read(self) -> dict[Section, DataFrame]:
        """Read all three tables in a single query to get a consistent snapshot."""
        snapshot = materialize(self._query(build_snapshot_query()))
        return {
            section: snapshot.filter(F.col("section") == section.name).select(
                *parse_schema_fields(section.serving_schema)
            )
            for section in SECTIONS
        }

    def _query(self, statement: str) -> DataFrame:
        subquery = f"({statement}) AS served"
        return self.spark.read.jdbc(self.url, subquery, properties=self.properties)

    def _stage(self, df: DataFrame, table: str) -> None:
        writer = df.withColumnsRenamed(SERVING_COLUMN_RENAMES).write
        writer.jdbc(self.url, table, properties=self.properties)

    def _transact(self, statements: Iterable[str]) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)


def build_snapshot_query() -> str:
    """Build a union of the serving tables, tagged by ``section``, with missing columns as null."""
    fields = {
        section: parse_schema_fields(section.serving_schema) for section in SECTIONS
    }
    sql_types = {
        name: _SQL_TYPES.get(t, t) for s in SECTIONS for name, t in fields[s].items()
    }

    def build_select(section: Section) -> str:
        columns = ", ".join(
            (
                f'"{name}"'
                if name in fields[section]
                else f'CAST(NULL AS {sql_type}) AS "{name}"'
            )
            for name, sql_type in sql_types.items()
        )
        return (
            f"SELECT '{section.name}' AS section, {columns} FROM {TABLE_NAMES[section]}"
        )

    return " UNION ALL ".join(map(build_select, SECTIONS))


def build_publish_statements(
    staging_tables: Mapping[Section, str], replacing: Collection[date] = ()
) -> Iterator[str]:
    """Yield SQL to create any missing serving tables and upsert from ``staging_tables``."""
    for section in SECTIONS:
        fields = parse_schema_fields(section.serving_schema).items()
        columns = (
            f'"{name}" {_SQL_TYPES.get(dtype, dtype)} NOT NULL'
            for name, dtype in fields
        )
        definition = (
            f"{', '.join(columns)}, PRIMARY KEY ({_format_column_list(section.keys)})"
        )
        yield f"CREATE TABLE IF NOT EXISTS {TABLE_NAMES[section]} ({definition})"
    for section, source in staging_tables.items():
        table, names = TABLE_NAMES[section], parse_schema_fields(section.serving_schema)
        if replacing:
            days = ", ".join(f"DATE '{day.isoformat()}'" for day in replacing)
            yield f'DELETE FROM {table} WHERE "{section.day}" IN ({days})'
        updates = ", ".join(
            f'"{n}" = excluded."{n}"' for n in names if n not in section.keys
        )
        # Deduplicate, since a retried task may have staged its rows twice.
        yield (
            f"INSERT INTO {table} ({_format_column_list(names)}) SELECT DISTINCT {_format_column_list(names)} "
            f"FROM {source} ON CONFLICT ({_format_column_list(section.keys)}) DO UPDATE SET {updates}"
        )


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
