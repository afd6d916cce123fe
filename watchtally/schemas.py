"""The data model: allowed values, key columns and table schemas."""

from dataclasses import dataclass

# Allowed values for event_type and device_type.
VIEW_TYPES = ("VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED")
EVENT_TYPES = (*VIEW_TYPES, "LIKED", "SEARCHED")
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")

# Placeholder user IDs that are shared by many users and do not identify an account.
SHARED_USER_IDS = ("guest", "")

# Rows with the same EVENT_KEY are versions of one event; the highest by VERSION_ORDER is current.
EVENT_KEY = ("user_id", "session_id", "event_time", "event_id")
VERSION_ORDER = (
    "ingested_at",
    "movie_id",
    "event_type",
    "device_type",
    "progress_seconds",
    "search_query",
)
PLAYBACK_KEY = ("user_id", "session_id", "movie_id")
MESSAGE_KEY = ("msg_offset", "partition_no")
SERIES_KEY = ("metric", "job", "instance_name", "labels")

# HTTP request metrics exposed by every service.
REQUESTS_METRIC = "http_requests_total"
REQUEST_ERRORS_METRIC = "http_request_errors_total"
DURATION_BUCKET_METRIC = "http_request_duration_seconds_bucket"
DURATION_COUNT_METRIC = "http_request_duration_seconds_count"
DURATION_SUM_METRIC = "http_request_duration_seconds_sum"

EVENT = (
    "event_id STRING, user_id STRING, movie_id STRING, event_type STRING, event_time TIMESTAMP, "
    "device_type STRING, session_id STRING, progress_seconds INT, search_query STRING"
)
VIEW_EVENT = f"{EVENT}, ingested_at TIMESTAMP"
RAW_EVENT = f"{EVENT}, event_date DATE, ingested_at TIMESTAMP"
LANDED_EVENT = f"partition_no INT, msg_offset BIGINT, {RAW_EVENT}"
POST = "post_id BIGINT, received_at TIMESTAMP, body STRING"
MESSAGE = "msg_offset BIGINT, partition_no INT, appended_at TIMESTAMP, msg_key BINARY, msg_value BINARY"
WRITER_SCHEMA = "schema_ref STRING, subject STRING, schema_json STRING"
RECEIPT = "receipt_id BIGINT, event_id STRING, acked_at TIMESTAMP"
ERASURE_REQUEST = (
    "erasure_id BIGINT, user_id STRING, event_date DATE, requested_at TIMESTAMP"
)
DAY_REQUEST = (
    "call_id BIGINT, request_kind STRING, target_date DATE, requested_at TIMESTAMP"
)
REQUEST = (
    "request_id BIGINT, ts TIMESTAMP, job STRING, instance_name STRING, http_method STRING, "
    "url_path STRING, route STRING, status_code INT, exception_type STRING, "
    "duration_seconds DOUBLE"
)
SAMPLE = (
    "metric STRING, job STRING, instance_name STRING, labels STRING, ts TIMESTAMP, "
    "sample_value DOUBLE"
)


def parse_schema_fields(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema (``name TYPE, name TYPE``) into a column-to-type mapping."""
    return dict(field.split() for field in schema.split(","))


@dataclass(frozen=True)
class Section:
    """Storage, serving and export definition for one of the three daily aggregates.

    ``keys`` is the primary key, starting with the date column and the sort column within a day.
    ``measure`` is the main value column, as named in the serving tables.
    """

    name: str
    keys: tuple[str, ...]
    measure: str
    schema: str

    @property
    def day(self) -> str:
        return self.keys[0]

    @property
    def item(self) -> str:
        return self.keys[1]

    @property
    def serving_schema(self) -> str:
        fields = parse_schema_fields(self.schema).items()
        return ", ".join(
            f"{SERVING_COLUMN_RENAMES.get(name, name)} {dtype}"
            for name, dtype in fields
        )


# Column renames applied in serving tables and exported documents.
SERVING_COLUMN_RENAMES = {"value": "value_numeric"}

METRICS = Section(
    name="metrics",
    keys=("metric_date", "metric_name", "dimension_key", "dimension_value"),
    measure="value_numeric",
    schema="metric_date DATE, metric_name STRING, dimension_key STRING, dimension_value STRING, "
    "value DOUBLE, computed_at TIMESTAMP",
)
TOP_MOVIES = Section(
    name="top_movies",
    keys=("metric_date", "rank"),
    measure="views",
    schema="metric_date DATE, rank INT, movie_id STRING, views BIGINT, computed_at TIMESTAMP",
)
COHORTS = Section(
    name="retention_cohort",
    keys=("cohort_date", "day_number"),
    measure="retention_rate",
    schema="cohort_date DATE, day_number INT, users_returned BIGINT, cohort_size BIGINT, "
    "retention_rate DOUBLE, computed_at TIMESTAMP",
)
SECTIONS = (METRICS, TOP_MOVIES, COHORTS)
