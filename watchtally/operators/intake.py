"""Validate posted JSON bodies and convert the valid ones to events.

Each body is parsed into a VARIANT, which, unlike ``from_json``, distinguishes a missing key from a
null and a number from a string. Only bodies that this parser can't handle reliably fall back to
Python. All validation rules are row-wise Spark expressions, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.columns import compute_once
from watchtally.functions.json_bodies import restated
from watchtally.functions.text import normalize_uuid, name_based_uuid
from watchtally.functions.times import MAX_MILLIS, MIN_MILLIS, utc_day
from watchtally.schemas import DEVICE_TYPES, EVENT_TYPES, VIEW_TYPES

MAX_PROGRESS = 2**31 - 1
# Epoch values above this threshold are treated as milliseconds, all others as seconds.
MAX_EPOCH_SECONDS = 20_000_000_000
POST_IDENTITY = "post_id, unix_micros(received_at), body"

_UUID_PATTERN = r"\A(\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{32})\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"

# Validation rule for each field, based on its JSON type (null if missing) and its string value.
_REQUIRED_FIELD_RULES = {
    "user_id": "user_id_kind = 'STRING'",
    "session_id": "session_id_kind = 'STRING'",
    "event_type": f"event_type_text IN {EVENT_TYPES}",
    "device_type": f"device_type_text IN {DEVICE_TYPES}",
}
_OPTIONAL_FIELD_RULES = {
    "event_id": f"event_id_kind = 'STRING' AND event_id_text RLIKE r'{_UUID_PATTERN}'",
    "movie_id": "movie_id_kind = 'STRING'",
    "timestamp": f"posted_millis BETWEEN {MIN_MILLIS} AND {MAX_MILLIS}",
    "progress_seconds": f"posted_progress <= {MAX_PROGRESS}",
    "search_query": "search_query_kind IN ('STRING', 'VOID')",
}
_FIELD_RULES = _REQUIRED_FIELD_RULES | {
    name: f"{name}_kind IS NULL OR ({rule})"
    for name, rule in _OPTIONAL_FIELD_RULES.items()
}

# Rejection reasons for schema-valid events. Only the first violated rule is reported.
_BUSINESS_RULES = {
    "search_query_required": "event_type_text = 'SEARCHED' AND nvl(search_query_text, '') = ''",
    "movie_id_required": f"event_type_text IN {VIEW_TYPES} AND nvl(movie_id_text, '') = ''",
    "negative_progress": "posted_progress < 0",
}


def validate_posts(posts: DataFrame, identity_sql: str = POST_IDENTITY) -> DataFrame:
    """Validate each post's ``body`` and parse it as an event, preserving the input columns.

    Adds the schema validation result (``verdict``), the invalid fields (``bad_fields``), the
    rejection ``reason`` (null if accepted), the client-supplied id (``given_id``), and the nine
    normalized event fields. A missing timestamp defaults to ``received_at``. A missing id is
    derived from the expressions in ``identity_sql``, so it is stable across task retries and
    stream restarts.
    """
    field_checks = (
        f"if({rule}, NULL, '{name}')" for name, rule in sorted(_FIELD_RULES.items())
    )
    rejection_cases = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in _BUSINESS_RULES.items()
    )
    validated = (
        _with_json_fields(posts)
        .withColumns(
            {
                "posted_millis": _parse_timestamp_millis(),
                "posted_progress": _parse_progress(),
            }
        )
        .selectExpr(
            "*",
            f"if(is_object, concat_ws(' ', {', '.join(field_checks)}), '') AS broken",
        )
        .selectExpr(
            "*",
            "CASE WHEN NOT is_json THEN 'malformed_json' "
            "WHEN NOT is_object OR broken != '' THEN 'invalid_schema' ELSE 'ok' END AS verdict",
        )
    )
    output_cols = compute_once(
        "verdict",
        F.expr("if(broken = '', array(), split(broken, ' ')) AS bad_fields"),
        F.expr(
            f"CASE WHEN verdict != 'ok' THEN verdict {rejection_cases} END AS reason"
        ),
        *_event_fields(identity_sql),
    )
    return validated.select(*posts.columns, output_cols)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the posts that failed validation."""
    return validated.filter("reason IS NOT NULL")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the posts that passed validation, with all the columns of the raw table."""
    return validated.filter("reason IS NULL").withColumns(
        {"event_date": utc_day("event_time"), "ingested_at": F.col("received_at")}
    )


def _with_json_fields(posts: DataFrame) -> DataFrame:
    """Add ``is_json``, ``is_object``, and the JSON type and text of each known top-level key."""
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an
    # array with its hash as a sentinel: trailing content breaks the array or displaces the hash.
    parse_sql = "try_parse_json('[' || {} || ',' || seal || ']')".format
    is_double_progress = (
        "schema_of_variant(try_variant_get(parsed, '$[0].progress_seconds')) = 'DOUBLE'"
    )
    fallback_body = F.expr(f"if(parsed IS NULL OR {is_double_progress}, body, NULL)")
    parsed_posts = (
        posts.selectExpr(
            "*", "xxhash64(body) AS seal", f"{parse_sql('body')} AS parsed"
        )
        .withColumn("restated", _reparse_body(fallback_body))
        .withColumn("parsed", F.expr(f"coalesce({parse_sql('restated')}, parsed)"))
    )
    fields = parsed_posts.selectExpr(
        *posts.columns,
        "try_variant_get(parsed, '$[1]', 'bigint') <=> seal AS is_json",
        *(
            f"try_variant_get(parsed, '$[0].{name}') AS {name}_json"
            for name in _FIELD_RULES
        ),
    )
    return fields.selectExpr(
        *posts.columns,
        "is_json",
        r"is_json AND startswith(trim(LEADING ' \t\n\r' FROM body), '{') AS is_object",
        *(f"schema_of_variant({name}_json) AS {name}_kind" for name in _FIELD_RULES),
        *(f"string({name}_json) AS {name}_text" for name in _FIELD_RULES),
    )


def _reparse_body(body: Column) -> Column:
    keys = list(_FIELD_RULES)

    def normalize_bodies(bodies: pa.Array) -> pa.Array:
        normalized = [
            restated(text, keys) if text else None for text in bodies.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.arrow_udf(normalize_bodies, "string")(body)


def _parse_timestamp_millis() -> Column:
    """Parse the timestamp to epoch milliseconds, truncating finer precision; null if invalid."""
    type_col = "timestamp_kind"
    text_col = "timestamp_text"
    epoch = f"bigint({text_col})"
    local_millis = f"unix_millis(try_cast(left({text_col}, 19) || 'Z' AS TIMESTAMP))"
    fraction_millis = rf"int(rpad(regexp_extract({text_col}, r'\.(\d+)'), 3, '0'))"
    offset_minutes = f"int(substr({text_col}, -6, 3)) * 60 + int(substr({text_col}, -6, 1) || right({text_col}, 2))"
    return F.expr(f"""
        CASE WHEN {type_col} = 'BIGINT'
                 THEN try_multiply({epoch}, if({epoch} > {MAX_EPOCH_SECONDS}, 1, 1000))
             WHEN {type_col} = 'STRING' AND {text_col} RLIKE r'{_ISO_TIME_PATTERN}'
                 THEN {local_millis} + {fraction_millis}
                     - if(substr({text_col}, -6, 1) IN ('+', '-'), ({offset_minutes}) * 60000, 0)
        END
    """)


def _parse_progress() -> Column:
    """Parse the progress as a double to avoid integer overflow; null unless a whole number."""
    type_col = "progress_seconds_kind"
    text_col = "progress_seconds_text"
    is_integer = rf"""
        CASE {type_col} WHEN 'BIGINT' THEN true
                    WHEN 'DOUBLE' THEN double({text_col}) % 1 = 0
                    WHEN 'STRING' THEN {text_col} RLIKE r'\A-?\d+\z'
                    ELSE {type_col} LIKE 'DECIMAL(%,0)' END
    """
    return F.expr(f"if({is_integer}, double({text_col}), NULL)")


def _event_fields(identity_sql: str) -> list[Column]:
    given_id = normalize_uuid("event_id_text")
    generated_id = name_based_uuid(F.expr(f"concat_ws(' ', {identity_sql})"))
    millis = "if(verdict = 'ok', nvl(posted_millis, unix_millis(received_at)), NULL)"
    return [
        given_id.alias("given_id"),
        F.coalesce(given_id, generated_id).alias("event_id"),
        F.expr("user_id_text AS user_id"),
        F.expr("nvl(movie_id_text, '') AS movie_id"),
        F.expr("event_type_text AS event_type"),
        F.expr(f"timestamp_millis({millis}) AS event_time"),
        F.expr("device_type_text AS device_type"),
        F.expr("session_id_text AS session_id"),
        F.expr("try_cast(nvl(posted_progress, 0) AS INT) AS progress_seconds"),
        F.expr("search_query_text AS search_query"),
    ]
