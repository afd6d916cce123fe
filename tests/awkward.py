"""Generators for small random tables with many ties, boundary values and invalid records.

All data is synthetic, including the deliberately malformed request bodies and messages.
"""

import json
import random
from datetime import timedelta

from tests.brute_force import encode_message
from tests.helpers import at, make_uuid, write_rows
from watchtally import schemas
from watchtally.operators.panels import CONSUMER_GROUP, SERVICES

_TEXT = ["null", "string"]
_EVENT_FIELDS = {
    "event_id": {"type": "string", "logicalType": "uuid"},
    "user_id": "string",
    "movie_id": "string",
    "event_type": {"type": "enum", "name": "Kind", "symbols": schemas.EVENT_TYPES},
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
    "device_type": {"type": "enum", "name": "Device", "symbols": schemas.DEVICE_TYPES},
    "session_id": "string",
    "progress_seconds": "int",
    "search_query": _TEXT,
}


def _build_record_schema(fields):
    avro_fields = [{"name": name, "type": avro_type} for name, avro_type in fields]
    return json.dumps({"type": "record", "name": "Event", "fields": avro_fields})


WRITER_SCHEMAS = {
    1: _build_record_schema(_EVENT_FIELDS.items()),
    2: _build_record_schema([*_EVENT_FIELDS.items(), ("app_version", _TEXT)]),
    3: _build_record_schema(list(_EVENT_FIELDS.items())[:7]),
    4_000_000_000: _build_record_schema(
        [("build", ["long", "null"]), *reversed(_EVENT_FIELDS.items())]
    ),
}

USERS = ["guest", "guest", "", "u-1", "U-1", "u-1 ", "ü", "～", "\U0001f600"]
MOVIES = [*(f"mv-{n}" for n in range(1, 13)), "MV-1", 'a "b" \\', "～", "\U0001f600"]
QUERIES = ["Space Opera", " space\t\nopera ", " ", "ÉTÉ", "été", "a b", "x" * 3000]
DAYS = [
    *(
        "1969-12-31",
        "2001-01-01",
        "2025-03-09",
        "2025-03-14",
        "2025-03-15",
        "2025-03-26",
    ),
    *(
        "2025-03-31",
        "2025-04-01",
        "2025-04-02",
        "2025-04-07",
        "2025-04-08",
        "2025-04-14",
    ),
    "2058-02-26",
]
_MILLIS_OF_DAY = [
    0,
    1,
    900_000,
    1_800_000,
    1_800_001,
    3_600_001,
    21_600_000,
    86_399_999,
]

# Valid and invalid raw JSON values for each field of a POST body.
POST_FIELD_VALUES = {
    "event_id": [
        '"ABCDEF00-0000-4000-8000-000000000001"',
        f'"{"a" * 32}"',
        "1" * 32,
        "null",
        f'"{"a" * 32}\\n"',
        f'"{"a" * 16}-{"a" * 16}"',
        f'"{{{make_uuid(1)}}}"',
    ],
    "user_id": [
        '""',
        '"\\u00fc\\ud83d\\ude00"',
        '" a\\"b\\\\ "',
        "7",
        "null",
        '["u"]',
        "true",
    ],
    "movie_id": ['""', '" "', "null", "1.5", '{"id": 1, "id": 2}'],
    "event_type": [
        '"SEARCHED"',
        '"LIKED"',
        '"VIEW_PAUSED"',
        '"liked"',
        '["LIKED"]',
        "0",
        "null",
    ],
    "device_type": ['"T\\u0056"', '"TV "', '""', "null"],
    "session_id": ['""', "null", "{}", "false"],
    "progress_seconds": [
        "5",
        "5.0",
        "100.00",
        "1e3",
        "1.5",
        "15e-1",
        "-1",
        "-0.0",
        '"-5"',
        '"007"',
        '"5.0"',
        '" 5"',
        '"+5"',
        '""',
        '"٥"',
        "2147483647",
        "2147483648",
        "-" + "9" * 45,
        f'"{"9" * 45}"',
        "1.0000000000000000001",
        "true",
        "null",
    ],
    "search_query": ['"x"', '""', '" "', "null", "7", "[]"],
    "timestamp": [
        '"2025-03-09T02:30:00"',
        '"2025-03-01 23:59:59.9999999999"',
        "1740814307",
        '"2025-03-02T01:00:00.5+03:00"',
        '"2025-03-01T23:50:00-00:30"',
        "20000000000",
        '"2025-03-01T00:00:00+23:59"',
        '"2025-03-01T00:00:00+24:00"',
        "20000000001",
        '"1969-12-31T23:59:59.9996Z"',
        '"2024-02-29T00:00:00Z"',
        '"2025-02-29T00:00:00Z"',
        '"2025-03-01T24:00:00Z"',
        '"2025-03-01T23:59:60Z"',
        '"2025-03-01"',
        "-1",
        "null",
        '"2025-03-01t00:00:00z"',
        '"2025-03-01T00:00:00.Z"',
        '"1740814307"',
        "9" * 15,
        '"0000-12-31T23:59:59-01:00"',
        '"9999-12-31T23:59:59-01:00"',
        "1740814307.0",
        '"1582-10-10T12:00:00Z"',
        "-9223372036854775808",
        "9" * 30,
        "true",
    ],
}
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{'user_id': 'u'}",
    "NaN",
    "1,2",
]
# Templates that either corrupt a valid body or pad it with harmless whitespace.
BODY_TEMPLATES = [
    "\n {}\t\r\n",
    "{} x",
    "{}]",
    "{},1]",
    "{0}{0}",
    "[{}]",
    "{} // note",
    "\x0c{}",
]


def make_body(**overrides):
    """Build a body from valid defaults. Overrides are raw JSON text, or ``None`` to omit a field."""
    fields = {
        "user_id": '"u-1"',
        "movie_id": '"mv-1"',
        "event_type": '"VIEW_STARTED"',
        "device_type": '"TV"',
        "session_id": '"s-1"',
    } | overrides
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in fields.items() if text)
        + "}"
    )


def posts(rng):
    bodies = [
        *MALFORMED_BODIES,
        *(template.format(make_body()) for template in BODY_TEMPLATES),
    ]
    for extra in [
        '"user_id": 7',
        '"User_Id": 7',
        '"x": {"user_id": 7}',
        "",
        '"x": NaN',
        '"x": 01',
    ]:
        bodies += [f"{make_body()[:-1]}, {extra}}}", f"{{{extra}, {make_body()[1:]}"]
    for name, values in POST_FIELD_VALUES.items():
        bodies += [make_body(**{name: value}) for value in [*values, None]]
    for _ in range(150):
        names = rng.sample(list(POST_FIELD_VALUES), 2)
        bodies.append(
            make_body(**{name: rng.choice(POST_FIELD_VALUES[name]) for name in names})
        )
    start = at("2025-03-01T23:00:00")
    return [
        (n, start + timedelta(minutes=n // 2), body) for n, body in enumerate(bodies)
    ]


def _generate_event_version(rng, key):
    event_type = rng.choice([*schemas.EVENT_TYPES, "VIEW_STARTED", "VIEW_PAUSED"])
    default_movie = MOVIES[len(key["session_id"] + key["user_id"]) % 3]
    movie = rng.choice([default_movie, rng.choice(MOVIES)])
    ingest_times = [
        key["event_time"],
        *map(at, ("2025-04-07T12:00", "2025-04-02", "2025-04-14")),
    ]
    return key | {
        "movie_id": (
            movie if event_type in schemas.VIEW_TYPES else rng.choice(["", movie])
        ),
        "event_type": event_type,
        "device_type": rng.choice(schemas.DEVICE_TYPES),
        "progress_seconds": rng.choice([0, 60, 2**31 - 1]),
        "search_query": rng.choice(
            QUERIES if event_type == "SEARCHED" else [None, None, ""]
        ),
        "ingested_at": rng.choice(ingest_times),
    }


def view_events(rng):
    rows = []
    for _ in range(900):
        user = rng.choice([rng.choice(USERS), "guest", f"rare-{rng.randrange(70)}"])
        offset = timedelta(milliseconds=rng.choice(_MILLIS_OF_DAY))
        key = {
            "event_id": make_uuid(rng.randrange(300)),
            "user_id": user,
            "session_id": rng.choice(["", user, user, f"s-{rng.randrange(400)}"]),
            "event_time": at(rng.choice(DAYS)) + offset,
        }
        rows += [
            _generate_event_version(rng, key) for _ in range(rng.choice([1, 1, 2, 4]))
        ]
    return rows + rng.sample(rows, 80)


def generate_messages(rng, events):
    values = [
        None,
        b"",
        b"\0\0\0\1",
        b"\0\0\0\0\1",
        b"\1\0\0\0\1\0",
        b"\0\xff\xff\xff\xff",
    ]
    for row in rng.sample(events, 400):
        schema_id = rng.choice(list(WRITER_SCHEMAS))
        extra_fields = rng.choice([{}, {"app_version": "1.2", "build": -(2**63)}])
        value = encode_message(row | extra_fields, schema_id, WRITER_SCHEMAS[schema_id])
        pos = rng.randrange(len(value))
        corrupted = value[:pos] + rng.randbytes(1) + value[pos + 1 :]
        values.append(
            rng.choice([value, value, corrupted, corrupted, value[:pos], value + b"\0"])
        )
    start = at("2025-04-01T23:00:00")
    rows = [
        (
            n // 3,
            n % 3,
            start + timedelta(minutes=n),
            rng.choice([None, b"", b"u"]),
            value,
        )
        for n, value in enumerate(values)
    ]
    return rows + rng.sample(rows, 40)


def generate_requests(rng):
    rows = [
        (
            request_id,
            at("2025-04-12T23:58")
            + timedelta(
                minutes=rng.choice([0, 1, 2, 4, 5, 59, 60, 61]),
                seconds=rng.choice([0, 0.000001, 5, 59.999999]),
            ),
            rng.choice(["producer", "producer", "export-service"]),
            rng.choice(["a", "a", "b", ""]),
            "POST",
            rng.choice(["/events", '/"ü" ']),
            rng.choice(["/events", None]),
            rng.choice([200, 200, 200, 101, 399, 400, 599, 600, None]),
            rng.choice([None] * 8 + ["Boom", "", "http_500"]),
            rng.choice([0.0, 0.005, 1.0, 10.0, 11.0, rng.random()]),
        )
        for request_id in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _generate_scrape_times(rng):
    millis = rng.choice([0, 500, 4_999])
    while millis < 65 * 60_000:
        yield at("2025-04-14T17:57") + timedelta(milliseconds=millis)
        millis += rng.choices(
            [5_000, 4_500, 5_500, 60_000, 305_000], [200, 4, 4, 2, 1]
        )[0]


def _generate_series(rng, target, metric, labels, is_counter, levels):
    """Yield samples using ``levels`` as gauge values or counter increments, with random resets."""
    job, instance, scrape_times = target
    level, total = rng.choice(levels), 0.0
    for ts in scrape_times:
        level = rng.choice(levels) if rng.random() < 0.08 else level
        total = level if rng.random() < 0.03 or not is_counter else total + level
        value = None if rng.random() < 0.02 else float(total)
        yield metric, job, instance, json.dumps(labels, sort_keys=True), ts, value


def generate_samples(rng):
    lag_labels = {"consumergroup": CONSUMER_GROUP}
    db_labels = {"datname": "postgres"}
    service_series = [
        ("up", {}, False, [1, 1, 0]),
        ("up", {"job": "other", "a.b": "ü"}, False, [1, 1, 1, 0]),
        (
            schemas.REQUESTS_METRIC,
            {"method": "POST", "endpoint": "/e", "status": "200"},
            True,
            [0, 9, 40],
        ),
        (schemas.REQUESTS_METRIC, {"method": "POST", "status": "503"}, True, [0, 0, 2]),
        (
            schemas.REQUESTS_METRIC,
            {"method": "POST", "status": "5000"},
            True,
            [0, 0.25],
        ),
        (schemas.REQUEST_ERRORS_METRIC, {"error_type": "http_503"}, True, [0, 0, 3]),
        *(
            (
                schemas.DURATION_BUCKET_METRIC,
                {"le": le},
                True,
                [0, increment, increment],
            )
            for le, increment in [
                ("0.5", 7),
                ("1", 4),
                ("1.0", 5),
                ("2.5", 9),
                ("+Inf", 9),
                ("odd", 3),
            ]
        ),
    ]
    exporter_series = [
        ("up", {}, False, [0, 1]),
        ("kafka_brokers", {}, False, [1, 2]),
        (
            "kafka_consumergroup_lag",
            lag_labels | {"topic": "events"},
            False,
            [0, 50, 100],
        ),
        ("kafka_consumergroup_lag", lag_labels, False, [0, 50]),
        ("kafka_consumergroup_lag", {"consumergroup": "other"}, False, [500]),
        ("pg_stat_activity_count", db_labels, False, [1, 5]),
        *(
            (f"pg_stat_database_{name}", db_labels, True, [0, 0.25, 7])
            for name in ("xact_commit", "xact_rollback", "blks_hit", "blks_read")
        ),
    ]
    rows = []
    targets = [
        (SERVICES[0], "a"),
        (SERVICES[0], ""),
        (SERVICES[1], "a"),
        ("infra", "i"),
    ]
    for job, instance in targets:
        target = job, instance, list(_generate_scrape_times(rng))
        for series_spec in service_series if job in SERVICES else exporter_series:
            rows += _generate_series(rng, target, *series_spec)
    return rows + rng.sample(rows, 300)


def write_tables(folder, seed):
    rng = random.Random(seed)
    events = view_events(rng)
    now = at("2025-04-15")
    receipts = [(n, make_uuid(rng.randrange(330)), now) for n in range(120)]
    erasures = [
        (row["user_id"], row["event_time"].date()) for row in rng.sample(events, 20)
    ]
    erasures += [(row["user_id"], at("2001-01-01").date()) for row in events]
    day_requests = [
        (request_type, at(date_str).date())
        for request_type in ("recompute", "export", "purge")
        for date_str in [*rng.choices(DAYS, k=9), "2025-02-02"]
    ]
    tables = {
        "view_events": (events, schemas.VIEW_EVENT),
        "event_posts": (posts(rng), schemas.POST),
        "topic_messages": (generate_messages(rng, events), schemas.MESSAGE),
        "writer_schemas": (
            [
                (str(schema_id), "events", schema_json)
                for schema_id, schema_json in WRITER_SCHEMAS.items()
            ],
            schemas.WRITER_SCHEMA,
        ),
        "event_receipts": (receipts, schemas.RECEIPT),
        "erasure_requests": (
            [(n, *e, now) for n, e in enumerate(erasures)],
            schemas.ERASURE_REQUEST,
        ),
        "day_requests": (
            [(n, *req, now) for n, req in enumerate(day_requests)],
            schemas.DAY_REQUEST,
        ),
        "request_log": (generate_requests(rng), schemas.REQUEST),
        "metric_samples": (generate_samples(rng), schemas.SAMPLE),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_rows(f"{folder}/{name}.parquet", rows, schema)
