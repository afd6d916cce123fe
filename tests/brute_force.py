"""Brute-force Python reference implementations for logic that SQL can't express."""

import io
import json
import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np

from tests.helpers import EPOCH, from_epoch_seconds
from watchtally.schemas import DEVICE_TYPES, EVENT, EVENT_TYPES, parse_schema_fields

MILLISECOND = timedelta(milliseconds=1)
PARSE_ERRORS = (ValueError, TypeError, KeyError, IndexError, OverflowError)


def _require(condition):
    if not condition:
        raise ValueError


def _text(value, allowed=None):
    _require(isinstance(value, str) and (allowed is None or value in allowed))
    return value


def _parse_event_id(value):
    canonical = str(uuid.UUID(_text(value)))
    _require(value.lower() in (canonical, canonical.replace("-", "")))
    return canonical


def _parse_progress(value):
    if isinstance(value, str):
        _require(re.fullmatch("-?[0-9]+", value))
    else:
        _require(type(value) in (int, Decimal) and value == int(value))
    _require(int(value) < 2**31)
    return int(value)


def _parse_timestamp(value):
    if type(value) is int:
        return EPOCH + MILLISECOND * (value if value > 20_000_000_000 else value * 1000)
    digit_mask = re.sub("[0-9]", "9", _text(value))
    _require(re.fullmatch(r"9999-99-99[T ]99:99:99(\.9+)?(Z|[+-]99:99)?", digit_mask))
    _require(
        value[11:13] < "24" and (not digit_mask.endswith(":99") or value[-2:] < "60")
    )
    ts = datetime.fromisoformat(value)
    ts = ts.replace(tzinfo=ts.tzinfo or timezone.utc).astimezone(timezone.utc)
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


_FIELD_PARSERS = {
    "event_id": _parse_event_id,
    "user_id": _text,
    "movie_id": _text,
    "event_type": lambda value: _text(value, EVENT_TYPES),
    "timestamp": _parse_timestamp,
    "device_type": lambda value: _text(value, DEVICE_TYPES),
    "session_id": _text,
    "progress_seconds": _parse_progress,
    "search_query": lambda value: value if value is None else _text(value),
}


def validate_post(post):
    """Return a post's parse status, invalid fields, rejection reason, and event if accepted."""
    try:
        payload = json.loads(post["body"], parse_float=Decimal, parse_constant=int)
    except PARSE_ERRORS:
        return "malformed_json", [], "malformed_json", None
    if not isinstance(payload, dict):
        return "invalid_schema", [], "invalid_schema", None
    defaults = {
        "event_id": None,
        "movie_id": "",
        "progress_seconds": 0,
        "search_query": None,
    }
    defaults["timestamp"] = post["received_at"]
    event, invalid_fields = {}, []
    for name, parse in _FIELD_PARSERS.items():
        try:
            value = parse(payload[name]) if name in payload else defaults[name]
            event[name.replace("timestamp", "event_time")] = value
        except PARSE_ERRORS:
            invalid_fields.append(name)
    if invalid_fields:
        return "invalid_schema", sorted(invalid_fields), "invalid_schema", None
    if event["event_type"] == "SEARCHED" and not event["search_query"]:
        return "ok", [], "search_query_required", None
    if event["event_type"].startswith("VIEW_") and not event["movie_id"]:
        return "ok", [], "movie_id_required", None
    if event["progress_seconds"] < 0:
        return "ok", [], "negative_progress", None
    return "ok", [], None, event


def encode_varint(number):
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    data = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        data += bytes([low_bits + 128])
    return data + bytes([zigzag])


def _encode_value(value, avro_type):
    if isinstance(avro_type, list):
        branch = avro_type.index("null") ^ (value is not None)
        return encode_varint(branch) + (
            b"" if value is None else _encode_value(value, avro_type[branch])
        )
    if isinstance(avro_type, dict) and "symbols" in avro_type:
        return encode_varint(avro_type["symbols"].index(value))
    return (
        encode_varint(len(value.encode())) + value.encode()
        if isinstance(value, str)
        else encode_varint(value)
    )


def encode_message(event, schema_id, schema_json):
    values = event | {"timestamp": (event["event_time"] - EPOCH) // MILLISECOND}
    fields = json.loads(schema_json)["fields"]
    body = b"".join(
        _encode_value(values.get(field["name"]), field["type"]) for field in fields
    )
    return b"\0" + schema_id.to_bytes(4) + body


def _decode_value(stream, avro_type):
    varint_bytes = [stream.read(1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(stream.read(1)[0])
    zigzag = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
    _require(
        len(varint_bytes) <= 10 and zigzag < 2 ** (32 if avro_type == "int" else 64)
    )
    number = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    if isinstance(avro_type, list):
        branch = dict(enumerate(avro_type))[number]
        return None if branch == "null" else _decode_value(stream, branch)
    type_spec = avro_type if isinstance(avro_type, dict) else {"type": avro_type}
    if type_spec["type"] == "enum":
        return dict(enumerate(type_spec["symbols"]))[number]
    if type_spec["type"] == "string":
        data = stream.read(number)
        _require(len(data) == number)
        return data.decode()
    return number


def decode_message(value, writer_schemas):
    """Decode a framed Avro message into a dict of its schema id, error and event fields."""
    null_fields = dict.fromkeys(parse_schema_fields(EVENT))
    if value is None or len(value) < 5 or value[0]:
        return {"schema_id": None, "error": "bad_frame"} | null_fields
    schema_id = int.from_bytes(value[1:5])
    if schema_id not in writer_schemas:
        return {"schema_id": schema_id, "error": "unknown_schema"} | null_fields
    stream = io.BytesIO(value[5:])
    event = {"movie_id": "", "progress_seconds": 0}
    try:
        for field in json.loads(writer_schemas[schema_id])["fields"]:
            event[field["name"]] = _decode_value(stream, field["type"])
        _require(not stream.read())
        event["event_time"] = EPOCH + MILLISECOND * event["timestamp"]
    except PARSE_ERRORS:
        return {"schema_id": schema_id, "error": "bad_body"} | null_fields
    return {"schema_id": schema_id, "error": None} | {
        name: event.get(name) for name in null_fields
    }


def simulate_notifications(episodes, grid, policy):
    """Yield the expected notifications by stepping through every evaluation time."""
    for alertname, job in {(e["alertname"], e["job"]) for e in episodes}:
        group = [e for e in episodes if (e["alertname"], e["job"]) == (alertname, job)]
        next_check = sent_members = sent_at = None
        for now in range(grid.first, grid.last + 1, grid.step):
            members = sorted(
                e["instance_name"]
                for e in group
                if _is_firing(e, from_epoch_seconds(now))
            )
            if next_check is None and members:
                next_check, sent_members = now + policy.wait, None
            if now != next_check:
                continue
            next_check = now + policy.interval if members else None
            if not members:
                reason = "resolved" if sent_members else None
            elif members != sent_members:
                reason = "changed" if sent_members else "first"
            else:
                reason = "repeat" if now - sent_at >= policy.repeat else None
            if reason:
                sent_members, sent_at = members, now
                notification = {
                    "sent_at": from_epoch_seconds(now),
                    "reason": reason,
                    "members": members,
                }
                yield {
                    "alertname": alertname,
                    "job": job,
                    **notification,
                    "alert_count": len(members),
                }


def _is_firing(episode, now):
    since = episode["firing_since"]
    until = episode["resolved_at"]
    return since is not None and since <= now and (until is None or now < until)


def compute_flow_ranks(start_events):
    """Compute each movie's edge weights and exact PageRank. Events must be ordered per user."""
    histories = defaultdict(list)
    for event in start_events:
        histories[event["user_id"]].append(event["movie_id"])
    edges = Counter(pair for h in histories.values() for pair in zip(h, h[1:]))
    movies = sorted({event["movie_id"] for event in start_events})
    weights = np.array([[edges[a, b] * (a != b) for b in movies] for a in movies])
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(movies)
    )
    teleport = np.full(len(movies), 0.15 / len(movies))
    scores = np.linalg.solve(np.eye(len(movies)) - 0.85 * transitions.T, teleport)
    columns = (
        movies,
        weights.sum(axis=1).tolist(),
        weights.sum(axis=0).tolist(),
        scores.tolist(),
    )
    names = ("movie_id", "out_weight", "in_weight", "score")
    return [dict(zip(names, row)) for row in zip(*columns)]
