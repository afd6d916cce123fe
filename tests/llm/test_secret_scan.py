"""Secret spans match reference regexes; owner counts separate examples from live credentials."""

import hashlib
import random
import re
from operator import itemgetter

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    format_spans,
    make_edge_case_documents,
)
from watchtally.llm.secret_scan import scan_secrets
from watchtally.llm.spans import span_digest
from watchtally.sources.scratch import materialize

KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_secret(seed, length=24):
    """Generate a pseudorandom secret. All credentials in these tests are fake."""
    return "".join(random.Random(seed).choices("GHJKLMNPghjklmnp23456789", k=length))


def base_digest(doc_id, text):
    matches_by_kind = (
        [
            m
            for m in re.finditer(
                ASSIGNMENT_PATTERN, text or "", re.IGNORECASE | re.ASCII
            )
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    )
    spans = [
        (kind, *m.span())
        for kind, matches in zip(KINDS, matches_by_kind)
        for m in matches
    ]
    digest = hashlib.sha256(
        format_spans(sorted(spans, key=lambda span: span[1])).encode()
    ).hexdigest()
    return dict(enumerate((doc_id, *map(len, matches_by_kind), digest)))


def test_base_spans_match_reference_regexes(spark, stored_plans):
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "toKen",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
    ]
    fragments += [
        "\U0001f600",
        "é",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
        "0" * 12,
        "xyz",
        "secret=",
    ]
    rng = random.Random(2)
    rows = [
        make_document(n, "".join(rng.choices(fragments, k=120))) for n in range(150)
    ]
    rows += [
        *make_edge_case_documents(),
        rows[0],
        make_document(None, "token=abcdef " * 3000),
    ]
    result = materialize(scan_secrets(make_corpus_df(spark, rows))).select(
        "doc_id", *span_digest(KINDS)
    )
    expected = [base_digest(*row[:2]) for row in rows]
    assert collect_tuples(result.drop("spans")) == collect_tuples(expected)
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_classifies_secrets_by_distinct_owner_count(spark):
    example_token, live_token, shared_token = (
        f"ghp_{make_fake_secret(seed)}" for seed in range(3)
    )
    rows = [
        make_document(
            n, f"{example_token} token={make_fake_secret(3)}", source=f"owner{n}"
        )
        for n in range(6)
    ]
    rows += [
        make_document(10 + n, f"use {live_token}", source=None) for n in range(8)
    ] * 2
    rows += [make_document(20 + n, shared_token, source=f"owner{n}") for n in range(2)]
    rows += [
        make_document(30, "password = 'aaaaaaaa' or api_key: YOUR_KEY_1234"),
        make_document(
            31, f"db://me:{make_fake_secret(4, 9)}@host, Bearer {make_fake_secret(5)}"
        ),
    ]
    spans_by_doc = {
        row["doc_id"]: row["spans"]
        for row in collect_dicts(scan_secrets(make_corpus_df(spark, rows)))
    }

    def get_findings(doc_id):
        return list(
            map(
                itemgetter("kind", "n_owners", "n_repositories", "verdict"),
                spans_by_doc[doc_id],
            )
        )

    assert get_findings(0) == [("assign", 6, 6, "example")]
    assert get_findings(10) == [("service", 1, 8, "live")]
    assert get_findings(20) == [("service", 2, 2, "shared")]
    assert get_findings(30) == [("assign", 1, 1, "weak"), ("assign", 1, 1, "example")]
    assert get_findings(31) == [
        ("url_password", 1, 1, "live"),
        ("bearer", 1, 1, "live"),
    ]
    assert (spans_by_doc[10][0]["start"], spans_by_doc[10][0]["end"]) == (
        4,
        4 + len(live_token),
    )
    assert live_token not in str(spans_by_doc)


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(make_corpus_df(spark, [])).isEmpty()
