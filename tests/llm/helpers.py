"""Helpers for building small test corpora from synthetic words."""

import random
import re

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "en": "th wh ing ly ed sh ou tion ble nt".split(),
    "nl": "ij oe aa sch uu lijk ge ven tje oo".split(),
    "de": "keit ü ö pf tz ung ach ß ein ich".split(),
    "fr": "eau é è oi ç aux ê elle eux ai".split(),
    "es": "ñ ción ó í rr ll ue os ja ez".split(),
}
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row row_key node root size weight content spans word tokens line lines place document "
    "score held_out draw flow turn owner part before ids guess digest copies cell hex"
).split()


def generate_text(seed, num_words=60, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Build rows with nulls in each column, empty, blank and long texts, and duplicate rows and ids."""
    duplicate = make_document(905, generate_text("repeated"))
    return [
        make_document(900, None),
        make_document(901, ""),
        make_document(902, " \t\n\v\f\r "),
        make_document(903, generate_text("long", 30_000), source=None),
        make_document(904, "İstanbul ÉTÉ \U0001f600 a b   c\x1cd 漢字\x00", lang=None),
        duplicate,
        duplicate,
        make_document(905, generate_text("same id")),
        make_document(None, generate_text("no id")),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_corpus_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def find_connected_components(num_nodes, has_edge):
    """Return each node's connected component, given the symmetric predicate ``has_edge``."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def min_member_id(rows, members):
    return min((rows[i][0] for i in members if rows[i][0] is not None), default=None)


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
