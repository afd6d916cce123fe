"""Synthetic training examples for the redactor, for use when no labelled data is available.

Fake PII and similar-looking non-PII values are inserted between words sampled from the corpus.
The kind and position of each value are known, so the labels are exact.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.llm.corpus import uniform_draw, text_or_empty
from watchtally.llm.personal_candidates import (
    CONTEXT_KEYWORDS,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Template placeholders: # is a digit, % a hexadecimal digit and * a word.
PII_TEMPLATES = {
    "email": (
        "*.*@*.com",
        "*.##@*.*.org",
        "* [at] * [dot] com",
        "*(at)*.net",
        "* @ *.de",
    ),
    "ip": (
        "2001:%%%:%%%%::%%%",
        "2a0%:%%%%:%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #######",
    ),
    "national_id": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR" + "#" * 25,
        "ES## #### #### #### #### ####",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "1#/0#/19##",
        "19##-20##",
        "1#:3#:0#",
        "20##-0#-2# 1#:4#",
    ),
    *("1#.##.####", "## ### ###", "#.###.###", "####.##", "0.########", "17########"),
    *(
        "16###########",
        "978-#-###-#####-#",
        "#" * 6,
        "#" * 8,
        "#" * 22,
        "%" * 32,
        "%" * 40,
    ),
    *("## ## ###", "19## 19## 20##", "* @ #.##", "XK##" + "#" * 10),
)
# Unformatted numbers, where the preceding keyword determines whether they are PII.
AMBIGUOUS_TEMPLATES = {"card": "#" * 16, "phone": "#" * 10, "national_id": "#" * 9}
TRAILING_PUNCTUATION = ("", "", "", ".", ",", "!!", ")", "**")
FILLER_WORDS = "the of and to in it was for".split()
MAX_CONTEXT_TEXTS = 500
LABELLED_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with labelled PII ``spans``, using words from ``docs``."""
    sampled = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", uniform_draw("text")
    )
    sampled = sampled.filter(F.col("draw") * docs.count() < 4 * MAX_CONTEXT_TEXTS)
    bucket = F.pmod(F.xxhash64("draw"), F.lit(MAX_CONTEXT_TEXTS)).alias("id")
    contexts = sampled.groupBy(bucket).agg(F.min_by("text", "draw").alias("text"))
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context in (row for batch in batches for row in batch.to_pylist()):
            words = [
                word for word in (context["text"] or "").split() if word.isalpha()
            ] or FILLER_WORDS
            example_ids = range(context["id"], count, MAX_CONTEXT_TEXTS)
            texts, labels = zip(
                *(
                    _generate_example(words, random.Random(f"{seed} {n}"))
                    for n in example_ids
                )
            )
            yield pa.record_batch(
                {"text": list(texts), "spans": pa.array(labels, spans_type)}
            )

    buckets = docs.sparkSession.range(min(count, MAX_CONTEXT_TEXTS))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        buckets.join(contexts, "id", "left")
        .coalesce(parallelism)
        .mapInArrow(generate_batches, LABELLED_SCHEMA)
    )


def _generate_example(
    words: list[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    is_pii = rng.random() < 0.5
    has_keyword = rng.random() < 0.4
    if rng.random() < 0.2:
        kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
        has_keyword = True
        template = AMBIGUOUS_TEMPLATES[kind]
    else:
        kind = rng.choice(list(PII_TEMPLATES))
        template = rng.choice(PII_TEMPLATES[kind] if is_pii else NON_PII_TEMPLATES)
    alphabets = {"#": string.digits, "%": string.hexdigits[:16], "*": words}
    value = re.sub("[#%*]", lambda match: rng.choice(alphabets[match[0]]), template)
    # A mistyped card number is still PII, so some examples keep an invalid check digit.
    if is_pii and kind == "card" and rng.random() < 0.5:
        value = value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    if is_pii and kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"

    prefix_words = rng.choices(words, k=rng.randrange(7))
    if has_keyword:
        keyword = rng.choice(CONTEXT_KEYWORDS[kind if is_pii else "impersonal"].split())
        prefix_words += [
            keyword + rng.choice(("", ":")),
            *rng.choices(words, k=rng.randrange(3)),
        ]
    prefix = "".join(f"{word} " for word in prefix_words)
    suffix_parts = rng.choice(TRAILING_PUNCTUATION), *rng.choices(
        words, k=rng.randrange(7)
    )
    spans = [(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
    return prefix + value + " ".join(suffix_parts), spans
