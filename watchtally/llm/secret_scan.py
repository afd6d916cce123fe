"""Credentials in a corpus, judged by how many owners hold them, in built-in functions only.

A value found under many owners was copied from documentation. One that looks random and stays with
one owner is probably live, however many of that owner's repositories repeat it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import compute_once
from watchtally.llm.corpus import text_or_empty
from watchtally.operators.hot_keys import look_up
from watchtally.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A pattern. What follows the ``lead`` of a match is its value, of ``min_length`` or more."""

    kind: str
    pattern: str
    lead: str = ""
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT_PREFIX_PATTERN = rf"^\w+{ASSIGNMENT_PATTERN}"
# Matches of these rules are always reported.
BASE_RULES = (
    Rule(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        ASSIGNMENT_PREFIX_PATTERN,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published token formats, and looser shapes. Their matches are reported only if they look live.
EXTENDED_RULES = (
    Rule(
        "service",
        r"(?=[gxsrAn])(gh[opsur]_|glpat-|xox[abps]-|[sr]k_live_|AIza|npm_)[\w-]{16,}",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer\x20[\w.~+/=-]{16,}", r"^Bearer\x20"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{6,}+(?=@)", r"^://[^:]+:"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+(-----END [A-Z ]+-----)?",
    ),
    Rule("upper_hex", r"[0-9A-F]{32,}"),
)
RULES = BASE_RULES + EXTENDED_RULES
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Find credentials in each whole text, and judge each value by its spread over the corpus.

    A value's ``verdict`` is ``example`` if it is a placeholder, or if at least ``example_owners``
    hold it in ``example_repositories``; else ``weak`` if it does not look random; else ``shared``
    among a few owners, or ``live`` with one. Only hashes of values leave the task that reads them.

    Returns a row per row of ``docs``: ``doc_id`` and its ``spans``, by start and then in the order
    of the rules. Each has ``kind``, ``start`` and ``end`` in code points, ``value_hash``,
    ``n_owners``, ``n_repositories`` and ``verdict``. Null and empty texts have none, and length is
    not limited. Null is one owner, or one repository of its owner; repeated rows add neither.
    Other columns are ignored, and no rows give no rows.
    """
    candidates = materialize(_find_candidates(docs, owner, repository))
    # Rows without a match skip the shuffles of the others.
    bare = candidates.filter("rule IS NULL")
    matches = candidates.filter("rule IS NOT NULL")
    holders = matches.filter("valid").groupBy("value_hash", "owner")
    per_owner = holders.agg(F.count_distinct("repository").alias("repositories"))
    spread = per_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")
    )
    end = F.expr("sum(gap + length)").over(
        Window.partitionBy("row", "rule").orderBy("turn")
    )
    located = look_up(matches.withColumn("end", end), spread, "value_hash", "row")

    owners = F.col("n_owners")
    repositories = F.col("n_repositories")
    copied = (owners >= example_owners) & (repositories >= example_repositories)
    verdict = (
        F.when(copied | F.col("placeholder"), "example")
        .when(~F.col("random"), "weak")
        .when(owners > 1, "shared")
        .otherwise("live")
    )
    found = _collect_spans(located.withColumn("verdict", verdict))
    return found.unionByName(bare.select("doc_id", F.array().alias("spans")))


def _find_candidates(
    docs: DataFrame, owner: Column | str, repository: Column | str
) -> DataFrame:
    """A row per match, with the ``gap`` since its rule's last, or one for a text without any."""
    origin = [
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    ]
    text = text_or_empty()
    found = [
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias(rule.kind)
        for rule in RULES
    ]
    searched = docs.select("doc_id", *origin, "text").select(
        "doc_id", "row", "owner", "repository", compute_once(text.alias("text"), *found)
    )
    every = F.concat(
        *(_extract_matches(number, rule) for number, rule in enumerate(RULES))
    )
    matches = searched.select(
        "doc_id", "row", "owner", "repository", F.inline_outer(every)
    )
    value = F.col("value")
    varied = F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    classes = sum(
        value.rlike(chars).cast("int") for chars in ("[a-z]", "[A-Z]", "[0-9]")
    )
    traits = {
        "valid": F.length(value)
        >= F.lit([rule.min_length for rule in RULES])[F.col("rule")],
        "value_hash": F.sha2(value, 256),
        "placeholder": value.rlike(PLACEHOLDER_PATTERN),
        "random": varied & (classes >= 2),
    }
    return matches.withColumns(traits).drop("value")


def _extract_matches(number: int, rule: Rule) -> Column:
    """A rule's matches in order. Splitting by the same pattern gives the gaps between them."""

    def describe(pair: Column, turn: Column) -> Column:
        match = pair[rule.kind]
        return F.struct(
            F.lit(number).alias("rule"),
            turn.alias("turn"),
            F.length(pair["gaps"]).alias("gap"),
            F.length(match).alias("length"),
            (F.regexp_replace(match, rule.lead, "") if rule.lead else match).alias(
                "value"
            ),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(rule.kind))
    gaps = F.when(F.size(rule.kind) > 0, gaps).otherwise(F.array()).alias("gaps")
    return F.transform(F.arrays_zip(rule.kind, gaps), describe)


def _collect_spans(judged: DataFrame) -> DataFrame:
    start = (F.col("end") - F.col("length")).alias("start")
    kind = F.lit([rule.kind for rule in RULES])[F.col("rule")].alias("kind")
    span = F.struct(
        kind, start, "end", "value_hash", "n_owners", "n_repositories", "verdict"
    )
    reported = F.expr(
        f"valid AND (rule < {len(BASE_RULES)} OR verdict IN ('live', 'shared'))"
    )
    ranked = F.collect_list(
        F.when(reported, F.struct(start, "rule", span.alias("span")))
    )
    spans = F.sort_array(ranked)["span"].alias("spans")
    return judged.groupBy("row", "doc_id").agg(spans).drop("row")
