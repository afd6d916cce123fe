"""Two-stage language identification: predict the family, then the language within it."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.llm.batches import (
    SPACE,
    binary_array,
    normalize_texts,
    build_normalization_table,
    slice_by_size,
)
from watchtally.llm.corpus import uniform_draw, text_or_empty
from watchtally.llm.svm import fit_svm, platt_slope, sigmoid

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tr tt uz",
    "indic": "as bn gu hi mr ne pa ur",
    "malayic": "id ms",
}
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 12
NUM_FEATURES = 1 << FEATURE_BITS
GOLDEN_RATIO = np.uint32(0x9E3779B1)
SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageFamily:
    """Classifiers for a group of related languages. Weights are scaled to produce log odds."""

    name: str
    languages: list[str]
    against_rest: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language by one-vs-one voting, and its within-family probability."""
        votes, odds_against = np.zeros((2, len(features), len(self.languages)))
        for (i, j), weights in self.duels.items():
            logits = np.clip(features @ weights, -30, 30)
            for lang_idx, lang_logits in ((i, logits), (j, -logits)):
                votes[:, lang_idx] += lang_logits > 0
                odds_against[:, lang_idx] += np.exp(-lang_logits)
        probs = 1 / (1 + odds_against)
        best = (votes + probs).argmax(axis=1)
        return np.array(self.languages, object)[best], probs[np.arange(len(best)), best]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Linear support vector machines over hashed character n-grams of the full text."""

    letters: np.ndarray
    families: list[LanguageFamily]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its probability as ``score``, and its ``family``."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            slices = slice_by_size(texts, SLICE_BYTES, row_weight=NUM_FEATURES // 16)
            profiles = (_compute_ngram_profiles(texts[s], self.letters) for s in slices)
            return pa.concat_arrays(list(map(self._predict, profiles)))

        return F.arrow_udf(
            predict_batch, "lang_pred STRING, score DOUBLE, family STRING"
        )(text)

    def _predict(self, features: np.ndarray) -> pa.Array:
        languages, family_names = np.full((2, len(features)), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if self.families:
            logits = features @ np.stack(
                [family.against_rest for family in self.families], axis=1
            )
            best_family = np.where(features.any(axis=1), logits.argmax(axis=1), -1)
            for family_idx, family in enumerate(self.families):
                mask = best_family == family_idx
                languages[mask], lang_probs = family.vote(features[mask])
                family_probs = (
                    sigmoid(logits[mask, family_idx]) if len(self.families) > 1 else 1.0
                )
                scores[mask], family_names[mask] = (
                    family_probs * lang_probs,
                    family.name,
                )
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(family_names, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "family"])


def fit_identifier(
    labelled_df: DataFrame,
    max_examples: int = 6000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of up to ``max_examples`` rows, stratified by language.

    Each language gets an equal quota. Fits a one-vs-rest SVM per family and a one-vs-one SVM per
    language pair within a family. Rows with no label or no letters are ignored, and duplicates
    count once.
    """
    letter_table = build_normalization_table(np.strings.isalpha)
    labels, features = _sample_examples(labelled_df, max_examples, letter_table)
    lang_to_family = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    langs_by_family: dict[str, list[str]] = {}
    for label in sorted(set(labels)):
        langs_by_family.setdefault(lang_to_family.get(label, label), []).append(label)

    def fit_binary(positive_labels: list[str], row_mask: np.ndarray) -> np.ndarray:
        positive = np.isin(labels, positive_labels)
        rows = np.flatnonzero(row_mask)
        holdout = rows[4::5]
        weights = fit_svm(features, np.setdiff1d(rows, holdout), positive)
        slope = platt_slope(
            np.array([features[i] @ weights for i in holdout]), positive[holdout]
        )
        return slope * fit_svm(features, rows, positive).astype(np.float64)

    def fit_family(name: str, langs: list[str]) -> LanguageFamily:
        pair_weights = {
            (i, j): fit_binary([lang_a], np.isin(labels, [lang_a, lang_b]))
            for (i, lang_a), (j, lang_b) in combinations(enumerate(langs), 2)
        }
        return LanguageFamily(
            name, langs, fit_binary(langs, np.ones(len(labels))), pair_weights
        )

    return LanguageIdentifier(
        letter_table, [fit_family(*item) for item in langs_by_family.items()]
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``family`` for each row of ``docs``.

    Predictions use the full text and no other column, so duplicate rows get the same result.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Ties go to the label that sorts first. Empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", identifier.predict(text_or_empty()).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    pred = identifier.predict(text_or_empty())
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, letter_table: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the labels and n-gram profiles of a stratified sample, independent of row order."""
    df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    counts = df.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise ValueError(f"{max_examples} examples cannot cover all languages")
    if not counts:
        return np.empty(0, object), []
    quota = max_examples // len(counts)
    fractions = F.map_from_arrays(
        F.lit([label for label, _ in counts]),
        F.lit([(2 * quota + 20) / n for _, n in counts]),
    )
    candidates = df.withColumn("draw", uniform_draw("text"))
    candidates = candidates.filter(F.col("draw") < fractions[F.col("lang")]).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("turn", rank).filter(F.col("turn") <= quota)

    def encode_profiles(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_ngram_profiles(texts[s], letter_table).astype("<f2")
            for s in slice_by_size(texts, SLICE_BYTES)
        ]
        return binary_array(
            np.concatenate(chunks), np.arange(len(texts) + 1) * NUM_FEATURES * 2
        )

    profile = F.arrow_udf(encode_profiles, "binary")("text").alias("profile")
    table = (
        sample.filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", "turn", profile)
        .toArrow()
    )
    order = pc.sort_indices(
        table, [("lang", "ascending"), ("turn", "ascending")]
    ).to_pylist()
    profiles = [
        np.frombuffer(table["profile"][row].as_buffer(), "<f2") for row in order
    ]
    return table["lang"].to_numpy()[order], profiles


def _compute_ngram_profiles(texts: pa.Array, letter_table: np.ndarray) -> np.ndarray:
    """Return each text's square-rooted n-gram frequencies: a unit vector, or zero if no letters."""
    symbols, offsets = normalize_texts(texts.to_pylist(), letter_table)
    row_starts = np.repeat(np.arange(len(texts)) * NUM_FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * NUM_FEATURES, np.float32)
    hashes = np.zeros_like(symbols)
    is_word_start = np.roll(symbols, 1) == SPACE
    for order in range(MAX_NGRAM_SIZE):
        # An n-gram extends back at most to the space before its word, so it never spans two texts.
        prefix_hashes = np.where(
            is_word_start, np.uint32(order << 21), np.roll(hashes, 1)
        )
        hashes = (prefix_hashes + symbols) * GOLDEN_RATIO
        counts += np.bincount(
            row_starts + (hashes >> 32 - FEATURE_BITS), minlength=len(counts)
        )
    counts = counts.reshape(-1, NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
