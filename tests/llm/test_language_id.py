"""Tests that unseen documents are classified by family, then language, using only their text."""

import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.helpers import (
    SYLLABLES,
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from watchtally.llm.language_id import (
    fit_identifier,
    identify_languages,
    filter_identified,
)

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        make_document(n, generate_text(n, 30, lang), lang)
        for lang in LANGUAGES
        for n in range(60)
    ]
    rows += [rows[0]] * 200 + [
        make_document(1, "12345", "digits"),
        *make_edge_case_documents(),
    ]
    return fit_identifier(make_corpus_df(spark, rows), max_examples=300)


def test_fits_one_classifier_per_language_pair_within_family(identifier):
    families = {
        family.name: (family.languages, len(family.duels))
        for family in identifier.families
    }
    assert families == {
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "fr"], 1),
    }


def test_classifies_unseen_texts_regardless_of_label(spark, identifier):
    rows = [
        make_document(n, generate_text(-n, 8, LANGUAGES[n % 5]), "fr")
        for n in range(1, 200)
    ]
    for row in collect_dicts(
        identify_languages(make_corpus_df(spark, rows), identifier)
    ):
        assert (
            row["lang_pred"] == LANGUAGES[row["doc_id"] % 5] and 0.5 < row["score"] <= 1
        )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, identifier):
    text = f"{generate_text(1, 3000, 'fr')} {generate_text(1, 40_000, 'de')}"
    rows = [make_document(1, text), make_document(2, "ññ"), make_document(1, text)]
    first, second, _ = collect_tuples(
        identify_languages(make_corpus_df(spark, rows).coalesce(1), identifier)
    )
    assert first[1] == "de" and first == pytest.approx(second)


def test_texts_without_letters_are_undetermined_and_rejected(spark, identifier):
    docs = make_corpus_df(
        spark,
        [*make_edge_case_documents(), make_document(1, "12 + 3 = 15 \U0001f600 ²")],
    )
    predictions = identify_languages(docs, identifier)
    assert predictions.count() == docs.count()
    undetermined = collect_tuples(
        predictions.filter("lang_pred = 'und' AND score = 0"), "doc_id"
    )
    assert undetermined == [(None,), (1,), (900,), (901,), (902,)]
    identified_docs = filter_identified(docs, identifier, min_score=0)
    assert identified_docs.dtypes == docs.dtypes
    assert collect_tuples(identified_docs, "doc_id") == [
        (None,),
        (903,),
        (904,),
        (905,),
        (905,),
        (905,),
    ]


def test_unknown_script_is_rejected(spark, identifier):
    rows = [
        make_document(1, "съешь же ещё этих мягких булок да выпей чаю"),
        make_document(2, generate_text(-1)),
    ]
    assert collect_tuples(
        filter_identified(make_corpus_df(spark, rows), identifier), "doc_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], ("und", 0.0)), (["xx"], ("xx", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, labels, expected):
    identifier = fit_identifier(
        make_corpus_df(spark, [make_document(1, "word", label) for label in labels])
    )
    predictions = identify_languages(
        make_corpus_df(spark, [make_document(1, "other")]), identifier
    )
    assert collect_tuples(predictions, "lang_pred", "score") == [expected]
    assert identify_languages(make_corpus_df(spark, []), identifier).isEmpty()
