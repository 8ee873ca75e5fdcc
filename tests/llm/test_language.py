"""Tests for language identification: vector encoding, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from playa.llm import language
from playa.llm.language import (
    Encoder,
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from tests.llm.prose import SYLLABLES, TEXT_SCHEMA, generate_text
from tests.support import assert_same_rows, collect_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(frame):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return learn_profiles(
        frame(
            [*rows, (None, "north"), ("ka ki", None), ("123", "digits")],
            LABELLED_TEXT_SCHEMA,
        )
    )


def test_text_vector_is_sum_of_bound_trigram_vectors(monkeypatch):
    encoder = Encoder(dimensions=100)
    char_vectors = dict(
        zip(
            " abé",
            1 - 2 * encoder._letter_bits(np.array([*map(ord, " abé")])).astype(int),
            strict=True,
        )
    )
    trigrams = [" ab", "aba", "bab", "ab ", "b é", " é "]
    expected = sum(
        np.roll(char_vectors[a], 2) * np.roll(char_vectors[b], 1) * char_vectors[c]
        for a, b, c in trigrams
    )
    for batch_size_attr in ("_GRAMS_AT_ONCE", "_LETTERS_AT_ONCE"):
        assert encoder.bundle(pa.array(["x", "", "ABab, 12 É!"]))[1:].tolist() == [
            [0] * 100,
            expected.tolist(),
        ]
        monkeypatch.setattr(language, batch_size_attr, 4)
    assert encoder.bundle(pa.array(["abab é"] * 2), together=True).tolist() == [
        (2 * expected).tolist()
    ]


def test_identifies_language_of_held_out_texts(frame, profiles):
    rows = [
        (generate_text(seed, 6, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 200)
    ]
    predictions_df = identify_language(frame(rows, LABELLED_TEXT_SCHEMA), profiles)
    assert profiles.languages == ("east", "north", "south")
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.05 AND 1"
    ).count() == len(rows)


def test_handles_edge_case_documents(frame, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ½"),
        *[(None, generate_text(1, 9))] * 2,
        (5, generate_text(2, 500, "east") * 900),
    ]
    docs_df = frame(
        [*rows, (6, "αυτό δεν μοιάζει με καμία γνωστή γλώσσα")], TEXT_SCHEMA
    ).selectExpr("*", "'old' AS score")
    predictions_df = identify_language(docs_df, profiles)
    assert predictions_df.columns == ["doc_id", "text", "lang_pred", "score"]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        *[(None, "north", 1.0)] * 2,
        (5, "east", 1.0),
    ]
    assert_same_rows(
        predictions_df.filter("NOT doc_id <=> 6").selectExpr(
            "doc_id", "lang_pred", "sign(score)"
        ),
        expected,
    )
    assert_same_rows(
        filter_known_languages(docs_df, profiles).select("doc_id"),
        [(None,), (None,), (5,)],
    )


def test_breaks_ties_by_language_name(frame):
    tied_df = frame([("same words", "b"), ("same words", "a")], LABELLED_TEXT_SCHEMA)
    assert (
        collect_rows(
            identify_language(tied_df, learn_profiles(tied_df)).select(
                "lang_pred", "score"
            )
        )
        == [("a", 1.0)] * 2
    )


def test_handles_empty_inputs(frame, profiles):
    assert identify_language(frame([], TEXT_SCHEMA), profiles).isEmpty()
    empty_profiles = learn_profiles(frame([], LABELLED_TEXT_SCHEMA))
    assert collect_rows(
        identify_language(frame([(1, "ka")], TEXT_SCHEMA), empty_profiles)
    ) == [(1, "ka", "und", 0.0)]
    assert collect_rows(
        filter_known_languages(
            frame([(1, "ka"), (2, "12")], TEXT_SCHEMA), empty_profiles
        ).select("doc_id")
    ) == [(1,)]
