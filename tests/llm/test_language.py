"""Tests for language identification, evaluated on held-out texts."""

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.language import LanguageIdentifier
from tallyline.llm.sampling import balanced_sample, sample_training_spans
from tests.builders import make_df, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_cases = [
        (None, "the end", "en"),
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "words", None),
    ]
    return make_df(spark, rows + edge_cases + rows[:3], DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        with_conflicting_columns(labelled, "label", "id", "weight"), steps=80
    )


def test_identifies_unseen_texts_and_returns_und_without_letters(spark, identifier):
    texts = [generate_text(999, 12, lang) for lang in ("ru", "de", "en", "en")] + [
        None,
        "",
        "12 -- 😀",
    ]
    predictions_df = identifier.identify(
        with_conflicting_columns(make_documents(spark, texts), "score", "lang_pred")
    )
    _, languages, scores = zip(*values(predictions_df, "doc_id", "lang_pred", "score"))
    assert identifier.languages == ("de", "en", "ru")
    assert languages == ("ru", "de", "en", "en", "und", "und", "und")
    assert all(0.8 < score <= 1 for score in scores[:4]) and scores[4:] == (0, 0, 0)


def test_long_multilingual_text_is_scored_without_truncation(spark, identifier):
    en_text = generate_text(1, 10_000, "en")
    de_text = generate_text(2, 30_000, "de")
    (row,) = identifier.identify(
        make_documents(spark, [f"{en_text} {de_text}"])
    ).collect()
    en_share = len(en_text) / len((en_text + de_text).encode())
    assert row.lang_pred == "de"
    assert row.lang_shares == pytest.approx(
        {"en": en_share, "de": 1 - en_share, "ru": 0}, abs=0.02
    )


def test_training_is_independent_of_partitioning(labelled, identifier):
    retrained = LanguageIdentifier.fit(labelled.repartition(5), steps=80)
    assert np.array_equal(
        retrained.network.weights["output"], identifier.network.weights["output"]
    )


def test_handles_empty_training_and_inference_input(spark, identifier):
    untrained = LanguageIdentifier.fit(make_documents(spark, []))
    predictions_df = untrained.identify(make_documents(spark, ["some words"]))
    assert values(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identifier.identify(make_documents(spark, [])).collect() == []


def test_balanced_sample_is_bounded_and_keeps_minority_class(any_spark):
    df = any_spark.range(3000).selectExpr("id", "IF(id < 5, 'rare', 'common') AS label")
    labels = values(balanced_sample(df, 200, seed=0), "label")
    assert labels.count("rare") == 5 and 70 < labels.count("common") < 130


def test_training_spans_are_sampled_from_entire_text(spark):
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    _, spans = sample_training_spans(
        make_df(spark, [(1, text)], "label int, text string"), 300, 8
    )
    symbols = np.concatenate([chunks.symbols for chunks in spans.chunks(8, 0, 100)])
    assert (
        symbols.shape == (300, 8)
        and bytes(np.unique(symbols).tolist()) == b"abcdefghij"
    )


def test_held_out_documents_are_identified(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    held_out_df = (
        queries.document_languages(spark, str(data_dir))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    ((count, accuracy),) = values(held_out_df, "count(*)", "avg(int(lang = lang_pred))")
    assert count > 250 and accuracy > 0.98
