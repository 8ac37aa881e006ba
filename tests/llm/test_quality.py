"""Tests for the quality classifier. Low-quality texts are deliberately corrupted test data."""

import pytest

from tallyline.llm import queries
from tallyline.llm.quality import QualityClassifier
from tests.builders import make_df, values
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_spam(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    docs = make_documents(
        spark,
        [generate_text(n, 60) if n % 4 else generate_spam(n, 60) for n in range(120)]
        + [None],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (120, 0), (500, 0)]
    conflicting_df = with_conflicting_columns(docs, "label", "weight", "quality")
    return QualityClassifier.fit(
        conflicting_df, make_df(spark, labels, LABEL_SCHEMA), steps=80
    )


def score_texts(spark, classifier, texts) -> list[float]:
    scored_df = make_documents(spark, texts).select("doc_id", classifier.score())
    return [score for _, score in values(scored_df)]


def test_long_text_score_is_not_dominated_by_its_prefix(spark, classifier):
    texts = [
        generate_text(1, 2_000) + generate_spam(2, 40_000),
        generate_spam(3, 2_000) + generate_text(4, 40_000),
    ]
    mostly_spam_score, mostly_clean_score = score_texts(spark, classifier, texts)
    assert mostly_spam_score < 0.1 and mostly_clean_score > 0.9


def test_null_and_empty_text_get_same_score(spark, classifier):
    null_score, empty_score = score_texts(spark, classifier, [None, ""])
    assert null_score == pytest.approx(empty_score) and 0 <= empty_score <= 1


def test_quality_filter_preserves_columns_and_duplicate_rows(spark, classifier):
    docs = with_conflicting_columns(
        make_documents(spark, [generate_text(900, 30), generate_spam(901, 30)]), "score"
    )
    filtered_df = classifier.keep_good(docs.union(docs))
    assert filtered_df.collect() == docs.filter("doc_id = 0").collect() * 2
    assert classifier.keep_good(docs.limit(0)).collect() == []


def test_fit_without_labels_gives_neutral_scores(spark):
    untrained = QualityClassifier.fit(
        make_documents(spark, ["text"]), make_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, untrained, ["text", None]) == [0.5, 0.5]


def test_classifies_held_out_documents_of_both_classes(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    held_out_df = (
        queries.quality_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        values(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.2
