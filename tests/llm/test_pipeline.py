"""Tests for each stage of the corpus pipeline. The credential and spam text are synthetic."""

import pytest

import corpus_pipeline
from tallyline.storage import materialize
from tests.builders import make_df, values
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def stages(spark, data_root) -> list[list]:
    """Collect the input rows (sample data plus edge cases) and the output of each stage."""
    data_dir = str(data_root / "sf0.01")
    sample_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    quality_texts = values(
        sample_df.join(labels_df, "doc_id").filter("quality = 1 AND n_chars > 3000"),
        "text",
    )
    edge_cases = [
        (5001, None),
        (5002, ""),
        (5003, "BUY!! NOW!! " * 500),
        *[(5004, quality_texts[0], "en", "src1")] * 2,
        (
            5005,
            f"{quality_texts[5][:900]} password=9f2b7c41d08e6a35b1 {quality_texts[9][:900]}",
        ),
        (None, "\n".join(quality_texts)),
    ]
    docs_df = with_conflicting_columns(
        sample_df.union(make_df(spark, edge_cases, DOCUMENT_SCHEMA)), "score", "rate"
    )
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    return results


def get_doc_ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(rows[0].asDict()) for rows in stages[:-1]}) == 1


def test_quality_filter_drops_spam_and_retains_most_documents(stages):
    assert 5003 not in get_doc_ids(stages[1]) and {5004, 5005, None} <= get_doc_ids(
        stages[1]
    )
    assert 0.8 < len(stages[1]) / len(stages[0]) < 0.92


def test_removes_duplicates(stages):
    assert (
        len({row.text for row in stages[2]}) == len(stages[2]) > 0.85 * len(stages[1])
    )
    assert 5004 not in get_doc_ids(stages[2])


def test_redacts_secrets_without_dropping_documents(stages):
    (redacted,) = (row for row in stages[3] if row.doc_id == 5005)
    assert "password=[REDACTED] " in redacted.text and redacted.n_chars == len(
        redacted.text
    )
    assert get_doc_ids(stages[3]) == get_doc_ids(stages[2])


def test_mixing_upsamples_and_downsamples_documents(stages):
    assert get_doc_ids(stages[4]) < get_doc_ids(stages[3]) and len(
        get_doc_ids(stages[4])
    ) < len(stages[4])


def test_tokenizes_every_row_after_mixing(stages):
    assert len(stages[5]) == len(stages[4]) and all(
        row.round_trips for row in stages[5]
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    tokens_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
