"""Evaluate the models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.functions.funnel import STAGES
from tallyline.jobs import learning
from tallyline.models import reasons, segments, shipments
from tallyline.operators.facts import AREA_KEYS
from tallyline.plans import analysis, inputs, predictions, summaries
from tallyline.plans.predictions import CUT_OFF
from tallyline.settings import Settings
from tests.builders import make_df, make_tracker, values


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def make_unseen_request(spark):
    schema = ", ".join(f"{name} string" for name in shipments.FEATURES)
    return make_df(spark, [("never seen", None)], schema)


def test_return_risk_ranks_held_out_requests_without_label_leakage(
    spark, folder, output
):
    scored = (
        predictions.return_risk_model(spark, folder).toPandas().set_index("request_id")
    )

    closed = scored.dropna().astype({"returned": bool})
    returned, delivered = (
        closed.return_risk[closed.returned == flag] for flag in (True, False)
    )
    assert (returned.to_numpy()[:, None] > delivered.to_numpy()).mean() > 0.6
    assert closed.return_risk.mean() == pytest.approx(closed.returned.mean(), abs=0.03)

    lines, rules = inputs.load_tracker_and_rules(spark, folder)
    is_scored = F.col("request_id").isin(list(scored.index))
    overridden_status = F.when(is_scored, "Return").otherwise(F.col("request_status"))
    relabelled = lines.withColumn("request_status", overridden_status)
    rescored = learning.run_return_risk(relabelled, rules, output, CUT_OFF).rows
    risks = dict(values(rescored, "request_id", "return_risk"))
    assert risks == pytest.approx(scored.return_risk.to_dict(), abs=2e-6)

    model = spark.read.parquet(f"{output}/returns_model")
    assert (
        0
        < shipments.score_return_risk(model, make_unseen_request(spark))
        .first()
        .return_risk
        < 1
    )


def test_transit_days_model_beats_training_median_baseline(spark, folder):
    scored = predictions.transit_days_model(spark, folder).toPandas()
    train_df = analysis.request_timeline(spark, folder).where(
        f"dispatched_on < '{CUT_OFF}'"
    )
    (median,) = train_df.selectExpr("median(transit_days)").first()

    mae = (scored.predicted_days - scored.transit_days).abs().mean()

    assert (scored.predicted_days >= 0).all()
    assert mae < 0.75 * (scored.transit_days - median).abs().mean()


@pytest.mark.parametrize("job", [learning.run_return_risk, learning.run_transit_days])
def test_request_is_scored_with_empty_training_set(spark, rules, output, job):
    lines = make_tracker(spark, {"dispatch_date": "2026-06-01"})
    ((_, _, prediction),) = job(lines, rules, output, date(2026, 1, 1)).rows.collect()
    assert 0 <= prediction <= 1


def test_reasons_are_classified_from_context_words(spark, folder):
    scored = predictions.return_reason_classifier(spark, folder).toPandas()
    labelled = scored.dropna(subset="rule_class")
    assert (labelled.predicted_class == labelled.rule_class).mean() > 0.8
    assert set(scored.predicted_class) == set(reasons.CLASSES)
    assert scored.confidence.between(0, 1).all() and scored.reason_text.is_unique


def test_leave_one_out_prediction_matches_retraining(spark, output):
    notes = [
        "incomplete address, no street",
        "Incomplete Address: no street number",
        "non contactable, phone off",
        "non contactable, no street or phone",
        "hold delivery, a word of its own",
        "street unknown",
        "📦",
        " ",
    ]
    lines = make_tracker(spark, *({"rto_reason": note} for note in notes))
    result = learning.run_reason_classifier(lines, output)
    texts = result.rows.drop("predicted_class", "confidence")

    assert result.rows.count() == len(notes) - 1
    for note in notes[3:6]:
        is_held_out = F.col("reason_text") == note
        model = reasons.fit_reason_classifier(texts.where(~is_held_out))
        held_out = reasons.classify_reasons(texts.where(is_held_out), model)
        assert values(held_out) == values(result.rows.where(is_held_out))


def test_reason_classifier_derives_labels_from_custom_phrases(spark, output):
    notes = [
        "No house no. (?): street unknown",
        "rang out, phone off",
        "street?",
        "phone?",
    ]
    lines = make_tracker(spark, *({"rto_reason": note} for note in notes))
    phrases = {
        "No house no. (?)": "rto_incomplete_address",
        "rang out": "rto_non_contactable",
    }

    result = learning.run_reason_classifier(lines, output, Settings(reasons=phrases))

    assert values(
        result.rows.where("rule_class IS NULL"), "reason_text", "predicted_class"
    ) == [
        ("phone?", "non contactable"),
        ("street?", "incomplete address"),
    ]
    assert {"house", "rang"}.isdisjoint(values(result.tables["model"], "term"))


def test_segments_are_compact_with_correct_centroid_distances(spark, folder):
    assignments = predictions.area_funnel_segments(spark, folder).drop(
        "requests_raised"
    )
    areas = (
        summaries.area_funnel(spark, folder)
        .join(assignments, AREA_KEYS, "left")
        .toPandas()
    )
    profiles = areas[list(STAGES)].div(areas.requests_raised, axis=0)
    centroids = profiles.groupby(areas.segment).mean()

    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(distances[areas.index, areas.segment - 1], areas.distance)
    assert (distances.argmin(axis=1) == areas.segment - 1).mean() >= 0.98
    assert (areas.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark, distinct):
    counts_schema = ", ".join(f"{name} bigint" for name in ("requests_raised", *STAGES))
    rows = [
        (
            "Z",
            f"A{profile}",
            str(size),
            size,
            *(size * (stage == profile) for stage in range(7)),
        )
        for profile in range(distinct)
        for size in (1, 9)
    ]
    funnel = make_df(
        spark, rows, f"{' string, '.join(AREA_KEYS)} string, {counts_schema}"
    )
    assignments = set(values(segments.segment_areas(funnel), "segment", "area_code"))
    assert sorted(segment for segment, _ in assignments) == list(range(1, distinct + 1))
