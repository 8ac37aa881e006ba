"""Test embedding whitening against exact rational arithmetic and a NumPy reference."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyarrow import parquet

from tallyline.llm import queries
from tallyline.llm.whitening import FixedPointFormat, Whitening
from tests.builders import make_df, values
from tests.llm.corpus import with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings(spark, vectors):
    return make_df(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


def make_correlated_vectors(num_rows: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def exact_covariance(points: list[list[int]]) -> list[list[float]]:
    centred_columns = [
        [x - Fraction(sum(column), len(column)) for x in column]
        for column in zip(*points)
    ]
    return [
        [
            float(sum(a * b for a, b in zip(left, right)) / len(points))
            for right in centred_columns
        ]
        for left in centred_columns
    ]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(("spread", "origin"), [(1, 0), (1, 10**13), (10**15, 0)])
def test_covariance_is_bit_exact(spark, partitions, spread, origin):
    vectors = (make_correlated_vectors(90, 5) * spread + origin).tolist()
    quantized = [[math.floor(64 * value) + 7 for value in vector] for vector in vectors]

    model = Whitening.fit(
        make_embeddings(spark, vectors).repartition(partitions),
        grid=FixedPointFormat(64, 7),
    )

    assert model.sums.tolist() == [sum(column) for column in zip(*quantized)]
    assert model.covariance.tolist() == exact_covariance(quantized)


def test_whitened_vectors_have_identity_covariance_and_drift_is_detected(spark):
    df = make_embeddings(spark, make_correlated_vectors(500, 6).tolist())
    model = Whitening.fit(df, components=4)
    whitened = np.array(values(model.whiten(df), "whitened"))
    scaled_df = df.selectExpr("transform(embedding, value -> 2 * value) AS embedding")

    assert np.allclose(whitened.mean(axis=0), 0)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4))
    assert model.identity_error(model.whiten(df)) < 1e-12
    assert model.identity_error(model.whiten(scaled_df)) == pytest.approx(3, abs=1e-3)


def test_handles_malformed_vectors_duplicate_rows_and_conflicting_columns(spark):
    valid_vectors = [[1.0, 2.0], [1.0, 2.0], [3.0], [], [0.0, -4.0]]
    df = make_embeddings(
        spark, [*valid_vectors, None, [1.0, None], [NAN, 1.0], [1.0, -INFINITY, 5.0]]
    )
    null_id_df = df.selectExpr("nullif(vec_id, 0) AS vec_id", "embedding")
    df = with_conflicting_columns(null_id_df, "vector", "value")

    model = Whitening.fit(
        with_conflicting_columns(df, "whitened"), grid=FixedPointFormat(scale=1)
    )
    whitened_df = model.whiten(df).withColumn("deviation", model.deviation())

    assert model.covariance.tolist() == exact_covariance(
        [[1, 2], [1, 2], [3, 0], [0, 0], [0, -4]]
    )
    assert values(whitened_df, "vec_id", "deviation") == [
        *((None, 100), (1, 100), (2, 100), (3, 25), (4, 425))
    ]
    assert whitened_df.columns == [*df.columns, "whitened", "deviation"]
    assert values(
        model.whiten(make_embeddings(spark, [[1.0, 2.0, 3.0]])), "whitened"
    ) == [None]


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = make_embeddings(spark, vectors)
    model = Whitening.fit(df)
    whitened_df = model.whiten(df).withColumn("deviation", model.deviation())
    sizes = [len(row.whitened) for row in whitened_df.collect()]
    assert sizes == [components for vector in vectors if vector is not None]
    assert model.identity_error(whitened_df) < 1e-12


def test_incremental_fit_of_saved_model_matches_full_fit(spark, tmp_path):
    vectors = (make_correlated_vectors(40, 4) * 10**12).tolist()
    batches = [
        [],
        [vector[:2] for vector in vectors[:15]],
        vectors[15:],
        [None],
        [[], [5.0]],
    ]
    fixed_point_format = FixedPointFormat(64, 7)
    path = str(tmp_path / "whitening.json")

    model = Whitening.fit(make_embeddings(spark, batches[0]), grid=fixed_point_format)
    for batch in batches[1:]:
        model.save(spark, path)
        model = Whitening.load(spark, path).including(
            make_embeddings(spark, batch), components=3
        )
    model.save(spark, path)

    loaded_model = Whitening.load(spark, path)
    full_model = Whitening.fit(
        make_embeddings(spark, sum(batches, [])), 3, fixed_point_format
    )
    assert (loaded_model.grid, loaded_model.rows) == (fixed_point_format, 42)
    for name in ("sums", "scatter", "variances", "axes"):
        assert (
            getattr(loaded_model, name).tolist() == getattr(full_model, name).tolist()
        )


def test_deviation_is_null_on_long_overflow(spark):
    df = make_embeddings(spark, [[-1e30], [0.0], [1e30]])
    deviations = df.select(Whitening.fit(df).deviation().alias("deviation"))
    assert values(deviations, "deviation") == [None, None, 0]


def test_sample_data_matches_numpy_reference(spark, data_root):
    table = parquet.read_table(data_root / "sf0.01/embeddings.parquet").sort_by(
        "vec_id"
    )
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    num_rows = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)

    result = queries.whitened_embeddings(spark, str(data_root / "sf0.01"))
    actual = result.orderBy("vec_id", "component").toArrow()
    columns = {
        name: actual[name].to_numpy().reshape(num_rows, 32)
        for name in actual.column_names
    }

    signs = np.sign((columns["whitened"] * left_vectors[:, :32]).sum(axis=0))
    assert np.allclose(
        columns["whitened"],
        left_vectors[:, :32] * signs * math.sqrt(num_rows),
        atol=1e-7,
    )
    assert np.allclose(
        columns["explained"], singular_values[:32] ** 2 / (singular_values**2).sum()
    )
    assert (
        columns["deviation"].T
        == ((num_rows * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == num_rows
    ).all()
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-10
    )
