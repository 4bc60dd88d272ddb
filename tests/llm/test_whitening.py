"""Whitened vectors against a dense eigendecomposition of small made-up tables."""

import numpy as np
import pytest

from ridgeline.llm.whitening import Spectrum, fit_whitening, whiten, whole_numbers


def test_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(500, 12)) * np.arange(12)).astype(np.int64) + 1000
    rows[50:200] = rows[50]
    parts = [Spectrum.empty(12), Spectrum.empty(12)]
    for k in range(0, 500, 70):
        parts[k >= 280].add_block(rows[k : k + 70])
    parts[0].add(parts[1])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    whole = parts[0]
    assert whole.n == 500 and (whole.total == rows.sum(axis=0)).all()
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter, atol=1e-8 * scatter.max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-10)


@pytest.mark.parametrize("tasks", [1, 7])
def test_components_match_dense_ones(spark, tasks):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 10)) * np.linspace(0.2, 2, 10)
    vectors[20:90] = vectors[20]
    odd = [(900, None), (901, [float("inf")] * 10), (902, [None] * 10), (903, [1.0]), (904, [])]
    rows = [*((i % 290, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(tasks)
    stored = whole_numbers(table)
    model = fit_whitening(stored, components=4)
    got = whiten(stored, model).toPandas().sort_values(["vec_id", "deviation"])
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / 300
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ basis[:, :-5:-1]) / np.sqrt(values[:-5:-1])
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    order = np.lexsort((deviation, np.arange(300) % 290))
    assert got["deviation"].tolist() == deviation[order].tolist()
    assert np.allclose(np.abs(np.stack(got["whitened"])), np.abs(want[order]), atol=1e-7)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum()) and model.identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    def components(vectors):
        rows = whole_numbers(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
        model = fit_whitening(rows)
        return None if model is None else model.projection.shape[1]

    assert components([[1.0, 2.0, 3.0]] * 5) == 0
    assert components([[1.0, 2.0, 3.0], [1.0, 5.0, 3.0], [1.0, 7.0, 3.0]]) == 1
    assert components([]) is None
