"""Whitened vectors against the eigenvectors of the whole covariance matrix."""

import numpy as np

from salesmart.llm import whitening


def test_same_as_the_whole_covariance(spark):
    rng = np.random.default_rng(4)
    values = (rng.standard_normal((300, 40)) * np.linspace(3, 0.5, 40)).astype(np.float32)
    rows = [(k, v.tolist(), "a") for k, v in enumerate(values)]
    odd = [(900, None, "b"), (901, [1.0, None] * 20, "b"), (902, [float("nan")] * 40, "b"), (903, [float("-inf")] * 40, "b")]
    short, again = (904, [1.0], "b"), [rows[0]] * 50
    vectors = spark.createDataFrame(rows + odd + [short] + again, "vec_id long, embedding array<float>, x string").repartition(3)
    whitened, fitted = whitening.whiten(vectors, 5)
    found = whitened.collect()
    assert sorted(r.vec_id for r in found) == sorted([*range(300), *[0] * 50, 904])

    whole = np.floor(64 * np.vstack([values, [1.0] + [0.0] * 39]).astype(float))
    x = np.unique(whole, axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, directions = variances[::-1][:5], directions[:, ::-1][:, :5]
    assert fitted.count == len(x) and fitted.sums == (x + 1_000_000).sum(axis=0).astype(int).tolist()
    assert np.allclose(fitted.variances, variances, rtol=1e-12) and fitted.identity_error < 1e-12
    assert np.allclose(fitted.explained, variances / x.var(axis=0).sum())
    expected = (whole - x.mean(axis=0)) @ directions / np.sqrt(variances)
    own = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id) if r.vec_id])
    signs = np.sign((own * expected[1:]).sum(axis=0))
    assert np.allclose(own * signs, expected[1:], atol=1e-9)


def test_fewer_directions_than_wanted(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0, 6.0])], "vec_id long, embedding array<float>")
    whitened, fitted = whitening.whiten(vectors)
    assert len(fitted.variances) == 1 and all(len(r.whitened) == 1 for r in whitened.collect())


def test_no_variance_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    whitened, fitted = whitening.whiten(vectors)
    assert [r.whitened for r in whitened.collect()] == [[], []] and fitted.explained == []
    assert whitening.whiten(vectors.limit(0))[0].count() == 0
