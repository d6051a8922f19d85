import numpy as np
import pytest

from ledgerlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def by_component(rows):
    out = {}
    for r in rows:
        out.setdefault(r.component, {})[r.vec_id] = r
    return out


def expected(vectors, weights):
    """Variances, whitened coordinates and deviations in plain numpy."""
    x = np.array(vectors)
    total = weights.sum()
    centred = x - (x * weights[:, None]).sum(0) / total
    variances, axes = np.linalg.eigh(centred.T @ (centred * weights[:, None]) / total)
    return variances[::-1], (centred @ axes / np.sqrt(variances))[:, ::-1]


@pytest.mark.parametrize("by_count", [False, True])
def test_equals_numpy(spark, by_count):
    rng = np.random.default_rng(4)
    base = (rng.normal(size=(40, 5)) * [5, 3, 2, 1, 0.5]).astype(np.float32)
    copies = [60] + [1 + i % 3 for i in range(39)]  # one vector makes up a large part of the rows
    vectors = [base[i].tolist() for i in range(40) for _ in range(copies[i])]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    rows = whitening.whiten_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), SCHEMA), by_count=by_count).collect()
    assert len(rows) == 5 * len(vectors)

    x = np.floor(base.astype(float) * 64).astype(int) + 1_000_000
    weights = np.array(copies if by_count else [1] * 40)
    variances, whitened = expected(x, weights)
    n, total = int(weights.sum()), (x * weights[:, None]).sum(0)
    of = [i for i in range(40) for _ in range(copies[i])]
    for component, found in by_component(rows).items():
        got = np.array([found[i].whitened for i in range(len(vectors))])
        want = whitened[of, component - 1]
        assert np.allclose(got, want * np.sign(got[0] * want[0]), atol=1e-9)
        assert found[0].explained == pytest.approx(variances[component - 1] / variances.sum())
        assert found[0].n == n and found[0].identity_error < 1e-9
        assert [int(found[i].deviation) for i in range(len(vectors))] == [int(((n * x[j] - total) ** 2).sum()) for j in of]


def test_no_more_than_the_wanted_components(spark):
    rng = np.random.default_rng(1)
    rows = whitening.whiten_vectors(spark.createDataFrame(list(enumerate(rng.normal(size=(200, 30)).tolist())), SCHEMA)).collect()
    assert sorted({r.component for r in rows}) == list(range(1, 17))


def test_odd_tables(spark):
    def whiten(rows, schema=SCHEMA):
        return whitening.whiten_vectors(spark.createDataFrame(rows, schema))

    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(rows).count() == 0
        assert whiten(rows).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    mixed = whiten([(1, [1.0]), (2, [1.0, 3.0]), (None, [1.0, 3.0])]).collect()
    assert {(r.vec_id, r.component) for r in mixed} == {(1, 1), (2, 1), (None, 1)}
    huge = whiten([(1, [3e38]), (2, [-3e38])]).collect()
    assert sorted(round(r.whitened, 6) for r in huge) == [-1.0, 1.0]
    named = whiten([(1, [1.0], 7), (2, [2.0], 8)], "n long, embedding array<float>, key int")
    assert named.columns[:4] == ["n", "key", "component", "n_"]
