"""The in-task spectral kernel against dense SVD on random 0/1 matrices."""

import numpy as np
import pytest

from surgewatch.operators.spectral import leading_loadings, leading_vector


def _random_matrices(seed=7, count=200):
    rng = np.random.default_rng(seed)
    for t in range(count):
        nq, nu = int(rng.integers(1, 30)), int(rng.integers(1, 50))
        m = rng.random((nq, nu)) < rng.uniform(0.05, 0.9)
        if t % 5 == 0:
            # two equal blocks: the top singular value is repeated
            m = np.zeros((nq, nu), bool)
            h, g = nq // 2, nu // 2
            m[:h, :g] = True
            m[h : 2 * h, g : 2 * g] = True
        q, u = np.nonzero(m)
        if len(q):
            yield m, q, u, nq, nu


@pytest.mark.parametrize("dense_entries", [10**9, 0])
def test_kernel_matches_svd(dense_entries):
    for m, q, u, nq, nu in _random_matrices():
        sigma, vec = leading_vector(q, u, nq, nu, dense_entries)
        s = np.linalg.svd(m.astype(float), compute_uv=False)
        assert sigma == pytest.approx(s[0], abs=1e-9)
        assert np.linalg.norm(vec) == pytest.approx(1.0)
        assert np.all(vec >= 0)
        b = m.astype(float)
        assert np.linalg.norm(b @ (b.T @ vec)) == pytest.approx(s[0] ** 2, abs=1e-8)


def test_repeated_top_value_gives_projection_of_ones():
    m = np.zeros((4, 6), bool)
    m[:2, :3] = True
    m[2:, 3:] = True
    q, u = np.nonzero(m)
    for dense_entries in (10**9, 0):
        _, vec = leading_vector(q, u, 4, 6, dense_entries)
        assert vec == pytest.approx(np.full(4, 0.5), abs=1e-12)


def test_sample_groups_through_lanczos(spark, sf001):
    from surgewatch.plans import matrix_jobs as M

    cells = M.unpack_matrices(spark, sf001)
    a = {(r.query, r.url, r.row_query): (r.u, r.sigma) for r in leading_loadings(cells).collect()}
    b = {(r.query, r.url, r.row_query): (r.u, r.sigma) for r in leading_loadings(cells, dense_entries=0).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-9 and abs(a[k][1] - b[k][1]) < 1e-9 for k in a)


def test_large_group_of_alike_users():
    # Sums over tens of thousands of equal values must stay exact enough to converge.
    users = np.arange(60_000)
    some = users[::7]
    q = np.concatenate([np.tile(np.arange(4), len(users)), 4 + some % 70])
    u = np.concatenate([np.repeat(users, 4), some])
    sigma, vec = leading_vector(q, u, 74, len(users))
    b = np.zeros((74, len(users)))
    b[q, u] = 1.0
    values, vectors = np.linalg.eigh(b @ b.T)
    assert sigma == pytest.approx(np.sqrt(values[-1]), rel=1e-12)
    assert vec == pytest.approx(np.abs(vectors[:, -1]), abs=1e-11)


@pytest.mark.parametrize("users, shared, own", [(3_000, 4, 1_000), (700_000, 4, 1)])
def test_group_of_many_rare_queries(users, shared, own):
    # Everyone asks the same `shared` queries and `own` ones that nobody else does.
    q = np.concatenate([np.tile(np.arange(shared), users), shared + np.arange(users * own)])
    u = np.concatenate([np.repeat(np.arange(users), shared), np.tile(np.arange(users), own)])
    sigma, vec = leading_vector(q, u, shared + users * own, users)
    length = np.sqrt(shared * users**2 + own * users)
    assert sigma**2 == pytest.approx(shared * users + own, rel=1e-13)
    assert vec[:shared] == pytest.approx(users / length, abs=1e-12)
    assert np.abs(vec[shared:] - 1 / length).max() < 1e-15


def _separate_blocks(shapes):
    """Cells of full blocks (queries x users) that share nothing."""
    q, u, nq, nu = [], [], 0, 0
    for queries, users in shapes:
        q.append(nq + np.repeat(np.arange(queries), users))
        u.append(nu + np.tile(np.arange(users), queries))
        nq, nu = nq + queries, nu + users
    return np.concatenate(q), np.concatenate(u), nq, nu


def test_slowly_converging_groups():
    # Many rings of similar size need several restarts; each must go on from the last.
    # The largest rings of some groups are equally large and count equally.
    for seed in range(300):
        shapes = np.random.default_rng(seed).integers(5, 30, (110, 2))
        size = shapes.prod(axis=1)
        sigma, vec = leading_vector(*_separate_blocks(shapes), dense_entries=0)
        expected = np.repeat(size == size.max(), shapes[:, 0]).astype(float)
        assert sigma**2 == pytest.approx(size.max(), rel=1e-12)
        assert np.abs(vec - expected / np.linalg.norm(expected)).max() < 1e-9
