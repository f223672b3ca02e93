import numpy as np

from dnslens.llm import exact_top_k, permutation_index


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")


def made_up(n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 12)).astype("float32")
    x[::9] = x[0]  # many equal vectors, so ties
    return [(i, v.tolist(), "s") for i, v in enumerate(x)]


ODD = [(5001, None, "s"), (5000, [1.0, None], "s"), (5050, [float("nan")] * 12, "s"), (5100, [float("inf")] + [0.0] * 11, "s"), (None, [9.0] * 12, "s")]


def brute(rows, every, k, change):
    x = np.zeros((len(rows), 12))
    for i, r in enumerate(rows):
        x[i, :len(r[1])] = change(np.array(r[1], "float64"))
    ids = np.array([r[0] for r in rows])
    out = []
    for q in np.flatnonzero(ids % every == 0):
        score = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out += [(int(ids[q]), n + 1, int(ids[i]), float(score[i])) for n, i in enumerate(order)]
    return sorted(out)


def test_exact_search_equals_brute_force(spark):
    rows = made_up(6000)
    rows += [rows[50], rows[50], rows[33], (7000, [30.0, -2.5], "short"), (7001, [], "s"), (7003, [0.0] * 12, "s")]
    found = exact_top_k.top_inner_products(table(spark, rows + ODD))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute(rows, 50, 5, lambda v: np.floor(256 * v))


def test_bounds_prune_nothing_that_counts():
    rng = np.random.default_rng(1)
    for scale in (3, 1e7):  # beyond 2^53, scores are computed in whole numbers
        x = np.floor(rng.normal(size=(3000, 8)) * scale * rng.exponential(size=(3000, 1)))
        own = np.arange(0, 3000, 100)
        query, row, score = exact_top_k.longest_first(x[own], x, own, 4)
        whole = x.astype("int64")
        for q, i in enumerate(own):
            every = whole @ whole[i]
            order = [j for j in np.lexsort((np.arange(3000), -every)) if j != i][:4]
            assert row[query == q].tolist() == order and score[query == q].tolist() == every[order].tolist()


def test_approximate_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(9000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "s") for i, v in enumerate(x)]
    found = permutation_index.near_neighbours(table(spark, rows + ODD + [(6000, [0.0] * 32, "zero")]), every=100).collect()
    x = x.astype("float32").astype("float64")
    hits = 0
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r)
    assert len(got) == 90
    for q, near in got.items():
        near.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in near] == list(range(1, 21))
        score = x @ x[q]
        score[q] = -9
        hits += len({r.vec_id for r in near} & set(np.argsort(-score)[:20].tolist()))
        assert np.allclose([r.score for r in near], score[[r.vec_id for r in near]], atol=1e-12)
        assert near == sorted(near, key=lambda r: (-r.score, r.vec_id))
    assert hits / (20 * 90) >= 0.9


def test_copies_of_one_vector_hide_no_neighbours():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(9000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = x[0]
    others = np.flatnonzero(np.arange(9000) % 3)
    # Near the copied vector, but with twenty others that are nearer.
    nearer = (x[others] @ x[others].T > (x[others] @ x[0])[:, None]).sum(axis=1) - 1
    own = others[(nearer >= 20) & (nearer < 100)][:100]
    query, row, score = permutation_index.search_lists(x[own], x, own, 20, x[others[:256]])
    hits = 0
    for q, i in enumerate(own):
        exact = x @ x[i]
        exact[i] = -9
        hits += len(set(row[query == q]) & set(np.argsort(-exact)[:20]))
        assert np.allclose(score[query == q], exact[row[query == q]])
    assert len(own) >= 50 and hits / (20 * len(own)) >= 0.9


def test_small_inputs_are_searched_whole(spark):
    rows = made_up(300) + [(40, made_up(300)[40][1], "again")]
    found = permutation_index.near_neighbours(table(spark, rows)).collect()
    assert [(r[0], r[1], r[2]) for r in sorted(found)] == [r[:3] for r in brute(rows, 20, 20, lambda v: v)]
    for operator in (exact_top_k.top_inner_products, permutation_index.near_neighbours):
        assert operator(table(spark, [])).count() == 0
        assert operator(table(spark, ODD)).count() == 0
        assert operator(table(spark, made_up(1))).count() == 0
