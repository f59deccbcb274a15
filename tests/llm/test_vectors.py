"""Vector search and whitening against dense linear algebra over all rows."""

import numpy as np
import pytest

from driftwood.llm import vector_search, whitening
from driftwood.llm.vectors import even_lengths


def brute_force(rows, asked, size):
    kept = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max((len(v) for _, v in kept), default=0)
    kept = [(i, np.pad(v, (0, width - len(v)))) for i, v in kept]
    found = []
    for q, x in dict(kept).items():
        if asked(q):
            near = sorted((-(x * y).sum(), i) for i, y in kept if i != q)[:size]
            found += [(q, k, i, -s) for k, (s, i) in enumerate(near, 1)]
    return sorted(found)


def same(got, want):
    got = sorted(map(tuple, got))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12, atol=1e-300)


@pytest.mark.parametrize("cell, tile", [(8 << 20, 1 << 20), (60, 40)])
def test_neighbours_equal_brute_force(spark, monkeypatch, cell, tile):
    monkeypatch.setattr(vector_search, "CELL_NUMBERS", cell)
    monkeypatch.setattr(vector_search, "TILE_NUMBERS", tile)
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=12).tolist()) for k in range(120)]
    rows += [(k, [1.0] * 12) for k in range(120, 160)]  # copies, whose order only the ids decide
    rows += [(200, None), (220, []), (240, [0.0] * 12), (260, [1.0, None] * 6), (280, [float("nan")] + [1.0] * 11),
             (300, [float("inf")] + [1.0] * 11), (320, [2.0]), (None, [1.0] * 12), (340, [1e-30] * 12), (360, [1e15, -1e15] * 6)]
    rows[100:101] = [(100, [5.0] * 12)] * 9  # one id on many rows
    df = spark.createDataFrame([(i, v, "x", True) for i, v in rows], "vec_id int, embedding array<double>, cell string, asked boolean")
    got = vector_search.nearest(df.repartition(5), df.where("vec_id % 20 = 0").dropDuplicates(["vec_id"]), 7)
    same(got.collect(), brute_force(rows, lambda q: q % 20 == 0, 7))


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 5.0)]
    assert vector_search.nearest(df.limit(1), df.limit(1)).count() == 0
    assert vector_search.nearest(df.limit(0), df.limit(0)).count() == 0


def test_one_pass_measures_lengths_and_counts_queries(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    even, longest, asked = even_lengths(df, "embedding", "vec_id = 1")
    assert (longest, asked) == (2, 1) and {len(r.embedding) for r in even.collect()} == {2}
    assert even_lengths(df.limit(0), "embedding")[1:] == (0, 0)

    def jobs(name, run):
        spark.sparkContext.setJobGroup(name, name)
        run()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs("search", lambda: vector_search.nearest(df, df)) == jobs("lengths", lambda: even_lengths(df, "embedding"))


def test_work_of_the_heaps_grows_with_the_queries(monkeypatch):
    entries = []

    class Counted(vector_search.Heaps):
        def add(self, key, score, ids):
            entries.append(len(self.key) + len(key))
            super().add(key, score, ids)

    monkeypatch.setattr(vector_search, "Heaps", Counted)
    monkeypatch.setattr(vector_search, "TILE_NUMBERS", 500)
    rng = np.random.default_rng(7)
    queries, parts = rng.normal(size=(20, 8)), [(np.arange(k, k + 50), rng.normal(size=(50, 8))) for k in (1000, 2000, 3000)]

    def work(copies):
        entries.clear()
        vector_search._search_cell(np.arange(20 * copies), np.tile(queries, (copies, 1)), iter(parts), 5)
        return sum(entries)

    assert work(8) == 8 * work(1)


def test_long_vectors_keep_their_error_bound():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(6, 3000)), rng.normal(size=(9, 3000)) * 1e6
    product, error = vector_search.Codes(x).products(vector_search.Codes(y), slice(1, 5))
    assert (np.abs(product - x[1:5] @ y.T) <= error).all() and (error < 0.05 * np.linalg.norm(x[1:5], axis=1)[:, None] * np.linalg.norm(y, axis=1)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embedding_neighbours_equal_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    same(vector_search.embedding_neighbours(spark, root).collect(), brute_force(rows, lambda q: q % 20 == 0, 20))


def dense_whitening(x):
    """Variances, components and total variance of all rows at once."""
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1], directions[:, ::-1], centred


@pytest.mark.parametrize("kind", ["plain", "equal variances", "flat", "offset"])
def test_components_equal_a_dense_decomposition(spark, kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8)) * np.arange(1, 9)
    if kind == "equal variances":
        x = np.concatenate([np.eye(8), -np.eye(8)]) * [3, 3, 3, 2, 2, 1, 1, 1]
    elif kind == "flat":
        x[:, 3:] = x[:, :1] * [1, 2, 3, 4, 5]
    elif kind == "offset":
        x += 1e7
    rows = spark.createDataFrame([(v,) for v in x.tolist()], "v array<double>").repartition(3)
    found = whitening.principal_components(rows, "v", 6)
    values, _, centred = dense_whitening(x)
    kept = 3 if kind == "flat" else 6
    assert len(found.variance) == kept and np.allclose(found.variance, values[:kept], rtol=1e-9)
    assert np.isclose(found.total_variance, values.sum(), rtol=1e-9)
    # Each is an eigenvector, and together they are orthonormal.
    assert np.allclose(found.directions @ found.directions.T, np.eye(kept), atol=1e-10)
    assert np.allclose(centred.T @ (centred @ found.directions.T) / len(x), found.directions.T * found.variance, atol=1e-9 * values[0])
    assert whitening.identity_error(rows, "v", found) < 1e-6
    white = np.array([r["whitened"] for r in whitening.whiten(rows, "v", found).collect()])
    assert np.allclose(white.T @ white / len(x), np.eye(kept), atol=1e-6)


def test_whitened_embeddings_equal_dense_algebra(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = f"{data_dir}/{scale}"
        rows = {r[0]: r[1] for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()}
        rows = {i: v for i, v in rows.items() if v is not None and None not in v and np.isfinite(v).all()}
        x = np.floor(64 * np.array(list(rows.values()), np.float64)).astype(int) + 1_000_000
        values, directions, centred = dense_whitening(x)
        got = whitening.whitened_embeddings(spark, root).toPandas()
        assert len(got) == 32 * len(rows) and set(got.n) == {len(rows)} and got.identity_error.max() < 1e-8
        assert dict(zip(got.vec_id, got.deviation)) == dict(zip(rows, ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
        table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
        want = centred @ directions[:, :32] / np.sqrt(values[:32])
        assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-7)
        assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, values[:32] / values.sum(), rtol=1e-9)


def test_whitening_few_vectors(spark, tmp_path):
    def written(rows):
        path = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
        return whitening.whitened_embeddings(spark, path)

    assert written([]).count() == written([(1, None), (2, [1.0, None])]).count() == 0
    assert written([(1, [1.0, 2.0])]).count() == written([(1, [])]).count() == 0  # one vector alone has no variance
    rows = written([(1, [1.0, 2.0]), (2, [1.0]), (2, [1.0])]).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in rows) == [
        (1, 1, 3, 4 * 128**2), (2, 1, 3, 128**2), (2, 1, 3, 128**2)]
