"""Graph search against brute force, with odd vectors and many copies of one."""

import numpy as np

from reelrank.llm import vector_search


def test_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 700)
    rng = np.random.default_rng(6)
    v = rng.normal(size=(2000, 24)).astype(np.float32)
    v[500:900] = v[3]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, []), (5080, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").toPandas()
    assert set(got["query_id"]) == set(range(0, 2000, 20)) and (got["rank"].to_numpy().reshape(-1, 20) == np.arange(1, 21)).all()
    exact, hits = v.astype(float) @ v.astype(float).T, 0
    for q, rows in got.groupby("query_id"):
        assert np.allclose(rows["score"], exact[q, rows["vec_id"]]) and q not in set(rows["vec_id"])
        exact[q, q] = -np.inf
        hits += (rows["score"].to_numpy() >= np.sort(exact[q])[-20] - 1e-9).sum()
    assert hits >= 0.9 * len(got)
    assert vector_search.nearest_vectors(vectors.where("false"), vectors.where("false")).count() == 0
