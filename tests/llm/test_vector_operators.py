"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from transit_lakehouse.llm import vector_dedup, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, a tight cluster, vectors of other lengths and unusable ones."""
    draw = np.random.default_rng(11)
    base = draw.normal(size=(700, 16))
    base[100:160] = base[100] + draw.normal(size=(60, 16)) * 0.12
    base[200:230] = base[200]
    base[300:310] *= 3
    rows = [(k, v.tolist(), "x") for k, v in enumerate(base)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] + [1.0] * 15, "x"), (904, [1.0], "x"), rows[5]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3), base


def test_nearest_vectors_recall_and_order(vectors):
    df, base = vectors
    got = vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10, block_rows=256).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and got["query_id"].nunique() == 36 - 1
    hits = 0
    for query, rows in got.groupby("query_id"):
        rows, scores = rows.sort_values("rank"), base @ base[query]
        np.testing.assert_allclose(rows["score"], scores[rows["vec_id"]])
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(base)), -scores))[:10]) & set(rows["vec_id"]))
        assert query not in set(rows["vec_id"]) and rows["score"].is_monotonic_decreasing
    assert hits >= 0.9 * len(got)


def test_near_duplicate_vectors_equal_all_pairs(vectors):
    df, base = vectors
    got = vector_dedup.near_duplicate_vectors(df, 0.95, block_rows=100).toPandas().set_index("vec_id").sort_index()
    units = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, True)
    group = np.arange(len(base))
    for _ in range(20):
        group = np.where(linked, group, len(base)).min(1)
    ours = got.loc[np.arange(len(base))]
    assert (ours["n_links"] == linked.sum(1) - 1).all() and (ours["component_id"] == group).all()
    assert len(got) == 705 and (got.loc[900:904, "n_links"] == 0).all() and got.loc[900:904, "kept"].all()


def test_no_vectors(vectors):
    none = vectors[0].where("vec_id < 0")
    assert vector_search.nearest_vectors(none, none).count() == 0
    assert vector_dedup.near_duplicate_vectors(none).count() == 0
