"""Graph jobs on small made-up graphs."""

from __future__ import annotations

import pytest

from transit_lakehouse.operators.graph import connected_components, shortest_paths


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"n{k:02d}", f"n{k + 1:02d}") for k in range(14)] + [("x", None)], "src string, dst string")
    got = {r.stop_id: (r.complex_id, r.complex_size) for r in connected_components(edges).collect()}
    assert got == {f"n{k:02d}": ("n00", 15) for k in range(15)} | {"x": ("x", 1)}


def test_negative_cycles_are_refused(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", -3), ("c", "a", 1), ("x", "a", 1)], "src string, dst string, weight int")
    with pytest.raises(ValueError, match="negative"):
        shortest_paths(edges)
