"""The tiled neighbour search: exact over many tiles, and no wider than it has to be."""

import math

import numpy as np
import pytest

from haulcast.operators import impute, neighbours


def _rows(n: int, seed: int = 1) -> list[tuple]:
    """Invented rows with prices far above the usual, equal rows, and gaps in w and y."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 300, n) * np.where(rng.random(n) < 0.01, 60, 1)
    w, y = rng.integers(0, 40, n) * 10, rng.normal(0, 1, n)
    gap_w, gap_y = rng.random(n) < 0.05, rng.random(n) < 0.05
    return [(f"{i:05d}", float(x[i]), None if gap_w[i] else float(w[i]), None if gap_y[i] else float(y[i])) for i in range(n)]


@pytest.mark.parametrize("anchors", [("x",), ("x", "w")])
def test_many_tiles_give_the_neighbours_of_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE", 20)
    rows = _rows(900)
    df = spark.createDataFrame(rows, "id string, x double, w double, y double")
    found = {r["id"]: r["fill"] for r in impute.knn_fill_values(df, "id", ["y"], ["x", "w", "y"], anchors, k=3).collect()}
    for key, x, w, y in rows:
        if y is None:
            near = []
            for other, x2, w2, y2 in rows:
                if y2 is not None:
                    both = w is not None and w2 is not None
                    near.append((math.sqrt(3 / (1 + both) * ((x - x2) ** 2 + ((w - w2) ** 2 if both else 0))), other, y2))
            assert found.pop(key) == pytest.approx(np.mean([v for _, _, v in sorted(near)[:3]]))
    assert not found


def test_a_row_is_sent_to_few_tiles_whatever_the_range_of_values(spark):
    df = spark.createDataFrame(_rows(20_000), "id string, x double, w double, y double")
    tiles = neighbours.cut_tiles(df, ["x"], [False], 200 * neighbours.ROWS_PER_TILE)
    assert len(tiles.around((150.0,), 1.0)) <= 5
    assert len(tiles.around((math.nan,), 1.0)) > 100


def test_only_rows_with_gaps_are_joined_with_their_fills(spark):
    df = spark.createDataFrame(_rows(300), "id string, x double, w double, y double")
    filled = impute.impute_knn(df, "id", ["w", "y"], ["x", "w", "y"], ("x", "w"), k=3)
    assert filled.count() == 300 and filled.where("w IS NULL OR y IS NULL").count() == 0
    assert filled.where("w_filled").count() == df.where("w IS NULL").count()
