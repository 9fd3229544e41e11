"""Exact nearest neighbours among the rows of a table, searched tile by tile.

A few columns span a space, which is cut into tiles of about as many rows
each: along the first column, then each slab along the second, and so on.  A
row is compared with all rows of its own tile first.  The farthest neighbour
found there bounds how far away a nearer one can lie, and so which other tiles
have to be searched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_TILE = 2048
#: Distances held at once while a tile is searched.
PAIRS_AT_ONCE = 1 << 18
_NO_CUTS = np.zeros(0)


@dataclass
class Tiles:
    """For each column, its cuts within every slab of the columns before it. Rows that lack a column lie apart, in the last place."""

    places: int
    cuts: list[dict[int, np.ndarray]]
    has_gaps: list[bool]

    def home(self, columns: list[np.ndarray]) -> np.ndarray:
        """The tile of each point."""
        tile = np.zeros(len(columns[0]), np.int64)
        for cuts, values in zip(self.cuts, columns, strict=False):
            order = np.argsort(tile, kind="stable")
            place = np.zeros(len(tile), np.int64)
            for here in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
                if len(here):
                    place[here] = np.searchsorted(cuts.get(int(tile[here[0]]), _NO_CUTS), values[here], side="right")
            tile = tile * self.places + np.where(np.isnan(values), self.places - 1, place)
        return tile

    def around(self, point: tuple[float, ...], radius: float) -> list[int]:
        """All tiles that can hold a point within ``radius`` of a point; a column that either lacks tells no distance."""
        tiles = [0]
        for cuts, gaps, value in zip(self.cuts, self.has_gaps, point, strict=True):
            reach = radius + 1e-9 * (radius + abs(value))  # more than rounding can take away
            ends = [-math.inf, math.inf] if math.isnan(reach) else [value - reach, value + reach]
            inside = []
            for tile in tiles:
                first, last = np.searchsorted(cuts.get(tile, _NO_CUTS), ends, side="right").tolist()
                inside += [tile * self.places + place for place in (*range(first, last + 1), *[self.places - 1] * gaps)]
            tiles = inside
        return tiles


def cut_tiles(df: DataFrame, columns: list[str], has_gaps: list[bool], n_rows: int) -> Tiles:
    """Tiles that hold about ``ROWS_PER_TILE`` of the ``n_rows`` rows each."""
    per_side = max(1, round((n_rows / ROWS_PER_TILE) ** (1 / len(columns))))
    tiles = Tiles(per_side + 1, [], has_gaps)
    parts = [i / per_side for i in range(1, per_side)]
    for i, column in enumerate(columns):
        slab = home_tile(tiles, columns[:i]) if i else F.lit(0)
        rows = df.groupBy(slab.alias("slab")).agg(F.percentile_approx(F.col(column).cast("double"), parts).alias("cuts")).collect() if parts else []
        tiles = Tiles(tiles.places, [*tiles.cuts, {r["slab"]: np.unique(r["cuts"]) for r in rows if r["cuts"]}], has_gaps)
    return tiles


def _doubles(columns: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def _points(values: pa.Array, n: int) -> list[np.ndarray]:
    return list(_numbers(values.flatten()).reshape(-1, n).T)


def home_tile(tiles: Tiles, columns: list[str]) -> Column:
    """The tile of each row."""

    @F.arrow_udf(T.LongType())
    def home(values: pa.Array) -> pa.Array:
        return pa.array(tiles.home(_points(values, len(columns))))

    return home(_doubles(columns))


def other_tiles(tiles: Tiles, columns: list[str], radius: str) -> Column:
    """The tiles besides its own in which a row can have neighbours within a radius (null: anywhere)."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def others(values: pa.Array, radius: pa.Array) -> pa.Array:
        points = _points(values, len(columns))
        radii = np.nan_to_num(_numbers(radius), nan=np.inf).tolist()
        rows = zip(tiles.home(points).tolist(), zip(*(p.tolist() for p in points), strict=True), radii, strict=True)
        return pa.array([[t for t in tiles.around(point, r) if t != own] for own, point, r in rows], pa.list_(pa.int64()))

    return others(_doubles(columns), F.col(radius))


def _numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Doubles, NaN where missing."""
    return np.asarray(values.to_numpy(zero_copy_only=False) if isinstance(values, pa.Array) else values.to_numpy(), np.float64)


def _distances(seekers: list[np.ndarray], donors: list[np.ndarray]) -> np.ndarray:
    """Euclidean distances over the coordinates that both rows have, scaled by their share; infinite if there are none."""
    total, present = np.zeros((len(seekers[0]), len(donors[0]))), float(len(seekers))
    for a, b in zip(seekers, donors, strict=True):
        gap = a[:, None] - b
        gap *= gap
        if np.isnan(a).any() or np.isnan(b).any():
            missing = np.isnan(gap)
            gap[missing] = 0.0
            present = present - missing
        total += gap
    with np.errstate(divide="ignore", invalid="ignore"):
        total = np.sqrt(len(seekers) / present * total)
    return np.where(np.isnan(total), np.inf, total)


def _nearest_in_tile(coords: list[str], k: int, schema: pa.Schema):
    """Search one tile: up to ``k`` neighbours of each row of the left table among the rows of the right one."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        for target in pc.unique(left["target"]).to_pylist():
            seekers = left.filter(pc.equal(left["target"], target))
            donors = right.filter(pc.is_valid(right[f"t_{target}"]))
            if not len(donors):
                continue
            a, b = ([_numbers(side[c]) for c in coords] for side in (seekers, donors))
            own_copy = pc.is_in(seekers["r_id"], value_set=donors["d_id"].combine_chunks()).to_numpy()
            step = max(1, PAIRS_AT_ONCE // len(donors))
            for first in range(0, len(seekers), step):
                dist = _distances([c[first : first + step] for c in a], b)
                for row in np.flatnonzero(own_copy[first : first + step]):
                    dist[row, pc.equal(donors["d_id"], seekers["r_id"][first + row]).to_numpy()] = np.inf
                kth = np.partition(dist, k - 1)[:, k - 1] if len(donors) > k else np.full(len(dist), np.inf)
                row, donor = np.nonzero((dist <= kth[:, None]) & np.isfinite(dist))
                ids = donors["d_id"].take(pa.array(donor))
                _, rank = np.unique(ids.to_numpy(), return_inverse=True)
                order = np.lexsort((rank, dist[row, donor], row))
                row, donor = row[order], donor[order]
                near = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, donor = row[near], donor[near]
                columns = [pa.repeat(target, len(row)), seekers["r_id"].take(pa.array(first + row)), pa.array(dist[row, donor])]
                columns += [donors[c].take(pa.array(donor)) for c in ("d_id", f"t_{target}")]
                found.append(pa.table(columns, names=schema.names).cast(schema))
        return pa.concat_tables(found)

    return search


def nearest_in_tiles(seekers: DataFrame, donors: DataFrame, coords: list[str], k: int) -> DataFrame:
    """Up to ``k`` nearest donors of each seeker in each tile it is sent to; equal distances go by the smaller id.

    ``seekers`` has r_id, target, tile and the coordinates; ``donors`` has
    d_id, tile, the coordinates, and a value ``t_<target>`` for every target.
    """
    id_type = donors.schema["d_id"].dataType
    out = T.StructType(
        [T.StructField(n, t) for n, t in (("target", T.StringType()), ("r_id", id_type), ("dist", T.DoubleType()), ("d_id", id_type), ("d_value", T.DoubleType()))]
    )
    arrow_id = pa.int64() if isinstance(id_type, T.LongType) else pa.int32() if isinstance(id_type, T.IntegerType) else pa.string()
    schema = pa.schema([("target", pa.string()), ("r_id", arrow_id), ("dist", pa.float64()), ("d_id", arrow_id), ("d_value", pa.float64())])
    return seekers.groupBy("tile").cogroup(donors.groupBy("tile")).applyInArrow(_nearest_in_tile(coords, k, schema), out)
