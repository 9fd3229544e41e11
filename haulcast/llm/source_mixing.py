"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight, but never more than
``MAX_REPEATS`` times its own words; what it cannot fill goes to the others.
Every document of a source is taken a whole number of times, plus once more
with the fraction that remains. The cube method decides that last copy: it
moves the fractions of three documents at a time in the one direction that
changes neither the number of documents nor the number of words, until one
fraction is 0 or 1. Blocks of a source do this side by side. The two
fractions that a block can leave move on to the next round, and the last two
of a source are rounded by chance.
"""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.columns import set_aside
from haulcast.operators.ordering import checkpointed

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_UNITS = 4096
#: A document with more than this share of its block's words is drawn before the others.
LARGE_SHARE = 0.03

_UNIT = "source string, unit long, size long, block long, chance double"


def share_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take from each source; sources weigh by code point order (null last), the weights repeating."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_weights = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_weights:
        per_weight = left / sum(open_weights.values())
        full = [s for s, w in open_weights.items() if w * per_weight > MAX_REPEATS * sizes[s]]
        for source in full or list(open_weights):
            targets[source] = float(MAX_REPEATS * sizes[source]) if full else open_weights[source] * per_weight
            left -= targets[source] if full else 0
            del open_weights[source]
    return targets


def _step(units: list[list], direction: tuple[float, ...], chance: random.Random) -> None:
    """Move chances along the direction or against it, as far as they go; on average they stay."""
    ahead = min(((1 - u[1]) / d if d > 0 else -u[1] / d) for u, d in zip(units, direction, strict=True) if d)
    back = min((u[1] / d if d > 0 else (u[1] - 1) / d) for u, d in zip(units, direction, strict=True) if d)
    by = ahead if chance.random() * (ahead + back) < back else -back
    for u, d in zip(units, direction, strict=True):
        u[1] += by * d
        if min(u[1], 1 - u[1]) < 1e-9:
            u[1] = float(round(u[1]))


def balance(units: list[tuple[int, float, int]], chance: random.Random, land: bool) -> dict[int, float]:
    """Chances, mostly 0 or 1, of units (key, chance, size); all are if ``land``. Keeps the sums of chances and of sizes."""
    still = deque(list(unit) for unit in sorted(units, key=lambda u: (-u[2], u[0])))
    out = {}
    rest = sum(u[2] for u in still)
    while still and still[0][2] > LARGE_SHARE * rest:
        # One document that others could hardly outweigh is drawn first, and all the others make up for it.
        key, p, size = still[0]
        rest -= size
        take = float(chance.random() < p)
        shift = (p - take) * size / max(rest, 1)
        if not 0 < min(u[1] for u in still) + shift <= max(u[1] for u in still) + shift < 1:
            break
        out[key] = take
        still.popleft()
        for u in still:
            u[1] += shift
    while len(still) > 2:
        # The two largest trade with each other and the smallest evens out, so only small ones are left at the end.
        three = [still.popleft(), still.popleft(), still.pop()]
        a, b, c = (u[2] for u in three)
        _step(three, (b - c, c - a, a - b) if not a == b == c else (1, -1, 0), chance)
        out |= {u[0]: u[1] for u in three if u[1] in (0, 1)}
        still.extendleft(u for u in three[1::-1] if 0 < u[1] < 1)
        still.extend(u for u in three[2:] if 0 < u[1] < 1)
    if land and len(still) == 2:
        _step(list(still), (1, -1), chance)
    for key, p, _ in still:
        out[key] = float(chance.random() < p) if land and 0 < p < 1 else p
    return out


def _balancer(land: bool) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("unit")
        units = list(zip(*(group[c].to_pylist() for c in ("unit", "chance", "size")), strict=True))
        chances = balance(units, random.Random(units[0][0]), land)
        return group.set_column(4, "chance", pa.array([chances[u[0]] for u in units], pa.float64()))

    return run


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add size (words), source_size, target (both of the source) and copies (0 to 3) to all rows.

    A null text has no words. Rows that agree in doc_id, source and text are
    taken alike. The driver sees one row for each source. The same documents
    always give the same mix, however they are stored.
    """
    text = F.coalesce("text", F.lit(""))
    docs, columns = set_aside(docs.drop("size", "source_size", "target", "copies"), "doc_id", "source", "text")
    docs = docs.withColumns(
        {"size": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), "_unit": F.xxhash64("doc_id", "source", "text")}
    )
    units = checkpointed(docs.groupBy("source", F.col("_unit").alias("unit")).agg(F.sum("size").alias("size")))
    totals = {r[0]: (r[1], r[2]) for r in units.groupBy("source").agg(F.sum("size"), F.count("*")).collect()}
    targets = share_targets({source: size for source, (size, _) in totals.items()}, weights)
    rows = []
    for source, (size, n) in totals.items():
        times = min(float(MAX_REPEATS), targets[source] / size) if size else 0.0
        rows.append((source, size, targets[source], int(times), times - int(times), -(-n // BLOCK_UNITS)))
    plan = docs.sparkSession.createDataFrame(
        rows, "source string, source_size long, target double, whole int, chance double, n_blocks long"
    )
    same_source = F.col("units.source").eqNullSafe(plan["source"])
    open_units = (
        units.alias("units").join(plan, same_source).select("units.source", "unit", "size", F.pmod("unit", "n_blocks").alias("block"), "chance")
    )
    blocks, decided = max([r[5] for r in rows], default=1), []
    while True:
        land = blocks <= 1
        moved = checkpointed(open_units.groupBy("source", "block").applyInArrow(_balancer(land), _UNIT))
        decided.append(moved.filter("chance IN (0, 1)"))
        if land:
            break
        blocks = -(-blocks // BLOCK_UNITS)
        open_units = moved.filter("chance NOT IN (0, 1)").withColumn("block", F.floor(F.col("block") / BLOCK_UNITS))
    chosen = decided[0]
    for more in decided[1:]:
        chosen = chosen.union(more)
    extra = chosen.filter("chance = 1").select(F.col("unit").alias("_unit"), F.lit(1).alias("_extra"))
    return (
        docs.join(extra, "_unit", "left")
        .alias("units")
        .join(plan, same_source)
        .withColumn("copies", F.col("whole") + F.coalesce("_extra", F.lit(0)))
        .select(*(columns | {"source": F.col("units.source")}).values(), "units.size", "source_size", "target", "copies")
    )
