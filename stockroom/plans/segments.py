"""Segments of customers that buy alike: k-means over recency, frequency and spend.

Each round is one aggregation over the distinct points and sends one row per
segment to the driver.  Points lie on a fine grid of whole numbers, so sums
don't depend on the order they are added in and a rerun finds the same segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.sources.store import TableStore

FEATURES = ("recency_days", "orders", "spend")
# Grid steps to a standard deviation.
GRID = 1_000_000
# Another segment's mean may be nearer than a customer's own by this share of the distance.
TOLERANCE = 0.005

Point = tuple[float, ...]


def _distance(centre: Point) -> Column:
    """Squared distance of a row's point to ``centre``."""
    return sum((F.col(f"at{i}") - F.lit(float(x))) ** 2 for i, x in enumerate(centre))


def _nearest(centres: list[Point]) -> Column:
    """``(distance, number)`` of the nearest centre; the lowest number of equally near ones."""
    options = [F.struct(_distance(c).alias("distance"), F.lit(i).alias("number")) for i, c in enumerate(centres)]
    return F.least(*options) if len(options) > 1 else options[0]


def on_grid(customers: DataFrame) -> list[Column]:
    """Each feature as standard deviations from its mean, on the grid; constant features and NULLs are 0."""
    measures = [f(c).cast("double") for c in FEATURES for f in (F.avg, F.stddev_pop)]
    found = customers.agg(*[m.alias(f"m{i}") for i, m in enumerate(measures)]).first()
    # Nine digits, since the last ones depend on the order of the rows.
    known = [float(f"{x or 0:.9g}") for x in found]
    columns = []
    for i, (name, mean, spread) in enumerate(zip(FEATURES, known[::2], known[1::2])):
        scaled = F.round((F.col(name).cast("double") - mean) / spread * GRID) if spread else F.lit(0)
        columns.append(F.coalesce(scaled, F.lit(0)).cast("bigint").alias(f"at{i}"))
    return columns


def _seeds(points: DataFrame, k: int) -> list[Point]:
    """Up to ``k`` distinct points, drawn by hash with a weight of their squared distance to those drawn before."""
    seeds: list[Point] = []
    place = F.struct(*[f"at{i}" for i in range(len(FEATURES))])
    for turn in range(k):
        weight = F.col("n") * (_nearest(seeds)["distance"] if seeds else F.lit(1.0))
        chance = (F.pmod(F.xxhash64(F.lit(turn), place), F.lit(2**52)) + 0.5) / 2**52
        drawn = points.where(weight > 0).agg(F.max_by(place, F.log(chance) / weight)).first()[0]
        if drawn is None:
            break
        seeds.append(tuple(map(float, drawn)))
    return seeds


def _settled(points: DataFrame, centres: list[Point]) -> tuple[list[Point], list[Point]]:
    """Centres whose segments hold every point near enough to its own mean, and these means."""
    place = [f"at{i}" for i in range(len(FEATURES))]
    own = None
    while True:
        # ``own`` are the centres that made the segments whose means ``centres`` are.
        near = _nearest(centres)
        nearer = F.lit(True)
        if own is not None:
            mine = F.element_at(F.array(*map(_distance, centres)), _nearest(own)["number"] + 1)
            nearer = near["distance"] < mine * (1 - TOLERANCE) ** 2
        groups = points.groupBy(near["number"].alias("number")).agg(
            *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in place],
            F.max(nearer).alias("nearer"),
            F.max(F.struct(near["distance"].alias("distance"), *place)).alias("farthest"),
        ).collect()
        if own is not None and not any(g.nearer for g in groups):
            return own, centres
        means = {g.number: tuple(g[c] for c in place) for g in groups}
        # An empty segment starts again at the point that is farthest from its centre.
        spare = sorted(tuple(g.farthest) for g in groups)
        empty = [i for i in range(len(centres)) if i not in means]
        means |= {i: tuple(map(float, spare.pop()[1:])) for i in empty}
        own, centres = (None if empty else centres), [means[i] for i in range(len(centres))]


def customer_segments(store: TableStore, customers: DataFrame, k: int = 5) -> DataFrame:
    """``k`` segments of customers, or one per distinct point if there are fewer, numbered by falling mean spend.

    ``customers`` has ``customer_id`` and the features.  Every customer lies
    nearest to the mean of their own segment, within ``TOLERANCE``.
    """
    kept = store.replace("segments/customers", customers.select("customer_id", *FEATURES))
    place = on_grid(kept)
    points = kept.select(place).groupBy([f"at{i}" for i in range(len(FEATURES))]).agg(F.count("*").alias("n"))
    points = store.replace("segments/points", points)
    seeds = _seeds(points, k)
    if not seeds:
        return kept.select("customer_id", F.lit(1).alias("segment"), *FEATURES)
    centres, means = _settled(points, seeds)
    falling = sorted(range(len(means)), key=lambda i: -means[i][FEATURES.index("spend")])
    rank = F.array(*[F.lit(falling.index(i) + 1) for i in range(len(means))])
    segment = F.element_at(rank, _nearest(centres)["number"] + 1)
    return kept.select("customer_id", *FEATURES, *place).select("customer_id", segment.alias("segment"), *FEATURES)
