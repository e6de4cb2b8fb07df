"""K-means whose groups don't depend on how the input is partitioned.

MLlib's k-means draws its seeds per partition and adds floating-point numbers in arrival order, so
the same rows can end in other groups on another cluster. Here the draws are hashes of the keys, and
coordinates are whole numbers, whose sums are exact in any order.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import checkpoint

NUM_INITIALIZATIONS = 48
# A start has settled once a pass lowers its sum of squared distances by less than this share.
CONVERGENCE_TOLERANCE = 1e-3

Centroids = list[list[float]]


def with_cluster_id(
    points: DataFrame, key: str, vector: str, groups: int, name: str
) -> DataFrame:
    """Add each point's group, from 0. ``vector`` is an array of whole numbers; ``key`` is unique.

    Many starts are drawn from all points, refined on all points until they settle, and ranked on
    all points. They share their passes, each of which is one aggregation to a row per centre.
    """
    points = checkpoint(
        points.withColumns({"_key": F.col(key), "_point": F.col(vector)})
    )
    if points.isEmpty():
        return points.drop("_key", "_point").withColumn(name, F.lit(0))
    best = _fit_centroids(points, _init_centroids(points, groups))
    grouped = _with_nearest_centroid(points, {0: best}).select(
        *points.columns, F.col("_group").alias(name)
    )
    return grouped.drop("_key", "_point")


def _with_nearest_centroid(
    points: DataFrame, starts: dict[int, Centroids]
) -> DataFrame:
    """Each point once per ``_start``, with its nearest ``_group`` and the squared ``_distance``."""
    listed = F.from_json(
        F.lit(
            json.dumps(
                [{"_start": start, "_centres": starts[start]} for start in starts]
            )
        ),
        "array<struct<_start: int, _centres: array<array<double>>>>",
    )
    dimensions = max(
        (len(centre) for centres in starts.values() for centre in centres), default=1
    )
    distance = " + ".join(
        f"pow(_point[{at}] - centre[{at}], 2)" for at in range(dimensions)
    )
    return (
        points.select("*", F.inline(listed))
        .withColumn("_distances", F.expr(f"transform(_centres, centre -> {distance})"))
        .withColumn("_distance", F.array_min("_distances"))
        .withColumn("_group", F.expr("int(array_position(_distances, _distance)) - 1"))
    )


def _init_centroids(points: DataFrame, groups: int) -> dict[int, Centroids]:
    """K-means++ (Arthur and Vassilvitskii, 2007): a point's chance follows its squared distance.

    The point with the shortest exponential wait, at that rate, is such a draw.
    """
    starts: dict[int, Centroids] = {start: [] for start in range(NUM_INITIALIZATIONS)}
    for group in range(groups):
        lot = F.shiftrightunsigned(F.xxhash64("_key", "_start", F.lit(group)), 12) + 1
        haste = F.coalesce("_distance", F.lit(1)) / -F.log(lot / (2**52 + 2))
        drawn = F.max(F.struct(haste, "_point"))["_point"]
        for start, point in (
            _with_nearest_centroid(points, starts)
            .groupBy("_start")
            .agg(drawn)
            .collect()
        ):
            starts[start].append(point)
    return starts


def _fit_centroids(points: DataFrame, starts: dict[int, Centroids]) -> Centroids:
    """The centres of the start that ends best. One that attracts no point stays where it is."""
    means = ", ".join(
        f"sum(_point[{at}]) / count(*)" for at in range(len(starts[0][0]))
    )
    spreads, moving = dict.fromkeys(starts, math.inf), starts
    while moving:
        found = dict.fromkeys(moving, 0)
        centres = (
            _with_nearest_centroid(points, moving)
            .groupBy("_start", "_group")
            .agg(
                F.expr(f"array({means})"),
                F.sum(F.col("_distance").cast("decimal(28,0)")),
            )
        )
        for start, group, mean, spread in centres.collect():
            starts[start][group] = mean
            found[start] += int(spread)
        moving = {
            one: starts[one]
            for one in moving
            if found[one] < (1 - CONVERGENCE_TOLERANCE) * spreads[one]
        }
        spreads |= found
    return starts[min(spreads, key=spreads.get)]
