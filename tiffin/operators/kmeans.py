"""k-means (Lloyd's algorithm) run to an exact fixed point.

Points stay distributed; only the k centres (a bounded, parameter-sized list)
travel to the driver and back into the plan as literals, so assignment needs
no join.  Iteration stops when no point changes zone between two consecutive
centre sets, i.e. every centre is the mean of its points and every point sits
in a zone with a nearest centre.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nearest(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Index of the nearest centre (ties to the lower index).

    The centres enter the plan as one array constant (JSON text the optimizer
    folds into a literal), so the generated code is the same in every
    iteration and is compiled once, whatever the centre values are."""
    cent = F.from_json(F.lit(json.dumps([[float(a), float(b)] for a, b in centres])), "array<array<double>>")
    dists = F.transform(
        cent, lambda c, i: F.struct(((x - c[0]) * (x - c[0]) + (y - c[1]) * (y - c[1])).alias("d"), i.alias("z"))
    )
    return F.array_min(dists).getField("z")


def _initial_centres(points: DataFrame, x: str, y: str, k: int, seed: int) -> list[tuple[float, float]]:
    # k distinct locations picked by a seeded hash order: deterministic,
    # spread over the data, and distinct so no zone starts empty.
    locs = points.select(x, y).distinct()
    first = locs.orderBy(F.xxhash64(F.lit(seed), x, y), x, y).limit(k).collect()
    return [(float(r[x]), float(r[y])) for r in first]


def lloyd(points: DataFrame, x: str, y: str, k: int, seed: int = 7, max_iter: int = 10_000) -> tuple[DataFrame, list]:
    """Cluster (x, y) points into k zones; returns (points with ``zone``,
    centres).

    Each iteration is one aggregate pass: it assigns points to the current
    centres, sums them per zone for the next centres, and counts points whose
    zone differs from their zone under the previous centres.  When none moved,
    the new centres are the means of an unchanged assignment, i.e. a fixed
    point.  An empty zone is re-seeded with the point farthest from its
    centre, so every zone keeps a point when there are k distinct locations.
    """
    pts = points.cache()
    centres = _initial_centres(pts, x, y, k, seed)
    if not centres:
        return pts.withColumn("zone", F.lit(None).cast("int")), []
    previous = None
    for _ in range(max_iter):
        zone = _nearest(centres, F.col(x), F.col(y))
        assigned = pts.withColumn("zone", zone)
        moved_expr = (
            F.sum((_nearest(previous, F.col(x), F.col(y)) != F.col("zone")).cast("long"))
            if previous is not None
            else F.count(F.lit(1))
        )
        stats = {
            r["zone"]: r
            for r in assigned.groupBy("zone")
            .agg(F.avg(x).alias("cx"), F.avg(y).alias("cy"), moved_expr.alias("moved"))
            .collect()
        }
        moved = sum(r["moved"] for r in stats.values())
        new_centres = [
            (float(stats[i]["cx"]), float(stats[i]["cy"])) if i in stats else c for i, c in enumerate(centres)
        ]
        empty = [i for i in range(len(centres)) if i not in stats]
        if empty:
            cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("zone") + 1)
            cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("zone") + 1)
            far = (
                assigned.withColumn("d", (F.col(x) - cx) ** 2 + (F.col(y) - cy) ** 2)
                .groupBy(x, y)
                .agg(F.max("d").alias("d"))
                .orderBy(F.desc("d"), x, y)
                .limit(len(empty) + len(centres))
                .collect()
            )
            used = set(new_centres)
            for i in empty:
                for r in far:
                    cand = (float(r[x]), float(r[y]))
                    if cand not in used:
                        new_centres[i] = cand
                        used.add(cand)
                        break
        if not empty and moved == 0:
            return assigned, new_centres
        previous, centres = centres, new_centres
    raise RuntimeError(f"k-means did not converge in {max_iter} iterations")
