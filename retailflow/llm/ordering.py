"""Order a whole table without one task seeing all of it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges that a table is cut into, at most.
MOST = 1 << 14


def range_of(df: DataFrame, key: str, rows: int) -> Column:
    """Number of the key range that a row falls into; ranges follow the key's order and hold about `rows` rows.

    Equal keys share a range. The bounds are quantiles of an integer key; each row
    finds its range among them by bisection.
    """
    n = df.count()
    ranges = min(MOST, max(1, -(-n // rows)))
    bits = max(1, (ranges - 1).bit_length())
    shares = [i / ranges for i in range(1, ranges)]
    bounds = (df.agg(F.percentile_approx(F.col(key), shares, max(10_000, 20 * ranges))).head()[0] or []) if shares else []
    bounds = bounds + [2**63 - 1] * ((1 << bits) - len(bounds))
    found = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.element_at(found, at + step) <= F.coalesce(F.col(key), F.lit(-(2**63))), at + step).otherwise(at))
