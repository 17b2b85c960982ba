"""Keyed, repeatable sampling draws.

A row's draw is a number in [0, 1) computed from a seed and the row's key
columns with a 64-bit hash.  Keeping rows whose draw is below a fraction f
gives a Bernoulli sample that

* does not depend on partitioning or on reruns,
* keeps exact repeats of a key together, and
* is nested: the sample at a smaller fraction lies inside the one at a larger.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**53: the draw keeps the top 53 bits of the hash, which a double holds exactly.
_TWO_POW_53 = float(2 ** 53)


def keyed_draw(seed: int, *cols) -> Column:
    """Uniform number in [0, 1) from ``seed`` and the given key columns."""
    keys = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keep_in_sample(fraction: float, seed: int, *cols) -> Column:
    """Predicate of a keyed Bernoulli sample at ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return keyed_draw(seed, *cols) < F.lit(float(fraction))
