"""Reproducible random draws derived from hashes, for resampling.

Sampling with replacement at fraction one gives every row a Poisson(1)
number of copies, independently of the other rows. Drawing that number
from a hash of (seed, row key) makes the result depend only on the seed and
the data, not on partitioning or task order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def hash_uniform(*cols: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


# More copies of a row than this have a chance below the resolution of a double.
MOST_COPIES = 30


def poisson_cdf(mean: float = 1.0, upto: int = MOST_COPIES) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(K <= k) for k = 0..upto."""
    out, term, total = [], math.exp(-mean), 0.0
    for k in range(upto + 1):
        if k > 0:
            term *= mean / k
        total += term
        out.append(total)
    return out


def poisson1_count(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF."""
    expr = F.lit(MOST_COPIES + 1)
    for k, p in reversed(list(enumerate(poisson_cdf(1.0)))):
        expr = F.when(u < F.lit(p), F.lit(k)).otherwise(expr)
    return expr.cast("int")


# Counter-based draws for numpy inside tasks: uniforms from a 64-bit mix of
# (cell key, replicate, attempt), turned into Poisson(m) counts. Any single
# weight can be recomputed on its own, in any task.

_C1 = 0xBF58476D1CE4E5B9
_C2 = 0x94D049BB133111EB
_GOLDEN = 0x9E3779B97F4A7C15

# Counts of up to this many rows are drawn from a table each, larger ones by rejection.
TABLE_ROWS = 128


def _mix64(x):
    """The splitmix64 finaliser on an array of uint64."""
    import numpy as np

    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(_C1)
        x = x ^ (x >> np.uint64(27))
        x = x * np.uint64(_C2)
        return x ^ (x >> np.uint64(31))


def _uniforms(keys, replicates, attempt: int):
    """Uniforms in [0, 1) from arrays of keys and replicates that broadcast together."""
    import numpy as np

    with np.errstate(over="ignore"):
        turn = _mix64(replicates * np.uint64(_GOLDEN) + np.uint64(_GOLDEN) + np.uint64(attempt * _C2 % 2**64))
        h = _mix64(keys ^ turn)
    return (h >> np.uint64(11)).astype(np.float64) * (1.0 / 2.0**53)


def _log_poisson(k, mean):
    """log P(K = k) for whole k >= 0: exact factorials for small k, then Stirling's
    series, written so that large counts do not cancel."""
    import numpy as np

    table = np.array([math.lgamma(i + 1.0) for i in range(16)])
    x = np.maximum(k, 16.0)
    tail = 0.5 * np.log(2 * math.pi * x) + (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    large = (x - mean) - x * np.log1p((x - mean) / mean) - tail
    small = k * np.log(mean) - mean - table[np.clip(k, 0, 15).astype(np.int64)]
    return np.where(k < 16, small, large)


def _poisson_by_rejection(keys, means, replicates):
    """One Poisson draw for each (key, mean, replicate), all means being 10 or more.

    Transformed rejection (Hoermann, 1993): a ratio of uniforms proposes a count
    from a hat that covers the Poisson law closely, and a second uniform accepts
    it with the ratio of law to hat. Memory depends on the number of draws alone,
    never on the means.
    """
    import numpy as np

    out = np.empty(len(keys), dtype=np.int64)
    left, attempt = np.arange(len(keys)), 1
    while len(left):
        mean, key, replicate = means[left], keys[left], replicates[left]
        u = _uniforms(key, replicate, attempt) - 0.5
        v = _uniforms(key, replicate, attempt + 1)
        attempt += 2
        b = 0.931 + 2.53 * np.sqrt(mean)
        a = -0.059 + 0.02483 * b
        near = 0.5 - np.abs(u)
        with np.errstate(divide="ignore", invalid="ignore"):
            k = np.floor((2 * a / near + b) * u + mean + 0.43)
            hat = np.log(v * (1.1239 + 1.1328 / (b - 3.4)) / (a / (near * near) + b))
            taken = (k >= 0) & (near > 0) & (hat <= _log_poisson(k, mean))
        out[left[taken]] = k[taken].astype(np.int64)
        left = left[~taken]
    return out


def poisson_weights(keys, counts, replicates):
    """Poisson(count) weights for every (row, replicate), rows named by 64-bit ``keys``."""
    import numpy as np

    counts = np.asarray(counts).astype(np.int64)
    keys = np.asarray(keys).astype(np.int64).view(np.uint64)
    replicates = np.asarray(replicates).astype(np.uint64)
    out = np.empty((len(keys), len(replicates)), dtype=np.int64)
    for m in np.unique(counts[counts <= TABLE_ROWS]):
        rows = np.flatnonzero(counts == m)
        table = np.array(poisson_cdf(float(m), int(m + 12 * math.sqrt(m) + 18)))
        out[rows] = np.searchsorted(table[:-1], _uniforms(keys[rows, None], replicates[None, :], 0), side="right")
    rows = np.flatnonzero(counts > TABLE_ROWS)
    if len(rows):
        draws = _poisson_by_rejection(np.repeat(keys[rows], len(replicates)),
                                      np.repeat(counts[rows].astype(np.float64), len(replicates)),
                                      np.tile(replicates, len(rows)))
        out[rows] = draws.reshape(len(rows), -1)
    return out
