"""Column expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clip(c: ColumnOrName, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi] as a double, keeping NULL as NULL; no bounds (no rows had any) change nothing.

    ``least``/``greatest`` would turn NULL into a bound, so ``when`` is used.
    """
    x = col(c).cast("double")
    if lo is None or hi is None:
        return x
    return F.when(x < F.lit(lo), F.lit(float(lo))).when(x > F.lit(hi), F.lit(float(hi))).otherwise(x)


def safe_ratio(num: ColumnOrName, den: ColumnOrName, zero: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``zero`` when the denominator is 0 or NULL."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(zero))


def seeded_hash(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """A non-negative 63-bit hash of the row key, salted by seed and purpose.

    It orders rows the same way whatever the partitioning, so samples and
    splits drawn by it are repeatable.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 1)


def unit_uniform(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """A value in (0, 1) from 53 bits of the salted hash; repeatable per row."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def gaussian(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """A standard normal draw per row by the Box-Muller transform of two hashes."""
    u1 = unit_uniform(seed, purpose + "#u1", *keys)
    u2 = unit_uniform(seed, purpose + "#u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def long_rows(wide, rows: list[dict[str, Column]]):
    """Turn one pass over ``wide`` into several output rows.

    Each dict maps output column names to expressions over ``wide``; all dicts
    must produce the same names and types.  The rows come from one ``explode``
    of an array of structs, so ``wide`` is evaluated once.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in r.items()]) for r in rows]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
