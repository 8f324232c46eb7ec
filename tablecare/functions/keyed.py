"""Repeatable random draws keyed by a secret, a purpose tag and a row key.

``rand(seed)`` depends on how rows are split into partitions, so a recomputed
stage (after a lost executor, or in a second job) could draw differently from
the first.  Here every draw is a pure function of ``(secret, tag, key)``:

    u(tag, key) = first 52 bits of sha256(secret | tag | key) / 2**52

which lies in [0, 1), is the same on every run, partitioning and engine, and
can be recomputed by anyone holding the secret.  Keep the secret private:
with it the date shifts can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_bits(secret: str, tag: str, key) -> Column:
    """52 uniformly distributed bits as a non-negative long."""
    text = F.concat_ws("|", F.lit(secret), F.lit(tag), _col(key).cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")


def uniform(secret: str, tag: str, key) -> Column:
    """A uniform double in [0, 1)."""
    return keyed_bits(secret, tag, key) / F.lit(TWO_POW_52)


def draw_whole(secret: str, tag: str, key, lo, hi) -> Column:
    """A whole number drawn uniformly from ``lo`` to ``hi``, both included."""
    lo_c, hi_c = _col(lo), _col(hi)
    span = hi_c - lo_c + F.lit(1)
    return (lo_c + F.floor(uniform(secret, tag, key) * span)).cast("long")


def draw_index(secret: str, tag: str, key, n) -> Column:
    """A position from 1 to ``n`` drawn uniformly (``n`` may be a scalar subquery)."""
    return (F.floor(uniform(secret, tag, key) * _col(n)) + F.lit(1)).cast("long")


def fair_flag(secret: str, tag: str, key) -> Column:
    """0 or 1 with equal chance."""
    return F.when(uniform(secret, tag, key) >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))


def keyed_uuid(secret: str, tag: str, key) -> Column:
    """A version-4 UUID in lower-case hex whose random bits come from the keyed hash."""
    text = F.concat_ws("|", F.lit(secret), F.lit(tag), _col(key).cast("string"))
    h = F.sha2(text, 256)
    variant = F.lower(F.hex(
        F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
