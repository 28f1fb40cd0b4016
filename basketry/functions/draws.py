"""Reproducible random draws as column expressions.

Every value is a hash of (seed, field name, row id), so it depends only on
the row, never on how rows are split into partitions or in which order
tasks run. ``F.rand(seed)`` would change with the partition count.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.columns import as_column

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def draw_bits(seed: int, field: str, *row_id: Column | str) -> Column:
    """A uniform non-negative 63-bit integer for (seed, field, row id)."""
    hashed = F.xxhash64(F.lit(seed), F.lit(field), *[as_column(c) for c in row_id])
    return hashed.bitwiseAND(F.lit(_POSITIVE))


def uniform_index(seed: int, field: str, row_id: Column | str, n: Column | int) -> Column:
    """A uniform integer in 0..n-1 (n a positive count)."""
    return F.pmod(draw_bits(seed, field, row_id), F.lit(n) if isinstance(n, int) else n)


def uniform_int(seed: int, field: str, row_id: Column | str, low: int, high: int) -> Column:
    """A uniform integer in low..high, both inclusive."""
    return (F.lit(low) + uniform_index(seed, field, row_id, high - low + 1)).cast("int")


def uniform_unit(seed: int, field: str, row_id: Column | str) -> Column:
    """A uniform double in [0, 1)."""
    return F.shiftright(draw_bits(seed, field, row_id), 10).cast("double") / float(2**53)


def uniform_price(seed: int, field: str, row_id: Column | str, low: str, high: str) -> Column:
    """A uniform amount in whole cents between two decimal strings, inclusive."""
    low_cents = round(float(low) * 100)
    high_cents = round(float(high) * 100)
    cents = F.lit(low_cents) + uniform_index(seed, field, row_id, high_cents - low_cents + 1)
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def uniform_date(seed: int, field: str, row_id: Column | str, start: Column, end: Column) -> Column:
    """A uniform date between two date columns, both inclusive (start if end is earlier)."""
    span = F.greatest(F.datediff(end, start), F.lit(0)) + 1
    return F.date_add(start, uniform_index(seed, field, row_id, span).cast("int"))


def choice(seed: int, field: str, row_id: Column | str, values: list) -> Column:
    """One of ``values``, uniformly."""
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, (uniform_index(seed, field, row_id, len(values)) + 1).cast("int"))


def date_literal(value: datetime.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")
