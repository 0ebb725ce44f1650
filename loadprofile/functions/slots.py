"""Expressions over the 48 half-hour slots of a reading row.

All are built-in Spark expressions, evaluated inside whole-stage code
generation; none runs Python per row.  NULL slots are missing readings and are
skipped by every statistic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadprofile.schemas import SLOTS


def _cols(slots):
    return [F.col(s) if isinstance(s, str) else s for s in slots]


def present_count(slots=SLOTS) -> Column:
    """Number of non-NULL slots."""
    return reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in _cols(slots)])


# Energy is summed in whole micro-kWh (1 mWh) as 64-bit integers, which is exact
# for metered values; totals are then independent of summation order, so equal
# totals stay equal on any partitioning and ranks are reproducible.  A group
# total above 9.2e12 kWh fails (ANSI overflow) instead of wrapping.
UNITS_PER_KWH = 1_000_000


def exact(c: Column) -> Column:
    """Energy in whole micro-kWh."""
    return F.round(c * UNITS_PER_KWH).cast("long")


def kwh(units: Column) -> Column:
    """Micro-kWh back to kWh, the double nearest the exact value."""
    return units / F.lit(float(UNITS_PER_KWH))


def _tree_sum(terms):
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def slot_sum(slots=SLOTS) -> Column:
    """Sum of the non-NULL slots of a row; NULL when every slot is NULL.

    Added in a fixed order, so the result is reproducible; sums across rows
    (``total``) round each row sum to whole micro-kWh, which removes the float
    rounding of this step for metered values.
    """
    cols = _cols(slots)
    return F.when(present_count(cols) > 0, _tree_sum([F.coalesce(c, F.lit(0.0)) for c in cols]))


def total(c) -> Column:
    """Aggregate: exact sum of the non-NULL values as a double; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return kwh(F.sum(exact(c)))


def mean(c) -> Column:
    """Aggregate: exact mean of the non-NULL values; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return kwh(F.sum(exact(c))) / F.count(c)


def all_null(slots=SLOTS) -> Column:
    return present_count(slots) == 0


def all_present(slots=SLOTS) -> Column:
    return present_count(slots) == len(slots)


def values(slots=SLOTS) -> Column:
    """The slots as an array, NULLs included, so position i is slot i."""
    return F.array(*_cols(slots))


def slot_max(slots=SLOTS) -> Column:
    """Largest non-NULL slot; NULL when all are NULL."""
    return F.greatest(*_cols(slots))


def slot_min(slots=SLOTS) -> Column:
    return F.least(*_cols(slots))


def slot_median(slots=SLOTS) -> Column:
    """Exact median of the non-NULL slots (middle pair averaged); NULL when all are NULL.

    ``array_sort`` puts NULLs last, so the present values are the first n.
    """
    s = F.array_sort(values(slots))
    n = present_count(slots)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def slot_mean(slots=SLOTS) -> Column:
    """Mean of the non-NULL slots in floating point (for spreads; totals use ``slot_sum``)."""
    cols = _cols(slots)
    n = present_count(cols)
    return F.when(n > 0, _tree_sum([F.coalesce(c, F.lit(0.0)) for c in cols]) / n)


def slot_std(mean: Column, n: Column, slots=SLOTS) -> Column:
    """Sample standard deviation of the non-NULL slots, given their mean and count; NULL below two values.

    Pass ``mean`` and ``n`` as columns computed in an earlier projection so the
    48-term mean is evaluated once per row.
    """
    ss = reduce(lambda a, b: a + b, [F.coalesce((c - mean) * (c - mean), F.lit(0.0)) for c in _cols(slots)])
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def peak_slot(slots=SLOTS) -> Column:
    """Index of the largest non-NULL slot, the smallest index on ties; NULL when all are NULL."""
    arr = values(slots)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def interpolated(slots=SLOTS) -> Column:
    """The slots with interior NULL gaps filled by straight-line interpolation.

    A NULL slot i with a reading at a < i and at b > i (nearest on each side)
    becomes v[a] + (v[b] - v[a]) * (i - a) / (b - a).  Leading and trailing
    NULLs stay NULL and readings are unchanged.  Returns an array of the slots.
    """
    n = len(slots)
    v = values(slots)
    idx = F.transform(v, lambda x, i: F.when(x.isNotNull(), i))
    def fill(x, i):
        a = F.array_max(F.slice(idx, F.lit(1), i))
        b = F.array_min(F.slice(idx, i + 2, F.lit(n)))
        va = F.element_at(v, a + 1)
        vb = F.element_at(v, b + 1)
        gap = F.when(a.isNotNull() & b.isNotNull(), va + (vb - va) * (i - a) / (b - a))
        return F.coalesce(x, gap)
    return F.transform(v, fill)
