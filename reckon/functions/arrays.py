"""Array helpers: padding, truncation, masks and one-hot targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(values: Column, length: int, pad=0, dtype: str = "bigint") -> Column:
    """Cut to ``length`` and fill with ``pad`` on the right."""
    cut = F.slice(values, 1, length)
    filler = F.array_repeat(F.lit(pad).cast(dtype), F.lit(length) - F.size(cut))
    return F.concat(cut, filler)


def pad_left(values: Column, length: int, pad=0, dtype: str = "int") -> Column:
    """Cut to the last ``length`` entries and fill with ``pad`` on the left."""
    n = F.size(values)
    cut = F.when(n > length, F.slice(values, n - F.lit(length - 1), length)).otherwise(values)
    filler = F.array_repeat(F.lit(pad).cast(dtype), F.lit(length) - F.size(cut))
    return F.concat(filler, cut)


def padding_mask(values: Column, pad=0) -> Column:
    """True exactly where the entry equals the padding id."""
    return F.transform(values, lambda v: v == F.lit(pad))


def one_hot_target(label: Column, classes: int, smoothing: float = 0.0) -> Column:
    """One-hot target of width ``classes``, smoothed as (1−ε)·y + ε/C."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(classes - 1)),
        lambda c: F.when(c == label, F.lit(1.0)).otherwise(F.lit(0.0)) * F.lit(1.0 - smoothing)
        + F.lit(smoothing / classes),
    )


def free_slot_offsets(excluded_sorted: Column) -> Column:
    """excluded[j] − j for distinct excluded indices in ascending order: the number of free
    indices below each excluded one (non-decreasing)."""
    return F.transform(excluded_sorted, lambda s, j: s - j)


def nth_free_index(offsets: Column, r: Column, steps: int = 32) -> Column:
    """The r-th (0-based) non-negative integer that is not excluded, given ``free_slot_offsets``.

    The answer is r plus the number of excluded indices with offset ≤ r, found
    by a binary search of ``steps`` halvings (enough for 2^32 excluded indices),
    so a draw costs O(log n) whatever the length of the excluded list. ``r``
    travels in the accumulator, so it is evaluated once rather than inlined into
    every step.
    """
    init = F.struct(F.lit(0).alias("lo"), F.size(offsets).alias("hi"), r.cast("bigint").alias("r"))

    def halve(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        ok = acc["lo"] < acc["hi"]
        below = F.element_at(offsets, mid + 1) <= acc["r"]
        return F.struct(F.when(ok & below, mid + 1).otherwise(acc["lo"]).alias("lo"),
                        F.when(ok & ~below, mid).otherwise(acc["hi"]).alias("hi"),
                        acc["r"].alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, halve, lambda acc: acc["r"] + acc["lo"])
