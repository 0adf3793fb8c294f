"""Regular-expression matches with their places, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that a running total copies at once, so that long arrays take no quadratic time.
CHUNK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def in_chunks(values: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` elements; an empty one gives none."""
    starts = lambda array: F.filter(F.sequence(F.lit(0), F.size(array), F.lit(CHUNK)), lambda i: i < F.size(array))
    return let(values, lambda array: F.transform(starts(array), lambda i: F.slice(array, i + 1, CHUNK)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array, all up to it combined; ``combine`` is associative, like a sum, with 0 neutral."""

    def scan(array: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x)))
        return F.aggregate(array, F.array().cast("array<int>"), add)

    def joined(chunks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), scan(F.transform(chunks, lambda c: F.element_at(c, -1))))
        return let(before, lambda b: F.flatten(F.transform(chunks, lambda c, i: F.transform(c, lambda x: combine(b[i], x)))))

    return let(F.transform(in_chunks(values), scan), joined)


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches, leftmost first: array of ``start, end, value``.

    Places count code points from 0, the end is exclusive.  The text between
    matches tells how far each one is from the last.  ``pattern`` must not
    match the empty string.
    """
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, m: F.length(gap) + F.length(m))
        ends = running(steps, lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")))

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)).otherwise(none)
