"""Array column expressions that run in near-linear time, even on very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentrec.functions.lists import let


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to and including ``limit``. The result always includes 1."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda array: F.aggregate(powers_of_two(F.size(array)), array, scan_step),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def gaps(spans: Column, length: Column) -> Column:
    """Return the ``(start, end)`` intervals from 0 to ``length`` that are not covered by any span.

    Spans must be sorted by start and may overlap. The first and last gaps are included even when empty.
    """
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    candidate_gaps = F.zip_with(starts, F.array_append(spans["start"], length), _span)
    return F.filter(
        candidate_gaps,
        lambda gap, i: (i == 0) | (i == F.size(spans)) | (gap["start"] < gap["end"]),
    )


def spans_between(intervals: Column) -> Column:
    """Return the spans between consecutive intervals.

    Applied to the output of :func:`gaps`, this yields the original spans with overlapping and adjacent ones merged.
    """
    num_spans = F.size(intervals) - 1
    return F.zip_with(
        F.slice(intervals["end"], 1, num_spans),
        F.slice(intervals["start"], 2, num_spans),
        _span,
    )
