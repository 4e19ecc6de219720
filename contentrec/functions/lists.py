"""Expressions over the short lists that a single row holds."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    An expression that is mentioned inside a list lambda is otherwise evaluated again for every
    element, which turns linear work on a long document into quadratic work.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(record: Column) -> Column:
    """The fields of an expensive struct as columns, computed once per row.

    A later filter on a plainly selected field would get its own copy of the whole expression.
    """
    return F.inline(F.array(record))


def empty_if_null(values: Column | str) -> Column:
    """The list, or an empty one in place of null."""
    return F.coalesce(values, F.array())


def sorted_distinct(values: Column | str) -> Column:
    """The distinct non-null entries in ascending order; empty for a null list."""
    return F.sort_array(F.array_distinct(F.array_compact(empty_if_null(values))))


def join_non_null(values: Column | str, separator: str = ";") -> Column:
    """The non-null entries as one string; empty for a null list."""
    return F.concat_ws(separator, values)


def drop_first(values: Column, count: int) -> Column:
    """The list without its first ``count`` entries."""
    return F.slice(values, count + 1, F.array_size(values))


def last_per_key(entries: Column, key: str) -> Column:
    """Of the structs that share the field ``key``, the last; in ascending order of that field."""
    numbered = F.transform(
        entries,
        lambda entry, at: F.struct(
            entry[key].alias("key"), at.alias("at"), entry.alias("entry")
        ),
    )

    def ends_of_runs(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: ~item["key"].eqNullSafe(F.get(ordered, at + 1)["key"]),
        )

    return let(F.sort_array(numbered), ends_of_runs)["entry"]


def array_literal(values: Sequence, entry_type: str) -> Column:
    """A list as one constant of the plan, however many entries it has."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{entry_type}>")


def binary_search(ascending: Sequence, entry_type: str, value: Column) -> Column:
    """Where, from 0, a sorted constant list has the value, by binary search; null if nowhere."""
    entries = array_literal(ascending, entry_type)
    strides = array_literal(
        [2**power for power in reversed(range(len(ascending).bit_length()))], "int"
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda at, stride: F.when(
            F.get(entries, at + stride) <= value, at + stride
        ).otherwise(at),
        lambda at: F.when(F.get(entries, at) == value, at),
    )
