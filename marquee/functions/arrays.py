"""Aggregate and array expressions with the document's null and ordering rules.

Document arrays hold distinct values sorted by code point with nulls last. Spark compares
strings by their UTF-8 bytes, which is code point order. Three traps are handled here:

* ``collect_set`` drops null values, but a missing genre or person must add one null
  element; wrapping the value in a struct keeps it (a struct holding null is not null);
* ``array_sort`` on structs places a struct with null fields first, so person objects use
  an explicit comparator that puts nulls last field by field;
* an aggregate over no matching rows gives ``[]`` where the document wants null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cmp_nulls_last(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() & b.isNull(), F.lit(0))
            .when(a.isNull(), F.lit(1))
            .when(b.isNull(), F.lit(-1))
            .when(a < b, F.lit(-1))
            .when(a > b, F.lit(1))
            .otherwise(F.lit(0)))


def _person_order(left: Column, right: Column) -> Column:
    by_id = _cmp_nulls_last(left["id"], right["id"])
    return F.when(by_id != 0, by_id).otherwise(_cmp_nulls_last(left["name"], right["name"]))


def sorted_distinct(value: Column, keep: Column | None = None) -> Column:
    """Aggregate: distinct values (a null counts as one value), sorted, nulls last.

    ``keep`` restricts the rows that contribute; rows failing it add nothing.
    """
    wrapped = F.struct(value.alias("v"))
    if keep is not None:
        wrapped = F.when(keep, wrapped)
    return F.array_sort(F.transform(F.collect_set(wrapped), lambda x: x["v"]))


def sorted_distinct_people(person_id: Column, name: Column, keep: Column | None = None) -> Column:
    """Aggregate: distinct ``{id, name}`` structs sorted by id then name, nulls last."""
    obj = F.struct(person_id.alias("id"), name.alias("name"))
    if keep is not None:
        obj = F.when(keep, obj)
    return F.array_sort(F.collect_set(obj), _person_order)


def null_if_empty(arr: Column) -> Column:
    """Null instead of an empty array."""
    return F.when(F.size(arr) > 0, arr)


def null_singleton(arr: Column) -> Column:
    """The array, or ``[null]`` when it is null (a film without genre links)."""
    return F.coalesce(arr, F.array(F.lit(None).cast("string")))


def sorted_ids(value: Column) -> Column:
    """Aggregate: distinct non-null values sorted by code point."""
    return F.array_sort(F.collect_set(value))
