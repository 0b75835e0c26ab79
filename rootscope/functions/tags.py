"""Tag-set expressions.

A raw point carries its tags as an array of (key, value) structs in arbitrary order. Sorting
the array by key then value gives a canonical tag set that can be grouped and compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_tags(tags: Column | str = "tags") -> Column:
    """The tag set in key-then-value order, so equal sets compare equal."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.array_sort(col)


def tag_value(tags: Column, key: Column | str) -> Column:
    """Value of the first tag with this key in canonical order, null when absent."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return F.get(F.filter(tags, lambda t: t["key"] == key_col), 0)["value"]


def tag_set_label(tags: Column | str = "tags") -> Column:
    """'k1: v1, k2: v2' over the canonical tag set ('' when there are no tags)."""
    return F.concat_ws(", ", F.transform(
        canonical_tags(tags),
        lambda t: F.concat(F.coalesce(t["key"], F.lit("")), F.lit(": "),
                           F.coalesce(t["value"], F.lit("")))))


def declared_values(tags: Column, tag_keys: Column) -> Column:
    """Values of the declared tag keys, in declared order; a missing tag gives ''."""
    return F.transform(tag_keys, lambda k: F.coalesce(tag_value(tags, k), F.lit("")))


def series_key(values: Column) -> Column:
    """Compact JSON array of tag values, the string form of a series within its metric."""
    return F.to_json(values)


def declared_label(tag_keys: Column, values: Column) -> Column:
    """'k1: v1, k2: v2' over declared keys and their values, in declared order."""
    return F.concat_ws(", ", F.zip_with(
        tag_keys, values, lambda k, v: F.concat(k, F.lit(": "), v)))
