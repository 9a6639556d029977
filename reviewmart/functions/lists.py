"""Parsing of the catalog's nested lists: items are delimited by ``;``, and tags within an item by ``,``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ltrim,
    split,
    substring_index,
    transform,
)


def items(text: Column | str) -> Column:
    """Split a list into untrimmed items, keeping empty and duplicate items."""
    return split(text, ";")


def distinct_items(text: Column | str) -> Column:
    """Return the distinct non-empty items of a list."""
    return array_remove(array_distinct(items(text)), "")


def first_item(text: Column | str) -> Column:
    """Return the text before the first ``;``, which is the item that a playtime fact references."""
    return substring_index(text, ";", 1)


def split_tags(item: Column | str) -> Column:
    """Split an item into tags and trim leading spaces, keeping empty and duplicate tags."""
    return transform(split(item, ","), lambda tag: ltrim(tag))


def first_item_tags(text: Column | str) -> Column:
    """Return the distinct tags of a list's first item: a game's subgenres or subcategories."""
    return array_distinct(split_tags(first_item(text)))
