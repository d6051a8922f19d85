"""Access to extracted entities, whatever the lake's entity column looks like.

With the declared schema ``entities`` is a map from name to ``{S, L}``.  A lake read
with an inferred schema has a struct instead, and a field is absent when no line
ever carried it.  The helpers here build the right expression for either shape and
report a missing path instead of failing at analysis time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingEntityPath(ValueError):
    """The lake's schema has no list-valued path for a needed entity."""


def _list_path_exists(entity_type: T.DataType) -> bool:
    if not isinstance(entity_type, T.StructType) or "L" not in entity_type.fieldNames():
        return False
    items = entity_type["L"].dataType
    return (
        isinstance(items, T.ArrayType)
        and isinstance(items.elementType, T.StructType)
        and "S" in items.elementType.fieldNames()
    )


def has_list_path(df: DataFrame, name: str, column: str = "entities") -> bool:
    """Whether ``column.<name>.L[*].S`` exists in ``df``'s schema."""
    if column not in df.columns:
        return False
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.MapType):
        return _list_path_exists(dtype.valueType)
    if isinstance(dtype, T.StructType):
        return name in dtype.fieldNames() and _list_path_exists(dtype[name].dataType)
    return False


def require_list_path(df: DataFrame, name: str, column: str = "entities") -> None:
    """Raise :class:`MissingEntityPath` naming the path when it is absent."""
    if not has_list_path(df, name, column):
        raise MissingEntityPath(f"lake schema lacks the path {column}.{name}.L[0].S")


def entity(df: DataFrame, name: str, column: str = "entities") -> Column:
    """The ``{S, L}`` value of entity ``name`` (null when absent)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.MapType):
        return F.try_element_at(F.col(column), F.lit(name))
    return F.col(column).getField(name)


def first_item(df: DataFrame, name: str, column: str = "entities") -> Column:
    """First element of the entity's list (null when absent, scalar-only or empty)."""
    if not has_list_path(df, name, column):
        return F.lit(None).cast(T.StructType([T.StructField("S", T.StringType())]))
    return F.get(entity(df, name, column).getField("L"), 0)


def first_token(df: DataFrame, name: str, column: str = "entities") -> Column:
    """Text of the entity's first list element; only the first element counts."""
    return first_item(df, name, column).getField("S")


def entity_text(entities: Column, name: str) -> Column:
    """An entity of a map as one string: list items joined by spaces, a scalar as is,
    an absent entity as the empty string."""
    value = F.try_element_at(entities, F.lit(name))
    return F.coalesce(
        F.array_join(F.transform(value.getField("L"), lambda item: item.getField("S")), " "),
        value.getField("S"),
        F.lit(""),
    )


def canonical_entities(entities: Column) -> Column:
    """JSON text of a map with its entries sorted by key, so equal maps compare equal."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(entities))))
