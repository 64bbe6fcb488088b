"""Nested tables as flat ones that tools without nested types can read, linked by keys, and back again.

The schema alone decides what becomes a column and what a table, so new nested fields need no change here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StringType, StructType

PRESENT, COUNT = "is_present", "count"


def with_row_key(frame: DataFrame, name: str) -> DataFrame:
    """A frame read from files with a key for each row: its file and its place in it, the same whenever it is read."""
    return frame.select(F.concat_ws("-", F.md5("_metadata.file_path"), F.col("_metadata.row_index")).alias(name), "*")


def _parts(value: Column, kind: DataType, name: str) -> tuple[list[Column], dict[str, tuple[Column, DataType]]]:
    """Flat columns of a value, and the arrays in it by name."""
    if isinstance(kind, StructType):
        columns, arrays = [value.isNotNull().alias(f"{name}_{PRESENT}")], {}
        for field in kind:
            own, inner = _parts(value.getField(field.name), field.dataType, f"{name}_{field.name}")
            columns, arrays = columns + own, arrays | inner
        return columns, arrays
    if isinstance(kind, ArrayType):
        return [F.when(value.isNotNull(), F.size(value)).alias(f"{name}_{COUNT}")], {name: (value, kind.elementType)}
    return [value.alias(name)], {}


def flat_tables(frame: DataFrame, key: str, name: str) -> dict[str, DataFrame]:
    """The table ``name`` with one row per row of ``frame``, and one table for each array, at any depth.

    ``key`` is a unique column. A struct's fields become columns ``struct_field``, next to ``struct_is_present``, which is false
    for a null struct. An array becomes ``array_count``, null for a null array, and a table ``name_array`` with a row for each
    element: the parent's key as ``parent_key``, position from 1, a key of its own, and the element's fields. An element
    that isn't a struct is in the column ``value``.
    """
    tables, columns, arrays = {}, [F.col(key)], {}
    for field in frame.schema:
        if field.name != key:
            own, inner = _parts(F.col(f"`{field.name}`"), field.dataType, field.name)
            columns, arrays = columns + own, arrays | inner
    tables[name] = frame.select(*columns)
    for array, (value, element) in arrays.items():
        rows = frame.select(F.col(key).alias("parent_key"), F.posexplode(value).alias("_at", "_element"))
        fields = ([F.col("_element").getField(f.name).alias(f.name) for f in element] if isinstance(element, StructType)
                  else [F.col("_element").alias("value")])
        present = [F.col("_element").isNotNull().alias(f"element_{PRESENT}")] if isinstance(element, StructType) else []
        own = rows.select("parent_key", (F.col("_at") + 1).alias("position"), F.concat_ws(".", "parent_key", F.col("_at") + 1).alias("element_key"),
                          *present, *fields)
        tables |= flat_tables(own, "element_key", f"{name}_{array}")
    return tables


def _rebuilt(kind: DataType, name: str, arrays: dict[str, str]) -> Column:
    if isinstance(kind, StructType):
        fields = F.struct(*[_rebuilt(f.dataType, f"{name}_{f.name}", arrays).alias(f.name) for f in kind])
        return F.when(F.col(f"{name}_{PRESENT}"), fields)
    if isinstance(kind, ArrayType):
        empty = F.array().cast(kind)
        return F.when(F.col(f"{name}_{COUNT}").isNotNull(), F.coalesce(F.col(arrays[name]), empty))
    return F.col(name)


def _arrays(kind: DataType, name: str) -> dict[str, DataType]:
    if isinstance(kind, StructType):
        return {k: v for f in kind for k, v in _arrays(f.dataType, f"{name}_{f.name}").items()}
    return {name: kind.elementType} if isinstance(kind, ArrayType) else {}


def nested_rows(tables: dict[str, DataFrame], schema: StructType, key: str, name: str) -> DataFrame:
    """The rows that ``flat_tables`` took apart, with ``key`` and the columns of ``schema``."""
    whole, joined = tables[name], {}
    for field in schema:
        for array, element in _arrays(field.dataType, field.name).items():
            fields = StructType(element.fields) if isinstance(element, StructType) else StructType().add("value", element)
            rows = nested_rows(tables, _element_schema(element, fields), "element_key", f"{name}_{array}")
            value = (F.when(F.col(f"element_{PRESENT}"), F.struct(*[f.name for f in fields])) if isinstance(element, StructType)
                     else F.col("value"))
            joined[array] = f"_{array}_elements"
            lists = rows.groupBy("parent_key").agg(F.sort_array(F.collect_list(F.struct("position", value.alias("own")))).alias("_list")) \
                .select(F.col("parent_key").alias(key), F.col("_list.own").alias(joined[array]))
            whole = whole.join(lists, key, "left")
    return whole.select(key, *[_rebuilt(f.dataType, f.name, joined).alias(f.name) for f in schema])


def _element_schema(element: DataType, fields: StructType) -> StructType:
    head = StructType().add("parent_key", StringType()).add("position", IntegerType())
    return StructType([*(head.add(f"element_{PRESENT}", BooleanType()) if isinstance(element, StructType) else head), *fields])
