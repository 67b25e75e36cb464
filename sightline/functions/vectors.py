"""Conversions between ML vectors, arrays and scalar columns.

All are built-in expressions (``vector_to_array``, ``array_to_vector``,
``posexplode``), so no value passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_array(df: DataFrame, name: str) -> Column:
    """The column as ``array<double>``, whether it holds an ML vector or an array."""
    if isinstance(df.schema[name].dataType, T.ArrayType):
        return F.col(name)
    return vector_to_array(F.col(name))


def explode_coordinates(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of a vector or array column: ``*keep, pos, value``.

    ``pos`` is 0-based; an empty array gives no rows and a NULL element a row
    with a NULL value.
    """
    return df.select(*keep, F.posexplode(_as_array(df, name)).alias("pos", "value")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("value").cast("double").alias("value")
    )


def unpack(df: DataFrame, name: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Split a vector or array column into one named column per position.

    ``names[i]`` receives element i; a missing element is NULL.
    """
    arr = _as_array(df, name)
    return df.select(
        *keep, *(F.try_element_at(arr, F.lit(i + 1)).alias(n) for i, n in enumerate(names))
    )


def coordinates_as_text(name: str) -> Column:
    """An ``array<double>`` column rendered as ``array<string>``, element by element.

    The shortest decimal text that reads back as exactly the same double;
    NULL elements stay NULL.
    """
    return F.col(name).cast("array<string>")


def scalar_to_vector(c: Column | str) -> Column:
    """Wrap a double column as one-element ML vectors."""
    col = F.col(c) if isinstance(c, str) else c
    return array_to_vector(F.array(col.cast("double")))


def vector_to_scalar(c: Column | str, index: int = 0) -> Column:
    """Element ``index`` of an ML vector column as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return vector_to_array(col)[index]


def vector_to_strings(c: Column | str) -> Column:
    """An ML vector column rendered as ``array<string>``."""
    col = F.col(c) if isinstance(c, str) else c
    return vector_to_array(col).cast("array<string>")
