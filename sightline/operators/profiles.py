"""What the values of text columns allow: types, and how much is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import parse


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column of a table of texts: column_name, inferred_type, n_filled, n_missing, n_numeric.

    Values are trimmed first. NULL, empty text and ``NaN`` are missing. A column is
    ``bigint`` when every filled value is a whole number of 64 bits, else ``double``
    when every one is a decimal number or an infinity, else ``string``, as it is
    with nothing filled. All counts come from one pass that adds up within tasks
    first, so a single odd value decides, wherever it stands.
    """
    counts = []
    for column in rows.columns:
        text = F.trim(f"`{column}`")
        filled = text.isNotNull() & ~text.isin("", "NaN")
        whole = text.rlike(parse.INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
        numeric = parse.decimal(text).isNotNull() | text.rlike("^[+-]?Infinity$")
        counts.append(F.struct(
            F.lit(column).alias("column_name"), F.count_if(filled).alias("n_filled"), F.count_if(~filled).alias("n_missing"),
            F.count_if(filled & numeric).alias("n_numeric"), F.count_if(filled & whole).alias("n_whole")))
    every = F.col("n_filled") > 0
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts")).select(
        "column_name",
        F.when(every & (F.col("n_whole") == F.col("n_filled")), "bigint")
        .when(every & (F.col("n_numeric") == F.col("n_filled")), "double").otherwise("string").alias("inferred_type"),
        "n_filled", "n_missing", "n_numeric")
