"""CSV sources and sinks.

Files have a header, commas, and double quotes around values that need them; a
quote within such a value is doubled. Backslashes are plain text, and spaces,
quotes and line breaks in a value survive writing and reading. Every value is
read as text; types are restored by column name afterwards, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.profiles import column_profile

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV files that share one header; every column is a string named by it.

    A value may hold line breaks, so one task reads a whole file.
    """
    return spark.read.options(**_FORMAT, multiLine=True, inferSchema=False).csv(path)


def read_csv_files(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as text from CSV files whose columns may stand in any order.

    Each file is bound by its own header; only headers are looked at to tell the
    files apart. Other columns are ignored. A file that lacks one of ``columns``
    raises an error that names both. Folders are searched with their sub-folders.
    """
    files = [row.path for row in spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(path).select("path").orderBy("path").toLocalIterator()]
    if not files:
        raise ValueError(f"no files in {path}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: tuple(read_csv_text(spark, file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        missing = [c for c in columns if c not in header]
        if missing:
            raise ValueError(f"{file} has no column {', '.join(missing)}")
        groups.setdefault(header, []).append(file)
    return reduce(DataFrame.union, [read_csv_text(spark, own).select(*columns) for own in groups.values()])


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV files with the type that all values of a column allow: bigint, double or string.

    Empty values are NULL; a number column keeps the text ``NaN`` as a NaN, which makes it double.
    """
    text = read_csv_text(spark, path)
    kinds = {r.column_name: r.inferred_type for r in column_profile(text).collect()}
    return text.select(*(
        F.col(f"`{c}`") if kinds[c] == "string" else F.trim(f"`{c}`").try_cast(kinds[c]).alias(c) for c in text.columns))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header and no index column.

    NULL and empty text are both written as nothing. ``single_file`` funnels all
    rows through one task; use it only for small tables that a person will open.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**_FORMAT).csv(path)


def write_csv_by(df: DataFrame, path: str, column: str) -> None:
    """Write one CSV sub-folder per value of ``column`` (``column=value/``), in one pass.

    Each task writes its own rows into the sub-folders of the values it holds,
    so a value with a huge share of the rows is still written by many tasks.
    """
    df.write.mode("errorifexists").options(**_FORMAT).partitionBy(column).csv(path)
