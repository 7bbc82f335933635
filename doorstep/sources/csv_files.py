"""Read and write listing tables as CSV, using the header names of the category files.

Each output is a folder of part files, each with a header line, so that the write is not limited
to a single task.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.errors import InputError
from doorstep.schema import FIELDS
from doorstep.sources import filesystem

# Fields may be enclosed in double quotes; embedded quotes are escaped by doubling.
DIALECT = {"quote": '"', "escape": '"'}

_HEADERS = {field.name: field.csv_header for field in FIELDS}
_CELL_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_OPTIONS = {**_CELL_OPTIONS, "header": True, "lineSep": "\n"}

# Values may contain line breaks, so files are not splittable. This limit keeps read tasks small.
_ROWS_PER_FILE = 1_000_000

# An unquoted empty field is always read as null. Spark also reads a quoted empty field as null
# unless nullValue is set to something else, so use a Unicode non-character as a sentinel.
_UNUSED_NULL_MARKER = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV at ``path``, writing booleans as True/False and nulls as empty fields."""
    filesystem.check_safe_to_overwrite(df.sparkSession, path)
    _build_csv_writer(df).csv(path, mode="overwrite")


def write_csv_partitions(df: DataFrame, path: str) -> None:
    """Write to a category CSV, overwriting only the ``ingest_date`` partitions in ``df``."""
    writer = _build_csv_writer(df.hint("rebalance", "ingest_date")).partitionBy(
        "ingest_date"
    )
    writer.option("partitionOverwriteMode", "dynamic").csv(path, mode="overwrite")


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write a line table as raw text to a new category CSV, partitioned by ``ingest_date``."""
    rebalanced_df = lines.select("ingest_date", "line").hint("rebalance", "ingest_date")
    rebalanced_df.write.partitionBy("ingest_date").text(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``.csv`` and ``.txt`` files at ``path`` into a line table.

    ``line_id`` is always null. ``ingest_date`` is parsed from the partition path, if present.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.{csv,txt}")
    text_df = reader.text(path, lineSep="\n")
    partition_date = F.regexp_extract(
        "_metadata.file_path", "/ingest_date=([0-9-]+)/", 1
    )
    return text_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        partition_date.try_cast("date").alias("ingest_date"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def to_csv_lines(listings: DataFrame, night: str) -> DataFrame:
    """Serialize typed listings to a line table, using column ``night`` as the ``ingest_date``."""
    cells = F.struct(
        *(F.expr(_format_cell_sql(field.name, field.dtype)) for field in FIELDS)
    )
    options = {name: str(value) for name, value in _CELL_OPTIONS.items()}
    return listings.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col(night).alias("ingest_date"),
        F.to_csv(cells, options).alias("line"),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv`` using the column names and types of ``schema``."""
    reader = spark.read.schema(schema).options(**_FILE_OPTIONS)
    return reader.csv(
        path, multiLine=True, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the listing fields of a CSV as strings, mapping its headers to column names.

    Columns may appear in any order, and missing columns are not added. The id column is the one
    whose header begins with the word ID, since exports append the site name to it.

    ``multiline`` allows line breaks in quoted values. It makes files unsplittable, so it suits
    folders of part files rather than one large file.
    """
    reader = spark.read.options(**DIALECT)
    df = reader.csv(path, header=True, enforceSchema=False, multiLine=multiline)
    column_mapping = {field.csv_header: field.name for field in FIELDS}
    column_mapping |= {
        header: "id" for header in df.columns if header.split(" ")[0] == "ID"
    }
    listing_cols = [
        column_mapping[header] for header in df.columns if header in column_mapping
    ]
    if not listing_cols:
        raise InputError(f"The first line of {path} names none of the listing fields.")
    return df.withColumnsRenamed(column_mapping).select(listing_cols)


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV at ``path`` with ``df`` and return a DataFrame that reads from it."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    cell_exprs = [
        f"{_format_cell_sql(name, dtype)} AS `{_HEADERS.get(name, name)}`"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*cell_exprs).write.options(
        **_FILE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )


def _format_cell_sql(name: str, dtype: str) -> str:
    if dtype == "boolean":
        return f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    return name
