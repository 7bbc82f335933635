"""Corpus table readers and input normalization shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.steps import store
from doorstep.schema import WEB_PAGE_SCHEMA
from doorstep.sources.tables import read_validated_parquet, read_text_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory that stores each corpus table as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def documents(self) -> DataFrame:
        return read_text_table(self.spark, self._path("documents"), DOCUMENT_SCHEMA)

    def pages(self) -> DataFrame:
        return read_text_table(self.spark, self._path("pages"), WEB_PAGE_SCHEMA)

    def labels(self) -> DataFrame:
        return read_validated_parquet(self.spark, self._path("labels"), LABEL_SCHEMA)

    def benchmark(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self._path("benchmark"), BENCHMARK_SCHEMA
        )

    def conversations(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self._path("conversations"), CONVERSATION_SCHEMA
        )

    def embeddings(self) -> DataFrame:
        """Read the embeddings, preserving their stored precision."""
        return self.spark.read.parquet(self._path("embeddings")).select(
            "vec_id", "embedding"
        )

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``content_col`` for each key.

    Duplicate keys are rare, so an initial check for them shuffles only the key column.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if not non_null_df.groupBy(key).count().where("count > 1").count():
        return non_null_df
    row_struct = F.struct("*")
    grouped = non_null_df.select(key, row_struct.alias("row")).groupBy(key)
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    return store(grouped.agg(F.max_by("row", sort_key).alias("row")).select("row.*"))


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid conflicts with other columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
