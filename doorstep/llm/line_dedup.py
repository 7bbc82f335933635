"""Remove exact and near-duplicate lines across a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.corpus import deduplicate_by_key, select_texts
from doorstep.llm.edit_join import build_edit_distance_edges
from doorstep.llm.steps import store
from doorstep.operators.columns import compute_once
from doorstep.operators.components import find_connected_components
from doorstep.operators.skew import Lookup, join_lookups


def dedupe_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster, ordered by ``doc_id`` and line number.

    Clusters are the connected components of lines within ``max_edits`` character edits of each
    other, with no false negatives. Leading and trailing spaces are ignored. Lines shorter than
    ``min_chars`` can be similar by chance, so they only match exact duplicates and are always kept
    if blank. Exact duplicates are identified by a 64-bit hash.

    Returns one row per document with ``doc_id``, the remaining ``text`` and ``removed_lines``. Each
    removed line has its zero-based ``line_no`` and its cluster's ``kept_doc_id`` and
    ``kept_line_no``. Null and empty texts are unchanged, and long lines and texts are not
    truncated. Ids are handled by ``deduplicate_by_key``, other columns are ignored, and empty input
    gives an empty result.
    """
    deduped = _remove_duplicates_from_texts(
        documents.select("doc_id", "text"), max_edits, min_chars
    )
    return deduped.select("doc_id", "text", "removed_lines")


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines as in ``dedupe_lines``, preserving all other columns.

    A document is dropped if it had lines removed and only whitespace remains.
    """
    deduped = _remove_duplicates_from_texts(documents, max_edits, min_chars)
    filtered = deduped.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicates_from_texts(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return ``doc_id``, the original ``row``, the deduplicated ``text`` and ``removed_lines``."""
    documents = deduplicate_by_key(documents)
    duplicates = _find_duplicate_lines(select_texts(documents), max_edits, min_chars)
    annotated = (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(duplicates.hint("merge"), "doc_id", "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn(
            "lines", F.when(F.size("removed_lines") > 0, F.split("row.text", "\n"))
        )
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines.line_no"
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(deduped_text)
    return compute_once(annotated, "text", text)


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return ``removed_lines`` for each document with at least one line to remove."""
    is_long = F.length(F.substring("text", 1, min_chars)) == min_chars
    lines = (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .select("doc_id", "line_no", F.trim("line").alias("text"))
        .where(is_long | F.col("text").rlike(r"(?U)\S"))
        .withColumn("node", F.xxhash64("text"))
    )
    components = find_connected_components(
        build_edit_distance_edges(
            lines.where(is_long).select("node", "text"), max_edits
        )
    )
    lines_with_roots = join_lookups(store(lines.drop("text")), components)
    clustered_lines = store(
        lines_with_roots.select(
            "doc_id", "line_no", F.coalesce("root", "node").alias("class")
        )
    )

    first_occurrence = F.min(
        F.struct(
            F.col("doc_id").alias("kept_doc_id"), F.expr("line_no AS kept_line_no")
        )
    )
    clusters = clustered_lines.groupBy("class").agg(
        first_occurrence.alias("first"), F.count("*").alias("lines")
    )
    canonical_lines = Lookup.of(
        clusters.where("lines > 1").select("class", "first.*"), ["class"]
    )
    removed_lines = F.collect_list(F.struct("line_no", "kept_doc_id", "kept_line_no"))
    return store(
        join_lookups(clustered_lines, canonical_lines, how="inner")
        .where("doc_id != kept_doc_id OR line_no != kept_line_no")
        .groupBy("doc_id")
        .agg(F.sort_array(removed_lines).alias("removed_lines"))
    )
