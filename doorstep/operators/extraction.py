"""Extract typed records from fetched listing pages, entirely in the JVM and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.errors import UsageError
from doorstep.functions import json_values
from doorstep.functions.html import script_texts
from doorstep.functions.payload import data_script_index, extract_script_payload
from doorstep.operators.columns import compute_once, cast_fields
from doorstep.schema import FIELDS
from doorstep.session import DUPLICATE_JSON_KEYS_SETTING

# The site puts a listing's data in the twelfth script of its page.
DATA_SCRIPT_INDEX = 11

OK = "ok"
INCOMPLETE = "incomplete"
FETCH_FAILURES = ("exception", "http_error")
PARSE_FAILURES = ("no_script", "bad_json", INCOMPLETE)


def is_fetch_successful() -> Column:
    """Check whether a fetch returned HTTP 200."""
    return F.col("status") == 200


def extract_script_payloads(
    pages: DataFrame, script_index: int = DATA_SCRIPT_INDEX
) -> DataFrame:
    """Return the script count and data script payload for each successful fetch."""
    scripts = pages.where(is_fetch_successful()).select(
        "page_id", script_texts("html").alias("scripts")
    )
    return scripts.select(
        "page_id",
        F.coalesce(F.array_size("scripts"), F.lit(0)).alias("script_count"),
        extract_script_payload(F.get("scripts", script_index)).alias("payload"),
    )


def parse_pages(pages: DataFrame, script_index: int = DATA_SCRIPT_INDEX) -> DataFrame:
    """Add each page's ``payload``, parsed ``document`` and ``outcome``.

    The outcome is the first failure encountered, or 'ok'. Malformed pages never raise. JSON that
    exceeds Spark's parser limits (about 1,000 nesting levels or digits in a number) is 'bad_json'.
    """
    script = F.get(
        script_texts(F.when(is_fetch_successful(), F.col("html"))), script_index
    )
    outcome = (
        F.when(F.isnull("status"), "exception")
        .when(~is_fetch_successful(), "http_error")
        .when(F.isnull("payload"), "no_script")
        .when(F.isnull("document"), "bad_json")
        .when(~_has_property_key(), INCOMPLETE)
        .otherwise(OK)
    )
    return _parse_script(pages, script).withColumn("outcome", outcome)


def extract_listing_fields(parsed_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the 20 listing fields, which are null without a document."""
    raw_exprs = [
        f"{json_values.value_sql(field, 'string')} AS {field.name}" for field in FIELDS
    ]
    text_exprs = [
        f"{json_values.stated_text_sql(field)} AS {field.name}" for field in FIELDS
    ]
    return cast_fields(
        parsed_pages.selectExpr("*", *raw_exprs).selectExpr(*extra_columns, *text_exprs)
    )


def get_valid_pages(
    pages: DataFrame, script_index: int = DATA_SCRIPT_INDEX
) -> DataFrame:
    """Return the parsed pages whose outcome is 'ok'."""
    return parse_pages(pages, script_index).where(F.col("outcome") == OK)


def extract_listings(
    pages: DataFrame, script_index: int = DATA_SCRIPT_INDEX
) -> DataFrame:
    """Extract one record per valid page, without deduplicating repeated fetches."""
    return extract_listing_fields(
        get_valid_pages(pages, script_index), "page_id", "crawl_date", "category"
    )


def recover_shifted_listings(
    pages: DataFrame, script_index: int = DATA_SCRIPT_INDEX
) -> DataFrame:
    """Recover records from pages that failed only because the data script is at another index."""
    scripts = pages.where(is_fetch_successful()).select(
        "page_id", script_texts("html").alias("scripts")
    )
    indexed = compute_once(scripts, "script_index", data_script_index(F.col("scripts")))
    shifted = indexed.where(~F.col("script_index").isin(-1, script_index))
    failed = _parse_script(shifted, F.get("scripts", script_index)).where(
        ~_has_property_key()
    )
    recovered = _parse_script(failed, F.get("scripts", "script_index")).where(
        _has_property_key()
    )
    return extract_listing_fields(recovered, "page_id", "script_index")


def _parse_script(pages: DataFrame, script: Column) -> DataFrame:
    """Add ``payload``, and ``document`` where the payload is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with its own hash as a sentinel. If the second element is that hash, the
    payload has no trailing content.
    """
    if pages.sparkSession.conf.get(DUPLICATE_JSON_KEYS_SETTING).lower() != "true":
        raise UsageError(
            f"Set {DUPLICATE_JSON_KEYS_SETTING}, or pages with a repeated key would be lost."
        )
    wrapped = F.expr(
        "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    )
    document = F.expr(
        """IF(try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(payload),
              try_variant_get(sealed, '$[0]', 'variant'), NULL)"""
    )
    payloads = compute_once(pages, "payload", extract_script_payload(script))
    return compute_once(
        payloads.withColumn("sealed", wrapped), "document", document
    ).drop("sealed")


def _has_property_key() -> Column:
    """Check whether the document has a ``property`` key. A JSON null counts as present."""
    return F.try_variant_get("document", "$.property", "variant").isNotNull()
