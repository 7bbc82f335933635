"""CLI commands for the jobs. Each reads from input paths and writes to an output path.

A command's parameters become its command-line options.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep import schema
from doorstep.jobs import category_files, cleaning, crawling, ledger, loading, training
from doorstep.jobs.nightly import run_night
from doorstep.operators import cleaning as cleaning_rules
from doorstep.operators import csv_records, profiling
from doorstep.operators.extraction import DATA_SCRIPT_INDEX
from doorstep.operators.links import SEARCH_URL, seed_pages
from doorstep.plans.catalogue import QUERIES
from doorstep.pricing import evaluation, storage, validation
from doorstep.pricing.encoding import CategoryEncodings
from doorstep.pricing.model import Boosting
from doorstep.scratch import materialize
from doorstep.sources import catalog, tables
from doorstep.sources.csv_files import read_csv_text
from doorstep.sources.stores import overwrite_table, create_small_df
from doorstep.streaming import link_fetches
from doorstep.streaming import pages as page_streams
from doorstep.streaming import records as record_streams
from doorstep.streaming.arrivals import read_arrivals

COMMANDS: dict[str, Callable[..., None]] = {}

Nights = Sequence[datetime.date]


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command under its hyphenated name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def seeds(
    spark: SparkSession, output: str, last_page: int = 1, url_format: str = SEARCH_URL
) -> None:
    """Write the search page seed URLs for crawling both categories."""
    rows = [(category, last_page) for category in schema.CRAWL_CATEGORIES]
    page_limits_df = create_small_df(spark, rows, "category string, last_page int")
    overwrite_table(seed_pages(page_limits_df, url_format), output)


@command
def crawl(
    spark: SparkSession,
    search_pages: str,
    listing_pages: str,
    output: str,
    categories: Sequence[str] = schema.CRAWL_CATEGORIES,
    nights: Nights = (),
    script_index: int = DATA_SCRIPT_INDEX,
) -> None:
    """Load nightly crawl results into each category's record store and failure log."""
    page_dfs = _read_page_tables(spark, search_pages, listing_pages, nights)
    crawling.crawl(*page_dfs, output, categories, script_index)


@command
def append_crawl(
    spark: SparkSession,
    search_pages: str,
    listing_pages: str,
    category: str,
    output: str,
    nights: Nights = (),
    script_index: int = DATA_SCRIPT_INDEX,
) -> None:
    """Append one category's nightly crawl results to its CSV directory."""
    page_dfs = _read_page_tables(spark, search_pages, listing_pages, nights)
    crawling.append_crawl(*page_dfs, category, output, script_index)


@command
def crawl_to_csv(
    spark: SparkSession,
    search_pages: str,
    listing_pages: str,
    output: str,
    nights: Nights = (),
    script_index: int = DATA_SCRIPT_INDEX,
) -> None:
    """Overwrite the house, apartment and combined CSVs with the crawled records."""
    page_dfs = _read_page_tables(spark, search_pages, listing_pages, nights)
    crawling.crawl_to_csv(*page_dfs, output, script_index)


@command
def load_crawl(
    spark: SparkSession, search_pages: str, listing_pages: str, output: str
) -> None:
    """Load crawl dates missing from the ledger into a deduplicated record store."""
    ledger.load_crawl(*_read_page_tables(spark, search_pages, listing_pages), output)


@command
def import_file(
    spark: SparkSession, csv: str, output: str, night: datetime.date
) -> None:
    """Load new lines from an append-only category CSV file into its line table."""
    category_files.import_file(spark, csv, output, night)


@command
def combine(spark: SparkSession, houses: str, apartments: str, output: str) -> None:
    """Write the records of both category files as one CSV, and quarantine malformed lines."""
    category_files.combine_lines(
        _read_category_lines(spark, houses, apartments), output
    )


@command
def load_table(
    spark: SparkSession, houses: str, apartments: str, table: str, output: str
) -> None:
    """Append the typed records of both category files to a catalog table."""
    category_files.load_table(
        _read_category_lines(spark, houses, apartments), table, output
    )


@command
def preview(spark: SparkSession, table: str, key: str | None = None) -> None:
    """Show the first five rows of a catalog table."""
    catalog.preview(spark, table, key).show(truncate=False)


@command
def append_new(spark: SparkSession, houses: str, apartments: str, output: str) -> None:
    """Append records from the category files that are not already in the store."""
    loading.append_new(
        csv_records.typed_records(_read_category_lines(spark, houses, apartments)),
        output,
    )


@command
def reload_nights(
    spark: SparkSession, houses: str, apartments: str, output: str
) -> None:
    """Overwrite the store's partitions for the dates present in the category files."""
    loading.load_nights(
        csv_records.typed_records(_read_category_lines(spark, houses, apartments)),
        output,
    )


@command
def merge_current(spark: SparkSession, records: str, output: str) -> None:
    """Upsert new records from the store into the table of each listing's latest state."""
    loading.merge_current(tables.read_records(spark, records), output)


@command
def clean(spark: SparkSession, records: str, output: str) -> None:
    """Overwrite the clean table with valid records from the store."""
    cleaning.clean_store(tables.read_listings(spark, records), output)


@command
def clean_pages(spark: SparkSession, listing_pages: str, output: str) -> None:
    """Overwrite the clean table with valid listings from the stored pages."""
    cleaning.clean_pages(tables.read_listing_pages(spark, listing_pages), output)


@command
def clean_files(spark: SparkSession, houses: str, apartments: str, output: str) -> None:
    """Overwrite the cleaned CSV with valid records from the category files."""
    cleaning.clean_files(_read_category_lines(spark, houses, apartments), output)


@command
def clean_export(spark: SparkSession, export: str, output: str) -> None:
    """Overwrite the cleaned CSV with valid rows from a Parquet export."""
    cleaning.clean_export(tables.read_export(spark, export), output)


@command
def clean_csv(
    spark: SparkSession,
    csv: str,
    output: str,
    strict: bool = False,
    multiline: bool = False,
    postcode_required: bool = False,
) -> None:
    """Overwrite the cleaned CSV with valid rows from a CSV export."""
    raw_df = read_csv_text(spark, csv, multiline)
    cleaning.clean_text_export(raw_df, output, strict, postcode_required)


@command
def train(
    spark: SparkSession,
    records: str,
    model: str,
    rounds: int = Boosting.rounds,
    output: str | None = None,
) -> None:
    """Train, evaluate and save the price model; write test predictions if an output is given."""
    records_df = tables.read_listings(spark, records)
    result = training.train_on_records(records_df, model, Boosting(rounds=rounds))
    if output:
        overwrite_table(result.predictions.where("split = 'test'"), output)


@command
def train_csv(
    spark: SparkSession,
    csv: str,
    model: str,
    rounds: int = Boosting.rounds,
    multiline: bool = False,
) -> None:
    """Train, evaluate and save the price model using a cleaned CSV."""
    training.train_on_csv(
        read_csv_text(spark, csv, multiline), model, Boosting(rounds=rounds)
    )


@command
def cross_validate(
    spark: SparkSession, records: str, output: str, rounds: int = Boosting.rounds
) -> None:
    """Run five-fold cross-validation and write the model's error on held-out listings."""
    settings = Boosting(rounds=rounds)
    overwrite_table(
        validation.cross_validate(
            _read_clean_listings(spark, records), settings=settings
        ),
        output,
    )


@command
def tune(
    spark: SparkSession,
    records: str,
    model: str,
    output: str,
    rounds: int = Boosting.rounds,
) -> None:
    """Tune tree depth and learning rate, then save the best model and a comparison report."""
    best_model, report_df = validation.tune(
        _read_clean_listings(spark, records), settings=Boosting(rounds=rounds)
    )
    storage.save_model(best_model, model)
    overwrite_table(report_df, output)


@command
def backtest(
    spark: SparkSession, records: str, output: str, rounds: int = Boosting.rounds
) -> None:
    """Backtest weekly retraining over the last three weeks and write the error metrics."""
    records_df = tables.read_records(spark, records)
    overwrite_table(
        validation.backtest_last_weeks(records_df, Boosting(rounds=rounds)), output
    )


@command
def monitor(spark: SparkSession, records: str, model: str, output: str) -> None:
    """Write the saved model's error metrics for each date in a store."""
    records_df = tables.read_validated_parquet(
        spark, records, loading.NIGHTLY_STORE_SCHEMA
    )
    overwrite_table(
        evaluation.nightly_errors(storage.load_model(spark, model), records_df), output
    )


@command
def learn_encodings(spark: SparkSession, records: str, output: str) -> None:
    """Fit category encodings on a store's clean listings and save them."""
    storage.save_encodings(
        CategoryEncodings.learn(_read_clean_listings(spark, records)), output
    )


@command
def encode(spark: SparkSession, records: str, encodings: str, output: str) -> None:
    """Fill missing values, apply saved category encodings and write the records."""
    filled_df = cleaning_rules.fill_missing_values(tables.read_listings(spark, records))
    overwrite_table(storage.load_encodings(spark, encodings).apply(filled_df), output)


@command
def count_listings(spark: SparkSession, records: str, output: str) -> None:
    """Add a sketch of listing ids per date to a store, and show approximate distinct counts."""
    records_df = tables.read_validated_parquet(
        spark, records, loading.NIGHTLY_STORE_SCHEMA
    )
    estimates_df = profiling.estimate_distinct_listings_by_period(
        loading.sketch_nights(records_df, output)
    )
    estimates_df.orderBy("row_count", ascending=False).show(truncate=False)


@command
def score(spark: SparkSession, records: str, model: str, output: str) -> None:
    """Predict prices for stored listings that have no price."""
    unpriced_df = cleaning_rules.get_unpriced_records(
        tables.read_listings(spark, records)
    )
    overwrite_table(storage.load_model(spark, model).predict(unpriced_df), output)


@command
def nightly(
    spark: SparkSession,
    data: str,
    output: str,
    nights: Nights = (),
    rounds: int = Boosting.rounds,
    script_index: int = DATA_SCRIPT_INDEX,
    pages_only: bool = False,
) -> None:
    """Crawl both categories, combine and clean the records, and train the price model."""
    folder = tables.DataFolder(spark, data)
    settings = Boosting(rounds=rounds)
    run_night(
        folder,
        output,
        nights,
        settings,
        script_index=script_index,
        pages_only=pages_only,
    )


@command
def stream_ingest(spark: SparkSession, records: str, output: str) -> None:
    """Ingest and deduplicate records from newly arrived files."""
    record_streams.ingest(read_arrivals(spark, records, schema.RECORD_SCHEMA), output)


@command
def stream_prices(spark: SparkSession, records: str, output: str) -> None:
    """Update each listing's first, last, lowest and highest price from newly arrived records."""
    record_streams.track_prices(
        read_arrivals(spark, records, schema.RECORD_SCHEMA), output
    )


@command
def stream_clean(
    spark: SparkSession, houses: str, apartments: str, output: str
) -> None:
    """Update the clean table from newly arrived lines of the category files."""
    lines_df = tables.union_labelled(
        "category",
        house=read_arrivals(spark, houses, schema.CSV_LINE_SCHEMA),
        apartment=read_arrivals(spark, apartments, schema.CSV_LINE_SCHEMA),
    )
    record_streams.clean_lines(lines_df, output)


@command
def stream_extract(spark: SparkSession, listing_pages: str, output: str) -> None:
    """Parse newly arrived pages into the record table, routing failures to the failure log."""
    page_streams.extract(_read_page_stream(spark, listing_pages), output)


@command
def stream_health(spark: SparkSession, listing_pages: str, output: str) -> None:
    """Update the crawl's outcome counts and alerts from newly arrived pages."""
    page_streams.watch_health(_read_page_stream(spark, listing_pages), output)


@command
def stream_links(
    spark: SparkSession, search_pages: str, listing_pages: str, output: str
) -> None:
    """Update link-to-fetch matches from newly arrived search and listing pages."""
    search_pages_df = read_arrivals(spark, search_pages, schema.SEARCH_PAGE_SCHEMA)
    link_fetches.match_fetches(
        search_pages_df, _read_page_stream(spark, listing_pages), output
    )


@command
def stream_score(
    spark: SparkSession, listing_pages: str, model: str, output: str
) -> None:
    """Predict prices for listings on newly arrived pages using the saved model."""
    price_model = storage.load_model(spark, model)
    page_streams.value_listings(
        _read_page_stream(spark, listing_pages), price_model, output
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory, and write its result or show the first rows."""
    result_df = QUERIES[name](spark, data)
    if output:
        overwrite_table(result_df, output)
    else:
        result_df.show(truncate=False)


def _read_page_tables(
    spark: SparkSession, search_pages: str, listing_pages: str, nights: Nights = ()
) -> tuple[DataFrame, DataFrame]:
    return (
        tables.filter_by_crawl_dates(
            tables.read_search_pages(spark, search_pages), nights
        ),
        tables.filter_by_crawl_dates(
            tables.read_listing_pages(spark, listing_pages), nights
        ),
    )


def _read_clean_listings(spark: SparkSession, records: str) -> DataFrame:
    return materialize(
        cleaning_rules.clean(tables.read_listings(spark, records), "record_id")
    )


def _read_category_lines(
    spark: SparkSession, houses: str, apartments: str
) -> DataFrame:
    return tables.read_category_lines(spark, house=houses, apartment=apartments)


def _read_page_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_arrivals(spark, input_dir, schema.LISTING_PAGE_SCHEMA)
