"""Builders for small input tables. All listings, pages and addresses are synthetic."""

import datetime
import json
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep import schema
from doorstep.sources.stores import create_small_df

HEADER = ",".join(field.csv_header for field in schema.FIELDS)
VALID_FIELDS = {
    "postal_code": "1000",
    "price": 100.0,
    "bedrooms": 2,
    "area": 50.0,
    "id": 1,
}


def crawl_night(day: int) -> datetime.date:
    """Return the crawl date for a day offset. Day 0 is a Monday."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=day)


def crawl_timestamp(seconds: float, day: int = 0) -> datetime.datetime:
    """Return the timestamp ``seconds`` after the given day's crawl starts at 23:00 UTC."""
    start = datetime.datetime.combine(crawl_night(day), datetime.time(23), datetime.UTC)
    return start + datetime.timedelta(seconds=seconds)


def table(spark: SparkSession, table_schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. The first column defaults to the row number, others to null."""
    key_col, *other_cols = StructType.fromDDL(table_schema).names
    tuples = [
        (row.get(key_col, i), *map(row.get, other_cols))
        for i, row in enumerate(rows, start=1)
    ]
    return create_small_df(spark, tuples, table_schema)


def make_record(day: int = 0, at: float = 0, **fields) -> dict:
    """Build a valid stored record, with optional overrides in ``fields``."""
    return {
        "ingest_date": crawl_night(day),
        "scraped_at": crawl_timestamp(at, day),
        **VALID_FIELDS,
        **fields,
    }


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schema.RECORD_SCHEMA, list(rows))


def make_listing_url(listing_id: int, category: str = "house") -> str:
    return f"https://www.homes.example/en/classified/{category}/for-sale/{listing_id}"


def page_with_script(script: str, position: int = 11) -> str:
    leading_scripts = "<script>track();</script>" * position
    return f"<html>{leading_scripts}<script>{script}</script><script src='app.js'></script></html>"


def page_with_json(payload: object, position: int = 11) -> str:
    """Build a listing page that embeds ``payload`` as JSON. Strings are embedded verbatim."""
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    return page_with_script(f"\n  window.classified = {text};\n", position)


def listing_json(listing_id: int = 1, price: float = 100) -> dict:
    details = {
        "location": {"postalCode": "1000"},
        "bedroomCount": 2,
        "netHabitableSurface": 50,
    }
    return {"id": listing_id, "price": {"mainValue": price}, "property": details}


def make_fetch(
    listing_id: int = 1, day: int = 0, at: float = 0, category: str = "house", **columns
) -> dict:
    """Build a successful listing page fetch, with optional overrides in ``columns``."""
    return {
        "crawl_date": crawl_night(day),
        "category": category,
        "url": make_listing_url(listing_id, category),
        "fetched_at": crawl_timestamp(at, day),
        "status": 200,
        "html": page_with_json(listing_json(listing_id)),
        **columns,
    }


def listing_pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schema.LISTING_PAGE_SCHEMA, list(rows))


def search(
    *listing_ids: int, day: int = 0, at: float = 0, category: str = "house", **columns
) -> dict:
    """Build a fetch of a search page that links to the given listings."""
    html = "".join(
        f'<a href="{make_listing_url(listing_id, category)}">home</a>'
        for listing_id in listing_ids
    )
    return (
        make_fetch(0, day, at, category, page_number=1, url="search", html=html)
        | columns
    )


def search_pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schema.SEARCH_PAGE_SCHEMA, list(rows))


def make_csv_line(**overrides: object) -> str:
    """Build a valid CSV line, with optional ``overrides``. Values are not quoted or escaped."""
    values = VALID_FIELDS | overrides
    return ",".join(str(values.get(name, "")) for name in schema.FIELD_NAMES)


def make_lines_df(
    spark: SparkSession,
    *lines: str | None,
    day: int = 0,
    start_line: int = 1,
    category: str = "house",
) -> DataFrame:
    rows = [
        (category, i, crawl_night(day), line)
        for i, line in enumerate(lines, start=start_line)
    ]
    return create_small_df(spark, rows, f"category string, {schema.CSV_LINE_SCHEMA}")


def make_market_records(num_records: int, seed: int = 1) -> list[dict]:
    """Generate valid records priced by area and subtype, with a few edge cases mixed in."""
    rng = random.Random(seed)
    price_per_sqm = {"VILLA": 4_000, "COTTAGE": 2_500, "villa": 1_000, None: 2_000}

    def make_listing(index: int) -> dict:
        subtype = rng.choice(list(price_per_sqm))
        area = float(rng.randrange(40, 300))
        price = float(round(area * price_per_sqm[subtype] * rng.uniform(0.95, 1.05)))
        return make_record(
            index % 28, id=index // 2, subtype=subtype, area=area, price=price
        )

    edge_cases = [
        {"id": None},
        {"id": -7},
        {"postal_code": "10-00"},
        {"postal_code": "0795"},
        {"price": -1.0},
        {"area": 0.0},
        {"kitchen": "é" * 500},
        {"type_of_sale": 'A,"B"'},
    ]
    return [
        make_listing(i) | (edge_cases[i] if i < len(edge_cases) else {})
        for i in range(num_records)
    ]
