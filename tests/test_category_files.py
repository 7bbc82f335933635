"""Tests for reading and writing CSV. The truncated and malformed lines are synthetic."""

import random
import uuid
from pathlib import Path

import pytest
from doorstep.jobs import category_files
from doorstep.schema import FIELD_NAMES
from doorstep.session import session_setting
from doorstep.sources.csv_files import overwrite_csv
from tests import builders as make
from tests.support import assert_same_rows, collect_sorted_rows, collect_ordered_values


@pytest.fixture
def table_name() -> str:
    return f"listings_{uuid.uuid4().hex}"


def test_every_line_is_skipped_quarantined_or_returned_once(spark, out):
    valid_line = make.make_csv_line()
    skipped = [
        None,
        "",
        make.HEADER,
        '"Postcode","Type"',
        f'{make.HEADER},"{valid_line}',
    ]
    quarantined = [f"{valid_line},", valid_line + valid_line, '1000,"HOUSE']
    returned = [
        valid_line,
        valid_line,
        "Postcodes,x",
        "1000",
        "," * 19,
        make.make_csv_line(type='",,,"'),
    ]
    lines_df = make.make_lines_df(spark, *skipped, *quarantined, *returned)
    category_files.combine_lines(lines_df, out)
    combined_df = category_files.combine_lines(lines_df, out)
    assert collect_ordered_values(combined_df, "line_id", "line_id") == list(
        range(9, 15)
    )
    assert (
        collect_ordered_values(
            spark.read.parquet(f"{out}/quarantine"), "line_id", "line"
        )
        == quarantined
    )


def test_csv_round_trip_preserves_values(spark, out):
    texts = ["", " ", " a ", "a,b", '"', '\\"', "a\nb", "a\r\nb", "a\rb"]
    texts += ["#", "0795", "NA", "château"]
    rows = [
        make.make_record(postal_code=text, state_of_building=text)
        for text in [*texts, "Postcode"]
    ]
    rows += [
        {},
        make.make_record(
            price=1 / 3, area=1e22, id=2**63 - 1, garden=True, terrace=False
        ),
    ]
    listings_df = make.records(spark, *rows).select(FIELD_NAMES)
    assert_same_rows(overwrite_csv(listings_df, out), listings_df)


def test_written_csv_matches_category_file_format(spark, out):
    listings_df = make.records(
        spark, make.make_record(garden=True, terrace=False)
    ).select(FIELD_NAMES)
    overwrite_csv(listings_df, out)
    [csv_path] = Path(out).glob("*.csv")
    expected_line = make.make_csv_line(garden=True, terrace=False)
    assert csv_path.read_text().splitlines() == [make.HEADER, expected_line]


def test_importing_growing_file_appends_only_new_lines(spark, tmp_path, out):
    lines = [
        make.make_csv_line(id=listing_id) if listing_id % 7 else ""
        for listing_id in range(1, 301)
    ]
    csv_path = tmp_path / "house.csv"
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        for day, line_count in [(0, 200), (1, 300), (2, 300)]:
            csv_path.write_text("".join(f"{line}\n" for line in lines[:line_count]))
            category_files.import_file(spark, str(csv_path), out, make.crawl_night(day))
    expected = [
        (line_id, make.crawl_night(line_id > 200), line)
        for line_id, line in enumerate(lines, start=1)
    ]
    assert_same_rows(spark.read.parquet(out), expected)


def test_load_table_appends_only_new_lines(spark, out, table_name):
    lines = [
        make.HEADER,
        make.make_csv_line(price="?"),
        make.make_csv_line(),
        make.make_csv_line(),
    ]
    parse_error_counts = category_files.load_table(
        make.make_lines_df(spark, *lines[:3]), table_name, out
    )
    assert {name: count for name, count in parse_error_counts.items() if count} == {
        "price": 1
    }

    next_batch_df = make.make_lines_df(spark, *lines).union(
        make.make_lines_df(spark, *lines, day=1, category="apartment")
    )
    category_files.load_table(next_batch_df, table_name, out)
    assert not any(category_files.load_table(next_batch_df, table_name, out).values())
    assert collect_sorted_rows(spark.table(table_name), "category", "line_id") == [
        (category, line_id)
        for category in ("apartment", "house")
        for line_id in (2, 3, 4)
    ]


def test_load_table_registers_existing_data_missing_from_catalog(
    spark, out, table_name
):
    lines_df = make.make_lines_df(spark, make.make_csv_line())
    category_files.load_table(lines_df, table_name, out)
    category_files.load_table(lines_df, f"{table_name}_again", out)
    assert spark.table(f"{table_name}_again").count() == 1
