"""Listing field definitions and table schemas."""

from typing import NamedTuple


class Field(NamedTuple):
    """A listing field's column name, data type, path in the page JSON and CSV header."""

    name: str
    dtype: str
    json_path: str
    csv_header: str


# The 20 listing fields, in CSV order.
FIELDS = (
    Field("postal_code", "string", "property.location.postalCode", "Postcode"),
    Field("type", "string", "property.type", "Type"),
    Field("subtype", "string", "property.subtype", "Subtype"),
    Field("price", "double", "price.mainValue", "Price"),
    Field("bedrooms", "bigint", "property.bedroomCount", "Bedrooms"),
    Field("area", "double", "property.netHabitableSurface", "Area"),
    Field("kitchen", "string", "property.kitchen.type", "Kitchen"),
    Field("fireplace", "boolean", "property.fireplaceExists", "Fireplace"),
    Field("frontages", "double", "property.building.facadeCount", "Frontages"),
    Field("garden", "boolean", "property.hasGarden", "Garden"),
    Field("garden_surface", "double", "property.gardenSurface", "Garden_surface"),
    Field("terrace", "boolean", "property.hasTerrace", "Terrace"),
    Field("terrace_surface", "double", "property.terraceSurface", "Terrace_Surface"),
    Field("furnished", "boolean", "transaction.sale.isFurnished", "Furnished"),
    Field("type_of_sale", "string", "transaction.subtype", "Type_of_sale"),
    Field(
        "state_of_building",
        "string",
        "property.building.condition",
        "State_of_building",
    ),
    Field("swimmingpool", "boolean", "property.hasSwimmingPool", "Swimmingpool"),
    Field("id", "bigint", "id", "ID LISTING"),
    Field(
        "cadastral_income",
        "double",
        "transaction.sale.cadastralIncome",
        "Cadastral_income",
    ),
    Field("plot_surface", "double", "property.land.surface", "Plot_surface"),
)

FIELD_NAMES = [field.name for field in FIELDS]
BOOLEAN_FIELDS = [field.name for field in FIELDS if field.dtype == "boolean"]
CATEGORY_FIELDS = ["type", "subtype", "kitchen", "type_of_sale", "state_of_building"]

# The sections of the site that are crawled.
CRAWL_CATEGORIES = ("house", "apartment")

# Placeholder for missing categorical values in reports and model features.
UNKNOWN = "Unknown"

LISTING_SCHEMA = ", ".join(f"{field.name} {field.dtype}" for field in FIELDS)
LISTING_TEXT_SCHEMA = ", ".join(f"{name} string" for name in FIELD_NAMES)
RECORD_SCHEMA = (
    f"record_id bigint, ingest_date date, scraped_at timestamp, {LISTING_SCHEMA}"
)
CSV_LINE_SCHEMA = "line_id bigint, ingest_date date, line string"
WEB_PAGE_SCHEMA = "page_id bigint, url string, html string"
LISTING_PAGE_SCHEMA = (
    "page_id bigint, crawl_date date, category string, url string, "
    "fetched_at timestamp, status int, html string"
)
SEARCH_PAGE_SCHEMA = (
    "page_id bigint, crawl_date date, category string, page_number int, url string, "
    "fetched_at timestamp, status int, html string"
)
