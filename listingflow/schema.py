"""Shared column groups and the declared schema of every input table."""

PAGE_KEY = ("crawl_id", "page_no")
CARD_POSITION_KEY = (*PAGE_KEY, "card_pos")
CRAWL_KEY = ("crawl_id", "source")
LISTING_KEY = ("source", "listing_url")

SPEC_COLUMNS = ("screen_size", "processor", "ram", "storage", "gpu")

# Columns collected for each card; all are strings.
RAW_COLUMNS = (
    "name",
    "price",
    "rating",
    "reviews_count",
    *SPEC_COLUMNS,
    "url",
    "image",
    "source",
)

# Input columns for cleaning. The optional columns may be missing.
INPUT_COLUMNS = (*RAW_COLUMNS, "brand", "model_name")
OPTIONAL_COLUMNS = ("model_name", "url", "image")

# Columns of the published catalogue, in output order.
CATALOGUE_COLUMNS = (
    "name",
    "brand",
    "model_name",
    "source",
    "price",
    "rating",
    "reviews_count",
    "screen_size",
    "processor",
    "processor_detail",
    "ram",
    "storage",
    "gpu",
    "gpu_detail",
    "url",
    "image",
)

# Deduplication key: offers that match on these columns after normalisation are the same laptop.
CONFIGURATION_PARTS = ("brand", "processor", "ram", "storage")
CONFIGURATION_KEY = tuple(f"{part}_key" for part in CONFIGURATION_PARTS)

NOT_SPECIFIED = "Not Specified"

CARD_FIELDS = (
    "listing_id",
    "name",
    "price",
    "price_whole",
    "price_fraction",
    "rating",
    "reviews_count",
    "url",
    "image",
)


def string_columns_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL fragment that declares each column as a string."""
    return ", ".join(f"{name} string" for name in columns)


_NUMERIC_TYPES = {
    "price": "double",
    "rating": "double",
    "reviews_count": "bigint",
    "screen_size": "double",
}
CATALOGUE_SCHEMA = ", ".join(
    f"{name} {_NUMERIC_TYPES.get(name, 'string')}" for name in CATALOGUE_COLUMNS
)

TABLE_SCHEMAS = {
    "sites": "source string, base_url string, page_suffix string",
    "brand_names": "spelling string, brand string",
    "crawls": (
        "crawl_id bigint, source string, base_url string, max_pages int, capture string, "
        "started_at timestamp"
    ),
    "listing_pages": (
        "crawl_id bigint, source string, page_no int, url string, html string, "
        "fetched_at timestamp, stored_at timestamp"
    ),
    "cards": (
        f"crawl_id bigint, source string, page_no int, card_pos int, {string_columns_ddl(CARD_FIELDS)}, "
        "fetched_at timestamp, stored_at timestamp"
    ),
    "seen_keys": "source string, card_key string, first_seen_at timestamp, last_seen_at timestamp",
    "listing_files": "file_id bigint, file_name string, content string, stored_at timestamp",
    "raw_listings": (
        f"row_id bigint, {string_columns_ddl(INPUT_COLUMNS)}, scraped_at timestamp, stored_at timestamp"
    ),
    "match_labels": "pair_id bigint, left_row_id bigint, right_row_id bigint, same_product boolean",
    "laptop_labels": "row_id bigint, is_laptop boolean",
}
