"""Fixed schemas of every table the jobs read or write. Nothing is inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Stored products: one row per observation of a stored URL.
SHOP_PRODUCTS = StructType(_strings("id", "domain", "url"))

# Crawl stream: one row per product observation, in arrival order.
PRODUCT_DETAILS = StructType(
    _strings("domain", "productid", "producthandle", "createdat")
    + [StructField("ingested_at", TimestampNTZType(), True)]
)

# Recorded answers to URL probes; a missing row means the request was never answered.
PROBE_RESPONSES = StructType(
    _strings("request_url")
    + [StructField("status", IntegerType(), True), StructField("fetched_at", TimestampNTZType(), True)]
)

# Recorded sitemap fetches.
SITEMAP_DOCS = StructType(
    _strings("request_url")
    + [
        StructField("status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
    ]
)

# Product id -> URL mapping, with the run window as yyyy-MM-dd text.
URL_MAPPING = StructType(_strings("id", "url", "startdate", "enddate"))

CATALOG = StructType(_strings("id", "producthandle", "domain"))
CANDIDATES = StructType(_strings("domain", "url", "producthandle"))
FUZZY_MATCHES = StructType(_strings("id", "url"))

PROBE_VERDICTS = StructType(
    _strings("url", "domain")
    + [
        StructField("https_status", IntegerType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("is_broken", BooleanType(), True),
    ]
)

DOMAIN_VOTE = StructType(
    _strings("domain")
    + [
        StructField("n_sampled", LongType(), True),
        StructField("n_broken", LongType(), True),
        StructField("needs_fix", BooleanType(), True),
    ]
)

OBSERVATIONS = StructType(
    _strings("id", "domain", "productid", "producthandle")
    + [StructField("created_date", DateType(), True), StructField("ingested_at", TimestampNTZType(), True)]
)

TABLES = {
    "shop_products": SHOP_PRODUCTS,
    "product_details": PRODUCT_DETAILS,
    "probe_responses": PROBE_RESPONSES,
    "sitemap_docs": SITEMAP_DOCS,
    "url_mapping": URL_MAPPING,
}
