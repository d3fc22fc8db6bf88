"""Current rows of the versioned people and product extracts.

Customers and sellers arrive as change extracts (one row per person each time an
extract saw a change, re-run extracts repeating rows); products as versioned
documents.  The current row is a ``max_by`` aggregate per key, which combines
map-side before its single shuffle, so a person or product with very many versions
costs no more than one with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_COLUMNS = (
    "id", "first_name", "last_name", "age", "email", "country", "postal_code", "region",
    "pet_type", "pet_name", "pet_breed", "created_at", "extracted_at",
)

PRODUCT_FIELDS = (
    "title", "description", "amount", "brand", "material", "color", "price",
    "supplier_id", "supplier_name", "supplier_contact", "supplier_country",
)

OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def person_rows(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customers and sellers as one table with a role column and the union of fields."""
    c = customers.select(
        F.lit("customer").alias("role"), "id", "first_name", "last_name", F.col("age").cast("int").alias("age"),
        "email", "country", "postal_code", F.lit(None).cast("string").alias("region"),
        "pet_type", "pet_name", "pet_breed", "created_at", "extracted_at",
    )
    s = sellers.select(
        F.lit("seller").alias("role"), "id", "first_name", "last_name", F.lit(None).cast("int").alias("age"),
        "email", "country", "postal_code", "region",
        F.lit(None).cast("string").alias("pet_type"), F.lit(None).cast("string").alias("pet_name"),
        F.lit(None).cast("string").alias("pet_breed"), "created_at", "extracted_at",
    )
    return c.unionByName(s)


def latest_person_versions(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per (role, id): the row of the newest extract, unchanged, and the
    number of distinct extracts that saw the person."""
    rows = person_rows(customers, sellers)
    payload = F.struct(*[F.col(c) for c in PERSON_COLUMNS if c != "id"])
    return (
        rows.groupBy("role", "id")
        .agg(F.max_by(payload, F.col("extracted_at")).alias("_p"),
             F.count_distinct("extracted_at").alias("versions"))
        .select("role", "id", "_p.*", "versions")
    )




def normalized_products(products: DataFrame) -> DataFrame:
    """Product rows with lower-cased ids; malformed ids are dropped."""
    return products.where(F.col("_id").rlike(OBJECT_ID_PATTERN)).withColumn("_raw_id", F.col("_id")) \
        .withColumn("_id", F.lower(F.col("_id")))


def current_products(products: DataFrame) -> DataFrame:
    """The catalog as it stands: per lower-cased id the highest version, ties broken
    by the later write and then the greater original id."""
    rows = normalized_products(products)
    payload = F.struct(*[F.col(c) for c in PRODUCT_FIELDS + ("details", "created_at", "version")])
    order = F.struct("version", "created_at", "_raw_id")
    return rows.groupBy("_id").agg(F.max_by(payload, order).alias("_p")).select("_id", "_p.*")


def latest_product_versions(products: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Per product and calendar month of writing (UTC), the highest version written in
    that month, as a month-partitioned store keeps versions."""
    from tillpoint.functions.codec import month_key, utc_wall_clock

    rows = normalized_products(products).withColumn(
        "created_month", month_key(utc_wall_clock(F.col("created_at"), session_tz))
    )
    payload = F.struct("version", "title", "price", "supplier_name")
    order = F.struct("version", "created_at", "_raw_id")
    return (
        rows.groupBy("_id", "created_month")
        .agg(F.max_by(payload, order).alias("_p"))
        .select("_id", "created_month", "_p.*")
    )


# The current catalog in plain SQL over a ``products`` table, for checking the jobs.
CURRENT_PRODUCTS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
    SELECT lower(_id) AS _id, title, description, amount, brand, material, color, price, supplier_id,
           supplier_name, supplier_contact, supplier_country, details, created_at, version,
           row_number() OVER (PARTITION BY lower(_id) ORDER BY version DESC, created_at DESC, _id DESC) AS rn
    FROM products
    WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')
) WHERE rn = 1
"""

# Highest version per product and UTC month of writing, in plain SQL.
LATEST_PRODUCT_VERSIONS_SQL = r"""
SELECT _id, created_month, version, title, price, supplier_name FROM (
    SELECT lower(_id) AS _id,
           CAST(year(created_at AT TIME ZONE 'UTC') * 100 + month(created_at AT TIME ZONE 'UTC') AS INTEGER)
               AS created_month,
           version, title, price, supplier_name,
           row_number() OVER (
               PARTITION BY lower(_id), year(created_at AT TIME ZONE 'UTC'), month(created_at AT TIME ZONE 'UTC')
               ORDER BY version DESC, created_at DESC, _id DESC) AS rn
    FROM products
    WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')
) WHERE rn = 1
"""
