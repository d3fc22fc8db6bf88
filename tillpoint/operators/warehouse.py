"""Warehouse load: one sales fact and twelve dimension tables.

Sources are the current sales (log replay), the current people and the current
product catalog, whose documents reach sales through the map from document id to
the integer product id.  No warehouse column is null: a missing value becomes the
type default ('' for text, 0 for numbers, 1970-01-01 for dates).

Stores and categories have no id of their own.  They get surrogate ids from a
stored map of natural key to id, which a reload extends and never renumbers.  A
new key's id is a 63-bit hash of the key, so ids can be assigned on every
executor without a global numbering pass; a key whose hash is taken draws again
with a salt.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.codec import money

STORE_KEY = ("store_name", "store_location", "store_city", "store_country")
EPOCH = dt.date(1970, 1, 1)

# Column types of the thirteen warehouse tables.
WAREHOUSE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "fact_sales": [("sale_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
                   ("seller_id", "bigint"), ("store_id", "bigint"), ("supplier_id", "bigint"),
                   ("sale_date", "date"), ("product_quantity", "bigint"), ("total_amount", "decimal(10,2)")],
    "dim_customer": [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                     ("age", "smallint")],
    "customer_contact_info": [("customer_id", "bigint"), ("customer_email", "string"),
                              ("customer_country", "string"), ("customer_postal_code", "string")],
    "customer_pet_info": [("customer_id", "bigint"), ("pet_type", "string"), ("pet_name", "string"),
                          ("pet_breed", "string")],
    "dim_seller": [("seller_id", "bigint"), ("seller_first_name", "string"), ("seller_last_name", "string")],
    "seller_contact_info": [("seller_id", "bigint"), ("seller_email", "string"), ("seller_country", "string"),
                            ("seller_postal_code", "string")],
    "dim_store": [("store_id", "bigint"), ("store_name", "string"), ("store_location", "string"),
                  ("store_city", "string")],
    "store_info": [("store_id", "bigint"), ("store_state", "string"), ("store_country", "string"),
                   ("store_phone", "string"), ("store_email", "string")],
    "dim_supplier": [("supplier_id", "bigint"), ("supplier_contact", "string"), ("supplier_city", "string"),
                     ("supplier_address", "string")],
    "supplier_info": [("supplier_id", "bigint"), ("supplier_email", "string"), ("supplier_phone", "string"),
                      ("supplier_country", "string")],
    "product_categories": [("category_id", "bigint"), ("category_name", "string")],
    "dim_products": [("product_id", "bigint"), ("product_name", "string"), ("product_price", "float"),
                     ("product_category", "bigint"), ("pet_category", "string"), ("product_weight", "float"),
                     ("product_color", "string"), ("product_size", "string"), ("product_material", "string"),
                     ("product_brand", "string"), ("product_description", "string")],
    "product_statistics": [("product_id", "bigint"), ("product_rating", "float"), ("product_reviews", "bigint"),
                           ("product_release_date", "date"), ("product_expiry_date", "date")],
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)


def default_for(type_name: str) -> Column:
    if type_name == "string":
        return F.lit("")
    if type_name == "date":
        return F.lit(EPOCH)
    return F.lit(0).cast(type_name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order, cast to its types, nulls to type defaults."""
    return df.select(*[F.coalesce(F.col(n).cast(t), default_for(t)).alias(n) for n, t in WAREHOUSE_SCHEMAS[table]])




def surrogate_id(*cols: Column, salt: int = 0) -> Column:
    """A positive 63-bit id derived from a natural key (and a salt for re-draws)."""
    return F.pmod(F.xxhash64(F.lit(salt), *cols), F.lit(9223372036854775807)) + F.lit(1)


def extend_key_map(keys: DataFrame, key_cols: tuple[str, ...], id_col: str, existing: DataFrame | None) -> DataFrame:
    """Known keys keep their ids; new keys get hash ids.  Returns the whole map.

    A new key whose id is already taken (by a known key or another new key) draws
    again with the next salt; with 63-bit ids a second draw is already rare, and
    every draw is deterministic, so a reload assigns the same ids."""
    cols = [F.col(c) for c in key_cols]
    pending = keys.select(*key_cols).distinct()
    taken = existing.select(*key_cols, id_col) if existing is not None else None
    if taken is not None:
        pending = pending.join(taken.select(*key_cols), list(key_cols), "left_anti")
    for salt in itertools.count():
        drawn = pending.withColumn(id_col, surrogate_id(*cols, salt=salt))
        if taken is None:
            used = drawn.select(id_col).limit(0)
        else:
            used = taken.select(id_col)
        dup_new = drawn.groupBy(id_col).count().where(F.col("count") > 1).select(id_col)
        clash = drawn.join(used.unionByName(dup_new).distinct(), id_col, "left_semi")
        accepted = drawn.join(clash.select(*key_cols), list(key_cols), "left_anti")
        taken = accepted if taken is None else taken.unionByName(accepted)
        pending = clash.select(*key_cols)
        if pending.limit(1).count() == 0:
            return taken


def assert_unique_ids(key_map: DataFrame, id_col: str) -> None:
    """Fail before loading when two keys share an id."""
    dup = key_map.groupBy(id_col).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"surrogate id collision in {id_col}")


# ---------------------------------------------------------------- people


def customer_dims(customers_now: DataFrame) -> DataFrame:
    """customer_id and the identity and contact fields, as loaded (joined view)."""
    return customers_now.select(
        F.col("id").alias("customer_id"), "first_name", "last_name",
        F.col("age").try_cast("smallint").alias("age"), F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"), F.col("postal_code").alias("customer_postal_code"),
    ).select(
        *[F.coalesce(F.col(c), default_for(t)).alias(c) for c, t in (
            ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("age", "smallint"),
            ("customer_email", "string"), ("customer_country", "string"), ("customer_postal_code", "string"))]
    )


def customer_pets(customers_now: DataFrame) -> DataFrame:
    pets = customers_now.where(F.col("pet_type").isNotNull()).select(
        F.col("id").alias("customer_id"), "pet_type", "pet_name", "pet_breed")
    return conform(pets, "customer_pet_info")


def seller_dims(sellers_now: DataFrame) -> DataFrame:
    s = sellers_now.select(
        F.col("id").alias("seller_id"), F.col("first_name").alias("seller_first_name"),
        F.col("last_name").alias("seller_last_name"), F.col("email").alias("seller_email"),
        F.col("country").alias("seller_country"), F.col("postal_code").alias("seller_postal_code"),
    )
    return s.select(*[F.coalesce(F.col(c), default_for("bigint" if c == "seller_id" else "string")).alias(c)
                      for c in s.columns])


# ---------------------------------------------------------------- stores


def store_keys(current: DataFrame) -> DataFrame:
    return current.select(*STORE_KEY).distinct()


def store_dims(current: DataFrame, store_map: DataFrame) -> DataFrame:
    """One row per store of the current sales: the key, the id from the map, and the
    state, phone and email of its sale with the latest date, then greatest sale id.
    The aggregate combines map-side, so a store holding a large share of all sales
    does not load one task."""
    attrs = current.groupBy(*STORE_KEY).agg(
        F.max_by(F.struct("store_state", "store_phone", "store_email"), F.struct("sale_date", "sale_id")).alias("_a")
    )
    joined = attrs.join(store_map, list(STORE_KEY), "left")
    out = joined.select("store_id", *STORE_KEY, "_a.store_state", "_a.store_phone", "_a.store_email")
    return out.select(*[F.coalesce(F.col(c), default_for("bigint" if c == "store_id" else "string")).alias(c)
                        for c in out.columns])


# ---------------------------------------------------------------- products


def category_names(products_now: DataFrame) -> DataFrame:
    """Category names of the current catalog, exactly as written (case and spaces count)."""
    c = F.col("details.category")
    return products_now.where(c.isNotNull() & (c != "")).select(c.alias("category_name"))


def categories(products_now: DataFrame, category_map: DataFrame) -> DataFrame:
    counts = category_names(products_now).groupBy("category_name").agg(F.count(F.lit(1)).alias("products"))
    return counts.join(category_map, "category_name", "left").select("category_id", "category_name", "products")


def supplier_dims(products_now: DataFrame) -> DataFrame:
    """One row per supplier id of the current catalog, fields from its product with
    the latest write, then the greatest id."""
    d = F.col("details")
    attrs = products_now.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.max_by(
            F.struct(
                F.col("supplier_contact"), F.col("supplier_country"),
                d.getField("supplier_city").alias("supplier_city"),
                d.getField("supplier_address").alias("supplier_address"),
                d.getField("supplier_email").alias("supplier_email"),
                d.getField("supplier_phone").alias("supplier_phone"),
            ),
            F.struct("created_at", "_id"),
        ).alias("_s")
    )
    out = attrs.select("supplier_id", "_s.supplier_contact", "_s.supplier_city", "_s.supplier_address",
                       "_s.supplier_email", "_s.supplier_phone", "_s.supplier_country")
    return out.select(*[F.coalesce(F.col(c), default_for("bigint" if c == "supplier_id" else "string")).alias(c)
                        for c in out.columns])


def mapped_products(products_now: DataFrame, key_map: DataFrame) -> DataFrame:
    """Current products that sales can name: those with an entry in the id map."""
    m = key_map.select(F.col("object_id").alias("_id"), "product_id")
    return products_now.join(m, "_id", "inner")


def product_dim(mapped: DataFrame, category_map: DataFrame) -> DataFrame:
    """The product dimension with the category name resolved to its id (0 for none)."""
    d = F.col("details")
    cat = F.when(d.getField("category").isNull(), F.lit("")).otherwise(d.getField("category"))
    rows = mapped.select(
        "product_id", F.col("title").alias("product_name"), F.col("price").cast("float").alias("product_price"),
        cat.alias("category_name"), d.getField("pet_category").alias("pet_category"),
        d.getField("weight").cast("float").alias("product_weight"), F.col("color").alias("product_color"),
        d.getField("size").alias("product_size"), F.col("material").alias("product_material"),
        F.col("brand").alias("product_brand"), F.col("description").alias("product_description"),
    )
    joined = rows.join(category_map, "category_name", "left").withColumn(
        "product_category", F.when(F.col("category_name") == "", F.lit(0)).otherwise(F.col("category_id")))
    types = dict(WAREHOUSE_SCHEMAS["dim_products"])
    types["category_name"] = "string"
    cols = ["product_id", "product_name", "product_price", "product_category", "category_name", "pet_category",
            "product_weight", "product_color", "product_size", "product_material", "product_brand",
            "product_description"]
    return joined.select(*[F.coalesce(F.col(c).cast(types[c]), default_for(types[c])).alias(c) for c in cols])


def product_statistics(mapped: DataFrame) -> DataFrame:
    d = F.col("details")
    rows = mapped.select(
        "product_id", d.getField("rating").cast("float").alias("product_rating"),
        d.getField("reviews").alias("product_reviews"),
        d.getField("release_date").alias("product_release_date"),
        d.getField("expiry_date").alias("product_expiry_date"),
    )
    return conform(rows, "product_statistics")


# ---------------------------------------------------------------- fact


def fits_money() -> Column:
    """Whether a sale's total, once rounded to cents, fits the fact's money type."""
    return F.col("sale_total_price").isNull() | money(F.col("sale_total_price")).isNotNull()


def rejected_totals(current: DataFrame) -> DataFrame:
    """Current sales that the fact can't hold because of their total."""
    return current.where(~fits_money()).select("sale_id", "sale_date", "sale_total_price")


def fact_sales(current: DataFrame, store_map: DataFrame, mapped: DataFrame) -> DataFrame:
    """One row per current sale: store id from the map, supplier id from the sold
    product (0 when unknown), quantity renamed and the total converted to money.
    Person and product ids are kept even when no such member exists.  Sales whose total
    does not fit the money type are left to ``rejected_totals``."""
    current = current.where(fits_money())
    supplier_of = mapped.select("product_id", F.col("supplier_id").alias("_supplier_id"))
    f = current.join(store_map, list(STORE_KEY), "left").join(supplier_of, "product_id", "left")
    rows = f.select(
        "sale_id", "customer_id", "product_id", "seller_id", "store_id",
        F.col("_supplier_id").alias("supplier_id"), "sale_date",
        F.col("sale_quantity").alias("product_quantity"),
        money(F.col("sale_total_price")).alias("total_amount"),
    )
    return conform(rows, "fact_sales")
