"""The six report marts over the warehouse, and the chart summaries built on them.

Every mart starts from the fact and left-joins dimensions.  After each join the
joined columns take their type defaults when the join missed, before the next
join, so sales of unknown members fold into one member with id 0 and empty text,
and missing ratings and prices count as 0.  Groups are the dimension's columns,
not the fact's keys.  Duplicate dimension rows multiply fact rows, as in any
star-schema join.

The fact is summed per key before the first join and again after each join that
can merge keys, so joins see one row per member instead of every sale.  Sums and
row counts are carried along, which keeps multiplied rows and averages exact.
Partial aggregates combine hot products, customers or stores on the map side.

These first sums also let a mart follow its fact: the rows that a merge took out are
subtracted, those that it put in are added, and the joins run again over the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.codec import avg2

MART_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "sales_by_product": [("product_id", "bigint"), ("product_name", "string"), ("category_name", "string"),
                         ("total_revenue", "decimal(15,2)"), ("total_quantity", "bigint"),
                         ("avg_rating", "float"), ("total_reviews", "bigint")],
    "sales_by_customer": [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                          ("customer_country", "string"), ("total_amount", "decimal(15,2)"),
                          ("avg_check", "decimal(15,2)")],
    "sales_by_time": [("sale_year", "int"), ("sale_month", "int"), ("total_revenue", "decimal(15,2)"),
                      ("total_quantity", "bigint"), ("avg_order_size", "decimal(15,2)")],
    "sales_by_store": [("store_id", "bigint"), ("store_name", "string"), ("store_city", "string"),
                       ("store_country", "string"), ("total_revenue", "decimal(15,2)"),
                       ("total_quantity", "bigint"), ("avg_check", "decimal(15,2)")],
    "sales_by_supplier": [("supplier_id", "bigint"), ("supplier_contact", "string"),
                          ("supplier_country", "string"), ("total_revenue", "decimal(15,2)"),
                          ("avg_product_price", "decimal(15,2)"), ("total_quantity", "bigint")],
    "product_quality": [("product_id", "bigint"), ("product_name", "string"), ("product_rating", "float"),
                        ("total_reviews", "bigint"), ("total_revenue", "decimal(15,2)"),
                        ("total_quantity", "bigint")],
}

MART_NAMES = tuple(MART_SCHEMAS)

# Columns each mart's files are sorted by when written.
MART_SORT = {
    "sales_by_product": ["product_id"], "sales_by_customer": ["customer_id"],
    "sales_by_time": ["sale_year", "sale_month"], "sales_by_store": ["store_id"],
    "sales_by_supplier": ["supplier_id"], "product_quality": ["product_id"],
}

# The fact columns each mart first sums by.
MART_KEYS = {
    "sales_by_product": ("product_id",), "sales_by_customer": ("customer_id",),
    "sales_by_time": ("sale_year", "sale_month"), "sales_by_store": ("store_id",),
    "sales_by_supplier": ("supplier_id", "product_id"), "product_quality": ("product_id",),
}

# The warehouse tables each mart reads.
MART_TABLES = {
    "sales_by_product": ("fact_sales", "dim_products", "product_categories", "product_statistics"),
    "sales_by_customer": ("fact_sales", "dim_customer", "customer_contact_info"),
    "sales_by_time": ("fact_sales",),
    "sales_by_store": ("fact_sales", "dim_store", "store_info"),
    "sales_by_supplier": ("fact_sales", "dim_products", "dim_supplier", "supplier_info"),
    "product_quality": ("fact_sales", "dim_products", "product_statistics"),
}

# The columns that tell a mart's rows apart.
MART_GROUPS = {
    "sales_by_product": ("product_id", "product_name", "category_name"),
    "sales_by_customer": ("customer_id", "first_name", "last_name", "customer_country"),
    "sales_by_time": ("sale_year", "sale_month"),
    "sales_by_store": ("store_id", "store_name", "store_city", "store_country"),
    "sales_by_supplier": ("supplier_id", "supplier_contact", "supplier_country"),
    "product_quality": ("product_id", "product_name"),
}

FLAT_COLUMNS = (
    "sale_id", "sale_date", "product_quantity", "total_amount",
    "customer_id", "first_name", "last_name", "age", "customer_email", "customer_country", "customer_postal_code",
    "pet_type", "pet_name", "pet_breed",
    "seller_id", "seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code",
    "store_id", "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email",
    "supplier_id", "supplier_contact", "supplier_city", "supplier_address", "supplier_email", "supplier_phone",
    "supplier_country",
    "product_id", "product_name", "product_price", "category_name", "pet_category", "product_weight", "product_color",
    "product_size", "product_material", "product_brand", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
)

# The revenue column of each mart, for reconciliation against the fact.
REVENUE_COLUMN = {name: ("total_amount" if name == "sales_by_customer" else "total_revenue") for name in MART_NAMES}


def _default(dtype: str) -> Column:
    if dtype == "string":
        return F.lit("")
    if dtype == "date":
        return F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def left_join_filled(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     prefix: str) -> DataFrame:
    """Left join; the right side's columns come back prefixed and take type defaults
    where the join missed."""
    r = right.select(*[F.col(c).alias(f"{prefix}{c}") for c in right.columns])
    joined = left.join(r, F.col(left_key) == F.col(f"{prefix}{right_key}"), "left")
    types = dict(r.dtypes)
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.coalesce(F.col(c), _default(types[c])).alias(c) for c in r.columns],
    )


def conform_mart(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in MART_SCHEMAS[name]])


def _cents(x: Column) -> Column:
    return (x.cast("decimal(38,2)") * 100).cast("decimal(38,0)")


def _fold(rows: DataFrame, *keys: str | Column, **sums: Column) -> DataFrame:
    """Amount, quantity and number of sale rows per key, with further ``sums``."""
    return rows.groupBy(*keys).agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("sales"), *[F.sum(value).alias(name) for name, value in sums.items()])


def fact_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """The fact summed per key, before any join.  Rows with a ``share`` count that often."""
    share = F.col("share") if "share" in fact.columns else F.lit(1)
    dated = fact.withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})
    return dated.groupBy(*keys).agg(
        F.sum(F.col("total_amount") * share).cast("decimal(38,2)").alias("amount"),
        F.sum(F.col("product_quantity") * share).alias("quantity"), F.sum(share.cast("bigint")).alias("sales"))


def moved_totals(totals: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Totals of a fact after ``changes``, given those before: the shares that were taken out
    and put in are added up, and keys whose last sale is gone go."""
    return _fold(totals.unionByName(fact_totals(changes, *keys)), *keys).where("sales > 0")


def _fact_totals(w: dict[str, DataFrame], *keys: str) -> DataFrame:
    """The sums a mart starts from: those given with the warehouse, or new ones."""
    return w["fact_totals"] if "fact_totals" in w else fact_totals(w["fact_sales"], *keys)


def _average_check() -> Column:
    return avg2(_cents(F.col("amount")), F.col("sales"))


def sales_by_product(w: dict[str, DataFrame]) -> DataFrame:
    j = left_join_filled(_fact_totals(w, "product_id"),
                         w["dim_products"].select("product_id", "product_name", "product_category"),
                         "product_id", "product_id", "p_")
    j = left_join_filled(j, w["product_categories"], "p_product_category", "category_id", "c_")
    j = _fold(j, "p_product_id", "p_product_name", "c_category_name")
    j = left_join_filled(j, w["product_statistics"].select("product_id", "product_rating"),
                         "p_product_id", "product_id", "s_")
    out = _fold(j, F.col("p_product_id").alias("product_id"), F.col("p_product_name").alias("product_name"),
                F.col("c_category_name").alias("category_name"),
                ratings=F.col("s_product_rating").cast("double") * F.col("sales"))
    return conform_mart(out.select(
        "product_id", "product_name", "category_name", F.col("amount").alias("total_revenue"),
        F.col("quantity").alias("total_quantity"), (F.col("ratings") / F.col("sales")).alias("avg_rating"),
        F.col("sales").alias("total_reviews")), "sales_by_product")


def sales_by_customer(w: dict[str, DataFrame]) -> DataFrame:
    j = left_join_filled(_fact_totals(w, "customer_id"),
                         w["dim_customer"].select("customer_id", "first_name", "last_name"),
                         "customer_id", "customer_id", "d_")
    j = _fold(j, "d_customer_id", "d_first_name", "d_last_name")
    j = left_join_filled(j, w["customer_contact_info"].select("customer_id", "customer_country"),
                         "d_customer_id", "customer_id", "i_")
    out = _fold(j, F.col("d_customer_id").alias("customer_id"), F.col("d_first_name").alias("first_name"),
                F.col("d_last_name").alias("last_name"), F.col("i_customer_country").alias("customer_country"))
    return conform_mart(out.select("customer_id", "first_name", "last_name", "customer_country",
                                   F.col("amount").alias("total_amount"), _average_check().alias("avg_check")),
                        "sales_by_customer")


def sales_by_time(w: dict[str, DataFrame]) -> DataFrame:
    units = F.col("quantity").cast("decimal(38,0)") * 100
    return conform_mart(_fact_totals(w, "sale_year", "sale_month").select(
        "sale_year", "sale_month", F.col("amount").alias("total_revenue"), F.col("quantity").alias("total_quantity"),
        avg2(units, F.col("sales")).alias("avg_order_size")), "sales_by_time")


def sales_by_store(w: dict[str, DataFrame]) -> DataFrame:
    j = left_join_filled(_fact_totals(w, "store_id"), w["dim_store"].select("store_id", "store_name", "store_city"),
                         "store_id", "store_id", "d_")
    j = _fold(j, "d_store_id", "d_store_name", "d_store_city")
    j = left_join_filled(j, w["store_info"].select("store_id", "store_country"), "d_store_id", "store_id", "i_")
    out = _fold(j, F.col("d_store_id").alias("store_id"), F.col("d_store_name").alias("store_name"),
                F.col("d_store_city").alias("store_city"), F.col("i_store_country").alias("store_country"))
    return conform_mart(out.select("store_id", "store_name", "store_city", "store_country",
                                   F.col("amount").alias("total_revenue"), F.col("quantity").alias("total_quantity"),
                                   _average_check().alias("avg_check")), "sales_by_store")


def sales_by_supplier(w: dict[str, DataFrame]) -> DataFrame:
    j = left_join_filled(_fact_totals(w, "supplier_id", "product_id"),
                         w["dim_products"].select("product_id", "product_price"), "product_id", "product_id", "p_")
    price_cents = _cents(F.round(F.col("p_product_price").cast("double").cast("decimal(38,10)"), 2))
    j = _fold(j, "supplier_id", prices=price_cents * F.col("sales"))
    j = left_join_filled(j, w["dim_supplier"].select("supplier_id", "supplier_contact"),
                         "supplier_id", "supplier_id", "d_")
    j = _fold(j, "d_supplier_id", "d_supplier_contact", prices=F.col("prices"))
    j = left_join_filled(j, w["supplier_info"].select("supplier_id", "supplier_country"),
                         "d_supplier_id", "supplier_id", "i_")
    out = _fold(j, F.col("d_supplier_id").alias("supplier_id"), F.col("d_supplier_contact").alias("supplier_contact"),
                F.col("i_supplier_country").alias("supplier_country"), prices=F.col("prices"))
    return conform_mart(out.select("supplier_id", "supplier_contact", "supplier_country",
                                   F.col("amount").alias("total_revenue"),
                                   avg2(F.col("prices"), F.col("sales")).alias("avg_product_price"),
                                   F.col("quantity").alias("total_quantity")), "sales_by_supplier")


def product_quality(w: dict[str, DataFrame]) -> DataFrame:
    j = left_join_filled(_fact_totals(w, "product_id"), w["dim_products"].select("product_id", "product_name"),
                         "product_id", "product_id", "p_")
    j = _fold(j, "p_product_id", "p_product_name")
    j = left_join_filled(j, w["product_statistics"].select("product_id", "product_rating"),
                         "p_product_id", "product_id", "s_")
    out = _fold(j, F.col("p_product_id").alias("product_id"), F.col("p_product_name").alias("product_name"),
                ratings=F.col("s_product_rating").cast("double") * F.col("sales"))
    return conform_mart(out.select("product_id", "product_name",
                                   (F.col("ratings") / F.col("sales")).alias("product_rating"),
                                   F.col("sales").alias("total_reviews"), F.col("amount").alias("total_revenue"),
                                   F.col("quantity").alias("total_quantity")), "product_quality")


def compare_marts(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """One row: how many rows a mart had and has, which were added, removed or changed, and
    its revenue before and after."""
    groups, revenue = MART_GROUPS[name], REVENUE_COLUMN[name]
    rest = F.struct(*[c for c in before.columns if c not in groups])
    old = before.select(*groups, rest.alias("old"), F.col(revenue).alias("revenue_old"))
    new = after.select(*groups, rest.alias("new"), F.col(revenue).alias("revenue_new"))
    both = old.join(new, list(groups), "full")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")

    return both.agg(
        F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
        total("revenue_old").alias("revenue_before"), total("revenue_new").alias("revenue_after"),
    ).select(F.lit(name).alias("mart_name"), "*")


MART_BUILDERS = {
    "sales_by_product": sales_by_product,
    "sales_by_customer": sales_by_customer,
    "sales_by_time": sales_by_time,
    "sales_by_store": sales_by_store,
    "sales_by_supplier": sales_by_supplier,
    "product_quality": product_quality,
}


# ---------------------------------------------------------------- chart summaries


def sales_by_store_month(w: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and sales per store and calendar month with sales.  Stores are told
    apart by name, location, city and country."""
    j = left_join_filled(_fact_totals(w, "store_id", "sale_year", "sale_month"), w["dim_store"], "store_id", "store_id", "d_")
    j = left_join_filled(j, w["store_info"].select("store_id", "store_country"), "d_store_id", "store_id", "i_")
    store = [F.col(f"d_{c}").alias(c) for c in ("store_name", "store_location", "store_city")]
    return _fold(j, *store, F.col("i_store_country").alias("store_country"), "sale_year", "sale_month").select(
        "store_name", "store_location", "store_city", "store_country", "sale_year", "sale_month",
        F.col("amount").cast("decimal(15,2)").alias("total_revenue"), F.col("quantity").alias("total_quantity"),
        "sales")


def flat_sales(w: dict[str, DataFrame]) -> DataFrame:
    """One wide row per sale: the fact with all columns of its customer, seller, store,
    supplier and product, type defaults where there is no such member.

    The tables of a member are joined with each other first, so the fact is dealt out
    once per kind of member.  It is the left side of plain joins, which Spark splits where
    one member has a large share of the sales."""
    def member(first: str, *more: str) -> DataFrame:
        key, joined = w[first].columns[0], w[first]
        for table in more:
            joined = joined.join(w[table], key, "left")
        return joined

    products = member("dim_products", "product_statistics").join(
        w["product_categories"].withColumnRenamed("category_id", "product_category"), "product_category", "left")
    members = [
        member("dim_customer", "customer_contact_info", "customer_pet_info"),
        member("dim_seller", "seller_contact_info"), member("dim_store", "store_info"),
        member("dim_supplier", "supplier_info"), products.drop("product_category"),
    ]
    flat, types = w["fact_sales"], {}
    for m, key in zip(members, ("customer_id", "seller_id", "store_id", "supplier_id", "product_id")):
        flat = flat.join(m, key, "left")
        types |= dict(m.dtypes)
    return flat.select(*[F.coalesce(F.col(c), _default(types[c])).alias(c) if c in types else F.col(c) for c in FLAT_COLUMNS])


def quality_distribution(product_quality_rows: DataFrame, width: float = 0.5) -> DataFrame:
    """Products and revenue per rating band of ``width``, from the stored float rating."""
    start = (F.floor(F.col("product_rating").cast("double") / F.lit(width)) * F.lit(width)).cast("double")
    return product_quality_rows.groupBy(start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_revenue").cast("decimal(25,2)").alias("revenue"),
    )


def avg_price_by_supplier_country(supplier_rows: DataFrame) -> DataFrame:
    """Unweighted mean of the suppliers' average list price per country, truncated to cents."""
    return supplier_rows.groupBy("supplier_country").agg(
        avg2(F.sum(_cents(F.col("avg_product_price"))), F.count(F.lit(1))).alias("avg_product_price"),
        F.count(F.lit(1)).alias("suppliers"),
    )


def revenue_by_supplier_country(supplier_rows: DataFrame) -> DataFrame:
    return supplier_rows.groupBy("supplier_country").agg(
        F.sum("total_revenue").cast("decimal(25,2)").alias("total_revenue"))


def quantity_by_supplier_country(supplier_rows: DataFrame) -> DataFrame:
    return supplier_rows.groupBy("supplier_country").agg(F.sum("total_quantity").cast("bigint").alias("total_quantity"))
