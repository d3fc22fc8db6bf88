"""Report jobs: the warehouse load, the six marts and the chart summaries.

Every function here takes ``(spark, source_dir)``: it reads the raw tables in
``source_dir``, keeps its tables under a fresh folder of the shared checkpoint
folder, and returns the result as a DataFrame.  Each report computes the warehouse tables
it reads, and only those; to build several from one load, use ``mart_refresh`` or
``refresh_marts``, and to follow new sales without a rebuild ``update_marts``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import marts as M
from tillpoint.operators import sales_analysis as SA
from tillpoint.operators import sales_log as SL
from tillpoint.operators import warehouse as W
from tillpoint.plans.storage import current_versions, read_all_stored, read_stored, replace_tables, write_table
from tillpoint.plans.warehouse_load import (CHANGES, SOURCES, fact_version, load_warehouse, read_warehouse,
                                           tables_for_report)
from tillpoint.session import new_work_dir


def warehouse_dir_for(spark: SparkSession, source_dir: str, as_of: dt.date = SL.DEFAULT_AS_OF,
                      tables: Iterable[str] = W.WAREHOUSE_TABLES) -> str:
    """Load ``tables`` of the warehouse from the raw tables of ``source_dir`` as they are now;
    returns the warehouse's folder."""
    wdir = new_work_dir(spark, "warehouse")
    load_warehouse(spark, source_dir, wdir, as_of, tables)
    return wdir


def loaded(spark: SparkSession, source_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Warehouse tables from one load."""
    return read_warehouse(spark, warehouse_dir_for(spark, source_dir, tables=tables), tables)


def refresh_marts(spark: SparkSession, warehouse_dir: str, marts_dir: str,
                  names: tuple[str, ...] = M.MART_NAMES) -> DataFrame:
    """Rebuild the marts from the warehouse, replacing their contents, and report
    rows and revenue per mart.  An empty fact leaves empty marts."""
    w = read_warehouse(spark, warehouse_dir, {t for name in names for t in M.MART_TABLES[name]})
    replace_tables({name: M.MART_BUILDERS[name](w) for name in names}, marts_dir,
                   sort_by={name: M.MART_SORT[name] for name in names})
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(M.REVENUE_COLUMN[name]).alias("revenue"))
        .select(F.lit(name).alias("mart_name"), "row_count",
                F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))
        for name, rows in read_all_stored(spark, marts_dir, names).items()])


TOTALS = "_totals"


def update_marts(spark: SparkSession, warehouse_dir: str, marts_dir: str) -> DataFrame:
    """Bring all marts up to date with the warehouse and report what moved in each.

    Each mart keeps the sums of the fact it was built from, with the fact's version.  If one
    merge has happened since, what it took out and put in moves these sums; otherwise they
    are summed anew.  The joins then run over the sums, not over the sales."""
    version, totals_dir = fact_version(spark, warehouse_dir), f"{marts_dir}/{TOTALS}"
    w = read_warehouse(spark, warehouse_dir)
    held = current_versions(spark, totals_dir)
    totals = {}
    for name, keys in M.MART_KEYS.items():
        after = f"{name}-{version}"
        if after in held:
            continue
        if f"{name}-{version - 1}" in held:
            changes = read_stored(spark, warehouse_dir, CHANGES)
            totals[after] = M.moved_totals(read_stored(spark, totals_dir, f"{name}-{version - 1}"), changes, *keys)
        else:
            totals[after] = M.fact_totals(w["fact_sales"], *keys)
    if totals:
        replace_tables(totals, totals_dir)
    sums = read_all_stored(spark, totals_dir, [f"{name}-{version}" for name in M.MART_NAMES])
    before = read_all_stored(spark, marts_dir, M.MART_NAMES)
    replace_tables({name: M.MART_BUILDERS[name](w | {"fact_totals": sums[f"{name}-{version}"]}) for name in M.MART_NAMES},
                   marts_dir, sort_by=M.MART_SORT)
    after = read_all_stored(spark, marts_dir, M.MART_NAMES)
    return reduce(DataFrame.unionByName, [M.compare_marts(before[name], after[name], name) for name in M.MART_NAMES])


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    mdir = new_work_dir(spark, "marts")
    write_table(M.MART_BUILDERS[name](tables_for_report(spark, source_dir, M.MART_TABLES[name])), mdir, name,
                sort_by=M.MART_SORT[name])
    return read_stored(spark, mdir, name)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the thirteen warehouse tables; one row per table with its row count."""
    return load_warehouse(spark, source_dir, new_work_dir(spark, "warehouse"))


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six marts in one run; one row per mart with rows and revenue."""
    wdir = warehouse_dir_for(spark, source_dir)
    return refresh_marts(spark, wdir, new_work_dir(spark, "marts"))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, average rating and joined review rows per product and category."""
    return _mart(spark, source_dir, "sales_by_product")


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and truncated average check per customer."""
    return _mart(spark, source_dir, "sales_by_customer")


def sales_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and average units per sale per calendar month."""
    return _mart(spark, source_dir, "sales_by_time")


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and truncated average check per store."""
    return _mart(spark, source_dir, "sales_by_store")


def sales_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and average list price per sale row per supplier."""
    return _mart(spark, source_dir, "sales_by_supplier")


def product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rating, joined review rows, revenue and units per product."""
    return _mart(spark, source_dir, "product_quality")


def sales_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and sales per store and calendar month."""
    return M.sales_by_store_month(tables_for_report(spark, source_dir, M.MART_TABLES["sales_by_store"]))


def flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse as one wide table of sales, written for charts."""
    out = new_work_dir(spark, "flat-sales")
    write_table(M.flat_sales(loaded(spark, source_dir, *W.WAREHOUSE_TABLES)), out, "flat_sales")
    return read_stored(spark, out, "flat_sales")


def seller_ranking_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers of each month ranked by revenue, with their rank of the month before."""
    return SA.seller_ranking_by_month(loaded(spark, source_dir, "fact_sales", "dim_seller", "seller_contact_info"))


def quality_distribution(spark: SparkSession, source_dir: str, width: float = 0.5) -> DataFrame:
    """Products and revenue per product-rating band."""
    return M.quality_distribution(product_quality(spark, source_dir), width)


def avg_price_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average of the suppliers' average list price per supplier country."""
    return M.avg_price_by_supplier_country(sales_by_supplier(spark, source_dir))


def revenue_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per supplier country."""
    return M.revenue_by_supplier_country(sales_by_supplier(spark, source_dir))


def quantity_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per supplier country."""
    return M.quantity_by_supplier_country(sales_by_supplier(spark, source_dir))


# ------------------------------------------------------------- single-table loads


def _joined(spark: SparkSession, source_dir: str, *tables: str) -> DataFrame:
    """Tables of one member, loaded together and joined on its id."""
    w = loaded(spark, source_dir, *tables)
    return reduce(lambda a, b: a.join(b, a.columns[0]), [w[t] for t in tables])


def load_customer_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_customer joined with customer_contact_info, as loaded."""
    return _joined(spark, source_dir, "dim_customer", "customer_contact_info")


def load_seller_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_seller joined with seller_contact_info, as loaded."""
    return _joined(spark, source_dir, "dim_seller", "seller_contact_info")


def load_store_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_store joined with store_info: one row per distinct store of current sales."""
    return _joined(spark, source_dir, "dim_store", "store_info").select(
        "store_id", "store_name", "store_location", "store_city", "store_country", "store_state", "store_phone",
        "store_email")


def load_supplier_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_supplier joined with supplier_info."""
    return _joined(spark, source_dir, "dim_supplier", "supplier_info").select(
        "supplier_id", "supplier_contact", "supplier_city", "supplier_address", "supplier_email", "supplier_phone",
        "supplier_country")


def load_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids and names with the number of current products in each."""
    wdir = warehouse_dir_for(spark, source_dir, tables=("product_categories",))
    products_now = read_stored(spark, f"{wdir}/{SOURCES}", "current_products")
    return W.categories(products_now, read_stored(spark, wdir, "product_categories"))


def load_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_products with the category name in place of its id."""
    w = loaded(spark, source_dir, "dim_products", "product_categories")
    p, c = w["dim_products"], w["product_categories"]
    j = p.join(c, p["product_category"] == c["category_id"], "left")
    return j.select("product_id", "product_name", "product_price",
                    F.coalesce(F.col("category_name"), F.lit("")).alias("category_name"),
                    "pet_category", "product_weight", "product_color", "product_size", "product_material",
                    "product_brand", "product_description")


def load_product_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """product_statistics, as loaded."""
    return _joined(spark, source_dir, "product_statistics")


def load_customer_pets(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_pet_info, as loaded."""
    return _joined(spark, source_dir, "customer_pet_info")


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_sales, as loaded."""
    return _joined(spark, source_dir, "fact_sales")
