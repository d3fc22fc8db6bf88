"""Warehouse load job: current sales, people and products into thirteen tables.

The sources that the wanted tables need are computed once and written under
``<warehouse>/_sources``, so that no table replays the log again.  The key maps live
under ``<warehouse>/_maps`` and are extended, never renumbered, on each reload.  All
tables of a load or a merge become current in one step, with the log offsets they cover.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import sales_log as SL
from tillpoint.operators import versions as V
from tillpoint.operators import warehouse as W
from tillpoint.plans.logs import decoded_log
from tillpoint.plans.storage import (current_versions, read_all_stored, read_stored, replace_table, replace_tables,
                                     try_read_stored, write_tables)
from tillpoint.session import new_work_dir
from tillpoint.sources.tables import read_table

SOURCES = "_sources"
MAPS = "_maps"

#: Tables kept beside the thirteen: the last loaded offset of each log partition, sales that
#: the fact can't hold, and the fact rows that the last merge took out and put in.
OFFSETS, REJECTS, CHANGES = "log_offsets", "rejected_totals", "fact_changes"

_SALES, _PEOPLE, _PRODUCTS = "current_sales", "current_people", "current_products"
SOURCES_OF = {
    "fact_sales": (_SALES, _PRODUCTS), "dim_store": (_SALES,), "store_info": (_SALES,),
    **dict.fromkeys(("dim_customer", "customer_contact_info", "customer_pet_info", "dim_seller", "seller_contact_info"),
                    (_PEOPLE,)),
    **dict.fromkeys(("dim_supplier", "supplier_info", "product_categories", "dim_products", "product_statistics"),
                    (_PRODUCTS,)),
}


def find_sources(spark: SparkSession, source_dir: str, classified: DataFrame | None = None,
                 as_of: dt.date = SL.DEFAULT_AS_OF, tables: Iterable[str] = W.WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """Current sales, people and products, as far as ``tables`` need them, with the last
    offset of every log partition.  ``classified`` is the log where it is at hand."""
    needed, found = {s for t in tables for s in SOURCES_OF[t]}, {}
    if _SALES in needed:
        log = decoded_log(spark, source_dir) if classified is None else classified
        found[_SALES] = SL.current_sales(log, as_of)
        found[OFFSETS] = log.groupBy("partition").agg(F.max("offset").alias("last_offset"))
    if _PEOPLE in needed:
        found[_PEOPLE] = V.latest_person_versions(read_table(spark, source_dir, "customers"),
                                                  read_table(spark, source_dir, "sellers"))
    if _PRODUCTS in needed:
        found[_PRODUCTS] = V.current_products(read_table(spark, source_dir, "products"))
    return found


def stage_sources(spark: SparkSession, source_dir: str, warehouse_dir: str, classified: DataFrame | None = None,
                  as_of: dt.date = SL.DEFAULT_AS_OF, tables: Iterable[str] = W.WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """The sources of ``tables``, written under the warehouse."""
    found, src = find_sources(spark, source_dir, classified, as_of, tables), f"{warehouse_dir}/{SOURCES}"
    replace_tables(found, src)
    return read_all_stored(spark, src, found)


def build_tables(sources: dict[str, DataFrame], key_map: DataFrame, wanted: set[str],
                 give_ids: Callable[[DataFrame, tuple[str, ...], str], DataFrame]) -> dict[str, DataFrame]:
    """The ``wanted`` tables.  ``give_ids`` takes natural keys, their columns and the name of
    the id, and returns the map of all known keys to their ids."""
    built = {}
    if _PEOPLE in sources:
        customers = sources[_PEOPLE].where(F.col("role") == "customer")
        customer, seller = W.customer_dims(customers), W.seller_dims(sources[_PEOPLE].where(F.col("role") == "seller"))
        built |= {t: W.conform(customer, t) for t in ("dim_customer", "customer_contact_info")}
        built |= {t: W.conform(seller, t) for t in ("dim_seller", "seller_contact_info")}
        built["customer_pet_info"] = W.customer_pets(customers)
    if _PRODUCTS in sources:
        products = sources[_PRODUCTS]
        mapped, suppliers = W.mapped_products(products, key_map), W.supplier_dims(products)
        built |= {t: W.conform(suppliers, t) for t in ("dim_supplier", "supplier_info")}
        built["product_statistics"] = W.product_statistics(mapped)
        if wanted & {"product_categories", "dim_products"}:
            categories = give_ids(W.category_names(products), ("category_name",), "category_id")
            built["product_categories"] = W.conform(categories, "product_categories")
            built["dim_products"] = W.conform(W.product_dim(mapped, categories), "dim_products")
    if _SALES in sources:
        current = sources[_SALES]
        stores = give_ids(W.store_keys(current), W.STORE_KEY, "store_id")
        store = W.store_dims(current, stores)
        built |= {t: W.conform(store, t) for t in ("dim_store", "store_info")}
        if "fact_sales" in wanted:
            built["fact_sales"] = W.fact_sales(current, stores, mapped)
    return {t: built[t] for t in W.WAREHOUSE_TABLES if t in wanted}


def load_from_sources(spark: SparkSession, sources: dict[str, DataFrame], key_map: DataFrame, warehouse_dir: str,
                      tables: Iterable[str] = W.WAREHOUSE_TABLES) -> DataFrame:
    """Write ``tables`` from materialized sources, each sorted by its id; returns row counts."""
    maps = f"{warehouse_dir}/{MAPS}"

    def give_ids(keys: DataFrame, columns: tuple[str, ...], id_column: str) -> DataFrame:
        name = f"{id_column}s"
        known = replace_table(W.extend_key_map(keys, columns, id_column, try_read_stored(spark, maps, name)), maps, name)
        W.assert_unique_ids(known, id_column)
        return known

    ready = {t: sorted_by_id(df) for t, df in build_tables(sources, key_map, set(tables), give_ids).items()}
    names = list(ready)
    if "fact_sales" in ready:
        ready[REJECTS] = W.rejected_totals(sources[_SALES])
        ready[OFFSETS] = sources.get(OFFSETS, spark.createDataFrame([], "partition int, last_offset bigint"))
    replace_tables(ready, warehouse_dir, {t: [ready[t].columns[0]] for t in names})
    return warehouse_counts(spark, warehouse_dir, names)


def tables_for_report(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Warehouse tables as a load would write them, for one report that reads each once: they
    are computed on the way and not written.  Without store tables sales have no store."""
    sources = find_sources(spark, source_dir, tables=tables)
    key_map = read_table(spark, source_dir, "product_key_map")
    with_stores = "dim_store" in tables
    if with_stores:  # the stores and the fact both come from the sales
        sources[_SALES] = replace_table(sources[_SALES], new_work_dir(spark, "report"), _SALES)

    def give_ids(keys: DataFrame, columns: tuple[str, ...], id_column: str) -> DataFrame:
        if columns == W.STORE_KEY and not with_stores:
            return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + f", {id_column} bigint")
        return W.extend_key_map(keys, columns, id_column, None)

    return build_tables(sources, key_map, set(tables), give_ids)


def sorted_by_id(table: DataFrame) -> DataFrame:
    """Each file gets a range of the ids, so that a lookup of a few reads few files."""
    return table.repartitionByRange(table.columns[0])


def warehouse_counts(spark: SparkSession, warehouse_dir: str, tables: Iterable[str] = W.WAREHOUSE_TABLES) -> DataFrame:
    """One row per warehouse table with its row count (a union of count aggregates)."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, df in read_all_stored(spark, warehouse_dir, tables).items()])


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, as_of: dt.date = SL.DEFAULT_AS_OF,
                   tables: Iterable[str] = W.WAREHOUSE_TABLES, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """The whole load, or that of some tables only.  ``sources`` are those of ``stage_sources``
    where they are at hand.  Returns row counts."""
    if sources is None:
        sources = stage_sources(spark, source_dir, warehouse_dir, None, as_of, tables)
    key_map = read_table(spark, source_dir, "product_key_map")
    return load_from_sources(spark, sources, key_map, warehouse_dir, tables)


def read_warehouse(spark: SparkSession, warehouse_dir: str,
                   tables: Iterable[str] = W.WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    return read_all_stored(spark, warehouse_dir, tables)


def upsert_fact(spark: SparkSession, classified_log: DataFrame, warehouse_dir: str, key_map: DataFrame,
                as_of: dt.date = SL.DEFAULT_AS_OF) -> DataFrame:
    """Merge the log messages after the last loaded offsets into fact_sales.

    Per sale touched by an effective new message, the last such message decides:
    a row replaces (or inserts) the fact row, a tombstone removes it.  Untouched
    rows stay.  The store tables follow the new current sales, and sales whose total
    does not fit the fact go to the rejects.  The fact rows taken out (share -1) and put
    in (share 1) are kept as ``fact_changes``.  Everything becomes current in one step, so
    a merge that is cut off starts over, and one without new messages changes nothing."""
    src, maps = f"{warehouse_dir}/{SOURCES}", f"{warehouse_dir}/{MAPS}"
    before = read_all_stored(spark, warehouse_dir, ("fact_sales", OFFSETS, REJECTS))
    offsets = before[OFFSETS]
    new = classified_log.join(offsets, "partition", "left").where(
        F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).drop("last_offset")
    moved = offsets.unionByName(new.groupBy("partition").agg(F.max("offset").alias("last_offset"))) \
        .groupBy("partition").agg(F.max("last_offset").alias("last_offset"))
    write_tables({"merged": SL.last_per_key(SL.effective_messages(new, as_of)), "moved": moved}, src)
    merged = read_stored(spark, src, "merged")
    touched = merged.select("sale_id")
    changed = merged.where("kind = 'row'").drop("kind")

    sources = read_all_stored(spark, src, (_SALES, _PRODUCTS))
    current = replace_table(sources[_SALES].join(touched, "sale_id", "left_anti").unionByName(changed), src, _SALES)
    store_map = replace_table(W.extend_key_map(W.store_keys(changed), W.STORE_KEY, "store_id",
                                               try_read_stored(spark, maps, "store_ids")), maps, "store_ids")
    W.assert_unique_ids(store_map, "store_id")
    fresh = W.fact_sales(changed, store_map, W.mapped_products(sources[_PRODUCTS], key_map))
    fact, share = before["fact_sales"], F.lit(1)
    changes = fact.join(touched, "sale_id", "left_semi").withColumn("share", -share).unionByName(
        fresh.withColumn("share", share))
    stores = W.store_dims(current, store_map)
    tables = {
        "fact_sales": sorted_by_id(fact.join(touched, "sale_id", "left_anti").unionByName(fresh)),
        **{t: sorted_by_id(W.conform(stores, t)) for t in ("dim_store", "store_info")},
        REJECTS: before[REJECTS].join(touched, "sale_id", "left_anti").unionByName(W.rejected_totals(changed)),
        CHANGES: changes, OFFSETS: read_stored(spark, src, "moved"),
    }
    replace_tables(tables, warehouse_dir, {t: [tables[t].columns[0]] for t in ("fact_sales", "dim_store", "store_info")})
    return read_stored(spark, warehouse_dir, "fact_sales")


def fact_version(spark: SparkSession, warehouse_dir: str) -> int:
    """Grows with every load and merge of the fact."""
    return current_versions(spark, warehouse_dir)["fact_sales"][0]
