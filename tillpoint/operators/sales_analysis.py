"""Analyses over the replayed sales: restated months, customer cohorts, realized prices,
products bought together, unit forecasts and the ranking of sellers.

Each one first reduces sales or messages to one row per key and month or day, which
combines map-side, and only then orders those few rows per key in a window.  A
customer, product or sale with a very large share of the input therefore reaches a
window as at most one row per month or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.codec import money, month_key, utc_wall_clock
from tillpoint.operators.marts import fact_totals
from tillpoint.operators.ordering import counts_before
from tillpoint.operators.sales_log import DEFAULT_AS_OF, effective_messages
from tillpoint.operators.versions import normalized_products
from tillpoint.operators.warehouse import STORE_KEY

SUM_TYPE = "decimal(25,2)"


def _months(day: Column) -> Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def customer_retention(current: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who bought again n months later, their
    share of the cohort, and what they spent."""
    monthly = current.groupBy("customer_id", _months(F.col("sale_date")).alias("month")).agg(
        F.sum(money(F.col("sale_total_price"), SUM_TYPE)).alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("cohort", first).groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent").cast(SUM_TYPE).alias("revenue"))
    # Everybody in a cohort bought in its own month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        F.expr("CAST(cohort DIV 12 * 100 + cohort % 12 + 1 AS INT)").alias("cohort_yyyymm"),
        F.col("months_after").cast("int").alias("months_after"), "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def restated_revenue_by_month(classified: DataFrame, session_tz: str = "UTC",
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue of each calendar month as known when it closed and as known now.

    The log is reduced to the last message per sale and month of writing.  A running
    maximum by offset over those gives the sale's state after each such month, which
    holds until the next month with messages; a sale counts at the close of its own
    month if that month lies in this span."""
    messages = effective_messages(classified, as_of).select(
        "sale_id", month_key(utc_wall_clock(F.col("timestamp"), session_tz)).alias("written"),
        F.struct("offset", "partition", (F.col("kind") == "row").alias("live"),
                 month_key(F.col("sale_date")).alias("sale_yyyymm"),
                 money(F.col("sale_total_price"), SUM_TYPE).alias("total")).alias("message"))
    in_order = Window.partitionBy("sale_id").orderBy("written")
    states = messages.groupBy("sale_id", "written").agg(F.max("message").alias("message")).select(
        "sale_id", "written", F.max("message").over(in_order).alias("state"),
        F.lead("written").over(in_order).alias("next_written"))
    live = states.select("sale_id", "written", "next_written", "state.*").where("live")
    at_close = (F.col("written") <= F.col("sale_yyyymm")) & (
        F.col("next_written").isNull() | (F.col("sale_yyyymm") < F.col("next_written")))
    views = live.select(
        "sale_id", "sale_yyyymm", "total", at_close.alias("closed"), F.col("next_written").isNull().alias("now"))
    sales = views.where("closed OR now").groupBy("sale_yyyymm", "sale_id").agg(
        F.max("closed").alias("closed"), F.max("now").alias("now"),
        F.max(F.when(F.col("closed"), F.col("total"))).alias("total_closed"),
        F.max(F.when(F.col("now"), F.col("total"))).alias("total_now"))

    def revenue(total: str) -> Column:
        return F.coalesce(F.sum(total), F.lit(0)).cast(SUM_TYPE)

    return sales.groupBy("sale_yyyymm").agg(
        revenue("total_closed").alias("revenue_at_close"), revenue("total_now").alias("revenue_now"),
        F.count_if("closed").alias("sales_at_close"), F.count_if("now").alias("sales_now"),
        F.count_if(F.col("now") & ~F.col("closed")).alias("added"),
        F.count_if(F.col("closed") & ~F.col("now")).alias("removed"),
        F.count_if(F.col("closed") & F.col("now") & ~F.col("total_closed").eqNullSafe(F.col("total_now")))
        .alias("changed"))


def price_realization_by_product(current: DataFrame, products: DataFrame, key_map: DataFrame,
                                 session_tz: str = "UTC") -> DataFrame:
    """Revenue of each product's sales against the list price in force on their days.

    In force is the price of the highest version written by the end of the day.  Sales
    and versions are reduced to one row per product and day; the running highest
    version over both then prices each day.  Sales from before the first version, of
    unknown products or of versions without a price stay unpriced."""
    written_on = F.to_date(utc_wall_clock(F.col("created_at"), session_tz))
    versions = normalized_products(products).groupBy("_id", written_on.alias("day")).agg(
        F.max(F.struct("version", "created_at", "_raw_id", "price")).alias("listed"))
    # Of several catalog ids under one product id the greatest counts.
    ids = key_map.join(versions.select(F.col("_id").alias("object_id")).distinct(), "object_id", "left_semi") \
        .groupBy("product_id").agg(F.max("object_id").alias("_id"))
    listed = versions.join(ids, "_id").select("product_id", "day", "listed")
    sold = current.groupBy("product_id", F.col("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_quantity").alias("units"),
        F.sum(money(F.col("sale_total_price"), SUM_TYPE)).alias("revenue"))
    # Rows of the same day are peers in this window, so versions of the day itself count.
    so_far = Window.partitionBy("product_id").orderBy("day")
    priced_days = sold.unionByName(listed, allowMissingColumns=True).withColumn(
        "price", money(F.max("listed").over(so_far)["price"], SUM_TYPE)).where(F.col("sales").isNotNull())
    priced = F.col("price").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(priced, value)), F.lit(0))

    return priced_days.groupBy("product_id").agg(
        total(F.col("sales")).cast("bigint").alias("priced_sales"),
        F.sum(F.when(priced, F.lit(0)).otherwise(F.col("sales"))).cast("bigint").alias("unpriced_sales"),
        total(F.col("revenue")).cast(SUM_TYPE).alias("revenue"),
        total(F.col("price") * F.col("units")).cast(SUM_TYPE).alias("list_value"),
    ).withColumn("realization", F.when(F.col("list_value") != 0, F.col("revenue").cast("double")
                                       / F.col("list_value").cast("double")))


def _yyyymm(months: Column) -> Column:
    """202501 of the months since year 0."""
    return (F.floor(months / 12) * 100 + months % 12 + 1).cast("int")


def products_bought_together(current: DataFrame, most: int = 10) -> DataFrame:
    """For each product the ``most`` others that share the most baskets with it.

    A basket is what one customer bought on one day.  Baskets of one product pair with
    nothing and leave before the join; each pair is counted once, with its smaller id
    first, and then read from both sides."""
    basket = ["customer_id", "sale_date"]
    items = current.select(*basket, "product_id").distinct()
    sizes = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    several = items.join(items.groupBy(*basket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), basket)
    pairs = several.join(several.withColumnRenamed("product_id", "other_product_id"), basket).where(
        "product_id < other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("baskets"))
    both = pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")).select(
        F.when(F.col("turned"), F.col("other_product_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(F.col("turned"), F.col("product_id")).otherwise(F.col("other_product_id")).alias("other_product_id"), "baskets")
    first = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)
    return ranked.join(sizes, "product_id").select(
        "product_id", "rank", "other_product_id", "baskets", (F.col("baskets") / F.col("held")).alias("share"))


def unit_forecast_by_store(current: DataFrame, as_of: dt.date = DEFAULT_AS_OF, past: int = 6, learn: int = 12) -> DataFrame:
    """Units each store will sell in the month after ``as_of``, with the forecasts of the
    ``past`` months before it and what was sold.

    A forecast is the mean of the store's months so far, at most the last ``learn``.  Months
    without sales count as 0, from the store's first month on."""
    following = as_of.year * 12 + as_of.month
    sold = current.groupBy(*STORE_KEY, _months(F.col("sale_date")).alias("month")).agg(F.sum("sale_quantity").alias("sold"))
    months = sold.groupBy(*STORE_KEY).agg(F.min("month").alias("first")).select(
        *STORE_KEY, F.explode(F.sequence(F.col("first"), F.lit(following))).alias("month"))
    units = months.join(sold, [*STORE_KEY, "month"], "left").withColumn("sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    store = Window.partitionBy(*STORE_KEY).orderBy("month")
    forecast = F.greatest(F.avg("sold").over(store.rowsBetween(-learn, -1)), F.lit(0.0))
    return units.select("*", forecast.alias("forecast_units"), F.lag("sold").over(store).alias("last_month_units")).where(
        F.col("last_month_units").isNotNull() & (F.col("month") >= following - past)).select(
        *STORE_KEY, _yyyymm(F.col("month")).alias("sale_yyyymm"), "forecast_units", "last_month_units",
        F.when(F.col("month") < following, F.col("sold")).alias("actual_units"))


def seller_ranking_by_month(w: dict[str, DataFrame]) -> DataFrame:
    """Sellers of each month ranked by revenue, with their rank of the month before.

    The rank is a count of the sellers with more revenue, taken over a range-partitioned
    order, so that no task holds all sellers of a month."""
    month = F.col("sale_year") * 12 + F.col("sale_month") - 1
    sold = fact_totals(w["fact_sales"], "seller_id", "sale_year", "sale_month").select(
        "*", month.alias("month"), (-F.col("amount")).alias("less"))
    before = counts_before(sold, ["month", "less"])
    first = before.groupBy("month").agg(F.min("before").alias("first"))
    ranked = sold.join(before, ["month", "less"]).join(F.broadcast(first), "month").withColumn(  # a row per month
        "revenue_rank", F.col("before") - F.col("first") + 1)
    last = ranked.select("seller_id", (F.col("month") + 1).alias("month"), F.col("revenue_rank").alias("previous_rank"))
    names = [("dim_seller", "seller_first_name", "seller_last_name"), ("seller_contact_info", "seller_country")]
    named = ranked.join(last, ["seller_id", "month"], "left")
    for table, *columns in names:
        named = named.join(w[table].select("seller_id", *columns).dropDuplicates(["seller_id"]), "seller_id", "left")
    return named.select(
        "seller_id", "sale_year", "sale_month", *[F.coalesce(c, F.lit("")).alias(c) for _, *columns in names for c in columns],
        F.col("amount").cast("decimal(15,2)").alias("total_revenue"), F.col("quantity").alias("total_quantity"), "sales",
        "revenue_rank", "previous_rank")
