"""The keyed sales change log: decoding, current state, compaction and listing.

A log message has a key (the sale id as 8 big-endian bytes) and a value (the whole
sale as UTF-8 JSON, or a tombstone).  Creates and updates look the same; a
tombstone deletes the key.  Each message is classified once as ``row``,
``tombstone`` or ``corrupt``; corrupt messages never delete anything and are kept
aside with their raw bytes.  A message whose key does not fit a sale id is corrupt too,
even without a value.

All state is per key, and a key always stays in one log partition, so "last
message per key" is an aggregate by key ordered by offset.  It runs as a partial
(map-side) aggregate followed by one shuffle on the key, which holds however hot a
store, customer or product is, since no single sale id is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.codec import decode_key, encode_key, is_tombstone_value, month_key
from tillpoint.operators.ordering import number_rows
from tillpoint.operators.sale_rules import SALE_COLUMNS, SALE_TYPES, with_sale_fields

DEFAULT_AS_OF = dt.date(2025, 6, 30)

DECODED_COLUMNS = ("partition", "offset", "kind") + SALE_COLUMNS

# Reason texts of quarantined messages.
REASON_BAD_KEY = "key is no sale id"
REASON_BAD_UTF8 = "invalid utf-8"
REASON_BAD_JSON = "invalid json"
REASON_NOT_OBJECT = "not a json object"
REASON_FIELD_RULE = "field rule"


def classify_messages(log: DataFrame, *carried: str) -> DataFrame:
    """Every message with its kind, decoded fields, raw value and quarantine reason.

    Columns: partition, offset, timestamp, key, value, kind, reason, sale_id (from
    the key), then the sale fields (null unless kind is 'row') and any ``carried``
    columns of the log.  The classification
    is the expensive step of every log job; batch jobs write its result once and
    read the typed table afterwards."""
    text = F.col("value").cast("string")
    msgs = log.select(
        "key", "value", "partition", "offset", "timestamp", *carried,
        is_tombstone_value(F.col("value")).alias("_tomb"),
        F.is_valid_utf8(text).alias("_utf8"), decode_key(F.col("key")).alias("_id"),
    )
    msgs = with_sale_fields(msgs, F.when(~F.col("_tomb") & F.col("_utf8"), text), with_sale_id=False)
    field_reasons = F.col("field_reasons")
    no_id = F.col("_id").isNull()
    msgs = msgs.withColumn(
        "kind",
        F.when(no_id, F.lit("corrupt"))
        .when(F.col("_tomb"), F.lit("tombstone"))
        .when(F.col("b_obj") & (F.size(field_reasons) == 0), F.lit("row"))
        .otherwise(F.lit("corrupt")),
    )
    reason = (
        F.when(no_id, F.lit(REASON_BAD_KEY))
        .when(F.col("_tomb"), F.lit(None).cast("string"))
        .when(~F.col("_utf8"), F.lit(REASON_BAD_UTF8))
        .when(~F.col("b_json"), F.lit(REASON_BAD_JSON))
        .when(~F.col("b_obj"), F.lit(REASON_NOT_OBJECT))
        .when(F.size(field_reasons) > 0,
              F.concat(F.lit(REASON_FIELD_RULE + ": "), F.array_join(field_reasons, ", ")))
    )
    is_row = F.col("kind") == "row"
    out_fields = [F.when(is_row, F.col(f"b_{c}")).cast(SALE_TYPES[c]).alias(c)
                  for c in SALE_COLUMNS if c != "sale_id"]
    # A filter is not moved past explode.  Moved into the decoding, one on kind or date would
    # repeat it many times over, and planning alone would take minutes.
    decoded = F.struct("kind", reason.alias("reason"), F.col("_id").alias("sale_id"), *out_fields)
    return msgs.select("partition", "offset", "timestamp", "key", "value", *carried,
                       F.explode(F.array(decoded)).alias("_m")).select(
        "partition", "offset", "timestamp", "key", "value", "_m.*", *carried)


def decode_sale_log(log: DataFrame) -> DataFrame:
    """One row per message: partition, offset, kind and the typed sale fields; the
    sale id always comes from the key, never from the payload."""
    return classify_messages(log).select(*DECODED_COLUMNS)


def without_sound_bytes(classified: DataFrame) -> DataFrame:
    """The classified log with key and value of corrupt messages only.  The others' are
    decoded, and would be the larger part of what is written."""
    is_corrupt = F.col("kind") == "corrupt"
    return classified.withColumns({c: F.when(is_corrupt, F.col(c)) for c in ("key", "value")})


def quarantine(classified: DataFrame) -> DataFrame:
    """Corrupt messages with their raw bytes and the reason, for inspection and replay."""
    return classified.where(F.col("kind") == "corrupt").select(
        "partition", "offset", "sale_id", "value", "timestamp", "reason"
    )


def usable_repairs(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """For each quarantined message the first repair, by ``repair_id``, that decodes to
    a row or tombstone under the message's own key, classified in the message's
    place.  Repairs of other messages and those that are still corrupt are left out."""
    named = quarantined.select("partition", "offset", "timestamp", encode_key(F.col("sale_id")).alias("key")).join(
        repairs.select("partition", "offset", "repair_id", "value"), ["partition", "offset"])
    sound = classify_messages(named, "repair_id").where(F.col("kind") != "corrupt")
    first = F.min_by(F.struct(*[c for c in sound.columns if c not in ("partition", "offset")]), "repair_id")
    return sound.groupBy("partition", "offset").agg(first.alias("_r")).select("partition", "offset", "_r.*")


def effective_messages(classified: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Messages that change state: tombstones and rows dated on or before ``as_of``.
    Corrupt messages and future-dated rows neither set nor delete."""
    return classified.where(
        (F.col("kind") == "tombstone")
        | ((F.col("kind") == "row") & (F.col("sale_date") <= F.lit(as_of)))
    )


def last_per_key(msgs: DataFrame) -> DataFrame:
    payload = F.struct(
        F.col("offset"), F.col("partition"), F.col("kind"),
        *[F.col(c) for c in SALE_COLUMNS if c != "sale_id"],
    )
    return (
        msgs.groupBy("sale_id")
        .agg(F.max_by(payload, F.struct("offset", "partition")).alias("_last"))
        .select("sale_id", "_last.*")
    )


def current_sales(classified: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replay the log: per sale id the last effective message wins; a tombstone
    removes the sale.  One row per live sale with its partition and offset."""
    last = last_per_key(effective_messages(classified, as_of))
    return last.where(F.col("kind") == "row").select(*SALE_COLUMNS, "partition", "offset")


def live_ids(classified: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ids of ``current_sales`` alone, found without moving the sales themselves."""
    last = effective_messages(classified, as_of).groupBy("sale_id").agg(
        F.max_by("kind", F.struct("offset", "partition")).alias("kind"))
    return last.where(F.col("kind") == "row").select("sale_id")


def compact_log(log: DataFrame) -> DataFrame:
    """Last message per key whatever its content, tombstones and corrupt values
    included, as a log-compacted topic keeps it."""
    last = F.max_by(F.struct("key", "value", "partition", "offset", "timestamp"),
                    F.struct("offset", "partition"))
    return log.groupBy("key").agg(last.alias("_m")).select("_m.*")


def list_sales(classified: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Live sales in the order the service lists them.  A sale's place is its first
    row after its last tombstone, so an update keeps the place and a re-create after
    a delete moves to the end.  Positions count from 1."""
    eff = effective_messages(classified, as_of).select("sale_id", "partition", "offset", "kind")
    # The last tombstone per sale is an aggregate, joined back on the sale id, so a
    # sale with very many messages is combined map-side rather than in one window.
    last_tomb = (eff.where(F.col("kind") == "tombstone").groupBy("sale_id")
                 .agg(F.max("offset").alias("_last_tomb")))
    places = (
        eff.where(F.col("kind") == "row").join(last_tomb, "sale_id", "left")
        .where(F.col("_last_tomb").isNull() | (F.col("offset") > F.col("_last_tomb")))
        .groupBy("sale_id")
        .agg(F.min(F.struct("partition", "offset")).alias("_place"))
    )
    live = current_sales(classified, as_of).select("sale_id", "sale_date", "sale_total_price")
    placed = live.join(places, "sale_id").select(
        "sale_id", "sale_date", "sale_total_price",
        F.col("_place.partition").alias("_p"), F.col("_place.offset").alias("_o"),
    )
    numbered = number_rows(placed, ["_p", "_o"])
    return numbered.select("position", "sale_id", "sale_date", "sale_total_price")


def apply_tombstones(rows: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop every row that a tombstone of the same sale at a later offset removed,
    in any month; later rows survive and a lone tombstone does nothing.

    The latest tombstone per sale is an aggregate by key, joined back on the key."""
    latest = tombstones.groupBy("sale_id").agg(F.max("offset").alias("_tomb_offset"))
    return rows.join(latest, "sale_id", "left").where(
        F.col("_tomb_offset").isNull() | (F.col("offset") > F.col("_tomb_offset"))
    ).drop("_tomb_offset")


def stage_rows(classified: DataFrame) -> DataFrame:
    """The raw stage: every row message (updates and resends add rows), minus rows
    that a later tombstone of the same key removed.  Future dates stay."""
    rows = classified.where(F.col("kind") == "row")
    tombs = classified.where(F.col("kind") == "tombstone").select("sale_id", "partition", "offset")
    survivors = apply_tombstones(rows, tombs)
    return survivors.select(*SALE_COLUMNS, month_key(F.col("sale_date")).alias("sale_yyyymm"),
                            "partition", "offset")


STAGE_COLUMNS = SALE_COLUMNS + ("sale_yyyymm", "partition", "offset")


def stage_rows_by_month(stage: DataFrame) -> DataFrame:
    """Rows, distinct sales and money per month partition of the stage."""
    return stage.groupBy("sale_yyyymm").agg(
        F.count(F.lit(1)).alias("stage_rows"),
        F.countDistinct("sale_id").alias("distinct_sales"),
        F.sum("sale_total_price").alias("total_price"),
    )


def orphan_references(current: DataFrame, people: DataFrame, products_now: DataFrame,
                      key_map: DataFrame) -> DataFrame:
    """(sale_id, ref, ref_id) for each customer, seller or product a current sale
    names that does not exist.  Each check is an anti-join on the referenced id."""
    def missing(ref: str, col: str, ids: DataFrame) -> DataFrame:
        return (current.select("sale_id", F.col(col).alias("ref_id"))
                .join(ids.select(F.col("_id_").alias("ref_id")).distinct(), "ref_id", "left_anti")
                .select("sale_id", F.lit(ref).alias("ref"), "ref_id"))

    customers = people.where(F.col("role") == "customer").select(F.col("id").alias("_id_"))
    sellers = people.where(F.col("role") == "seller").select(F.col("id").alias("_id_"))
    products = key_map.join(products_now.select(F.col("_id").alias("object_id")), "object_id") \
        .select(F.col("product_id").alias("_id_"))
    return (missing("customer", "customer_id", customers)
            .unionByName(missing("seller", "seller_id", sellers))
            .unionByName(missing("product", "product_id", products)))


def approx_customers_by_store(current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per store: a HyperLogLog estimate of distinct customers and the exact number of
    sales.  Sketches merge map-side, so a store with a large share of all sales
    costs no more than a small one."""
    return current.groupBy("store_name", "store_location", "store_city", "store_country").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_check_quantiles_by_month(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month of sale: approximate median and 90th percentile of the sale total
    (rank error about 1/accuracy) and the exact number of sales."""
    q = F.percentile_approx("sale_total_price", [0.5, 0.9], accuracy)
    return (current.groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("sales"))
            .select("sale_year", "sale_month", F.col("_q")[0].alias("median_check"),
                    F.col("_q")[1].alias("p90_check"), "sales"))


__all__ = [
    "classify_messages", "decode_sale_log", "quarantine", "current_sales", "compact_log",
    "list_sales", "stage_rows", "stage_rows_by_month", "effective_messages", "apply_tombstones", "orphan_references", "approx_customers_by_store",
    "approx_check_quantiles_by_month",
]
