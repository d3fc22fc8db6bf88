"""The sale record and its rules, shared by the log decoder and the sales requests.

A sale is a flat JSON object of fourteen fields.  Ids and the quantity are whole
numbers in 0..4294967295 (JSON integers, integral numbers or strings of them), the
total is a number or numeric string, the date is written year-month-day, the store
fields are JSON strings, ``store_state`` may be null or absent and the store email
must be a valid address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import jsonrules as J
from tillpoint.functions.emails import is_valid_email

ID_FIELDS = ("customer_id", "seller_id", "product_id", "sale_quantity")
STORE_FIELDS = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)
REQUIRED_STORE_FIELDS = tuple(f for f in STORE_FIELDS if f != "store_state")

# Output order of the decoded sale fields.
SALE_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_id",
    "seller_id",
    "product_id",
    "sale_quantity",
    "sale_total_price",
) + STORE_FIELDS

SALE_TYPES = {
    "sale_id": "bigint",
    "sale_date": "date",
    "customer_id": "bigint",
    "seller_id": "bigint",
    "product_id": "bigint",
    "sale_quantity": "bigint",
    "sale_total_price": "double",
    **{f: "string" for f in STORE_FIELDS},
}


def sale_field_kinds(with_sale_id: bool) -> dict[str, str]:
    kinds = {"sale_id": J.INT} if with_sale_id else {}
    kinds.update({f: J.INT for f in ID_FIELDS})
    kinds.update({"sale_total_price": J.NUMBER, "sale_date": J.DATE})
    kinds.update({f: J.STRING for f in STORE_FIELDS})
    return kinds


#: One object without nested values, and nothing after it.
FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}\[\]]*\}[ \t\r\n]*\z"

#: Text that may have been a JSON number, true or false, on a line of its own.
BARE_VALUE = r"(?m)^(?:true|false|-?[0-9][0-9.eE+-]*)$"


def with_plain_sale(df: DataFrame, text: Column, with_sale_id: bool, name: str) -> DataFrame:
    """Add the struct ``name``: the sale in ``text`` where it keeps every rule in the usual
    form, with JSON numbers for numbers.  It is null for any other text, right or wrong.

    This takes one typed parse and few checks, a small part of what all rules take."""
    ids = (("sale_id",) if with_sale_id else ()) + ID_FIELDS
    types = {f: SALE_TYPES[f] for f in ids + ("sale_total_price",) + STORE_FIELDS}
    schema = ", ".join(f"{f} {t}" for f, t in types.items()) + ", sale_date string, _broken string"
    flat = F.when(text.rlike(FLAT_OBJECT), text)
    out = df.withColumn(name, F.from_json(flat, schema, {
        "columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    sale = F.col(name)
    day = F.when(sale["sale_date"].rlike(J.DATE_PATTERN), sale["sale_date"].try_cast("date"))
    sound = sale["_broken"].isNull() & (F.year(day) > 0)
    for f in ids:
        sound &= J.in_uint32(sale[f])
    # Zero may carry a sign, and a number out of range is infinite; all rules settle those.
    sound &= F.abs(sale["sale_total_price"]).between(1e-300, 1e300)
    for f in REQUIRED_STORE_FIELDS:
        sound &= sale[f].isNotNull()
    sound &= ~F.concat_ws("\n", *[sale[f] for f in STORE_FIELDS]).rlike(BARE_VALUE) & is_valid_email(sale["store_email"])
    return out.withColumn(name, F.when(sound, F.struct(*[sale[f].alias(f) for f in types], day.alias("sale_date"))))


def _by_all_rules(text: Column, kinds: dict[str, str]) -> Column:
    """The typed fields of any ``text`` with ``json``, ``obj`` and ``reasons``."""
    def check(v: Column, s: Column, t: Column, x: Column) -> Column:
        checks: list[tuple[Column, str]] = []
        for f, kind in kinds.items():
            has = F.coalesce(t[f] != F.lit("VOID"), F.lit(False))
            if f != "store_state":
                checks.append((~has, f"missing:{f}"))
            checks.append((has & x[f].isNull(), f"type:{f}"))
            if kind == J.INT:
                checks.append((x[f].isNotNull() & ~J.in_uint32(x[f]), f"range:{f}"))
        checks.append((x["store_email"].isNotNull() & ~is_valid_email(x["store_email"]), "email"))
        return F.struct(v.isNotNull().alias("json"), s.isNotNull().alias("obj"),
                        J.reasons_array(*checks).alias("reasons"), *[x[f].alias(f) for f in kinds])

    return J.checked_fields(text, kinds, check)


def with_sale_fields(df: DataFrame, text: Column, with_sale_id: bool, prefix: str = "b") -> DataFrame:
    """Parse sale JSON ``text``: adds typed fields ``<prefix>_<name>``, the flags
    ``<prefix>_json`` (one JSON value) and ``<prefix>_obj`` (an object), and
    ``field_reasons``, the sorted list of broken field rules (missing:, type:, range:, email).

    ``with_sale_id`` checks the body's own sale_id as well (requests); the log takes
    the id from the message key instead."""
    J.last_key_counts(df)
    kinds, name = sale_field_kinds(with_sale_id), f"{prefix}_sale"
    plain, yes = F.col(name), F.lit(True)
    known = F.struct(yes.alias("json"), yes.alias("obj"), F.array().cast("array<string>").alias("reasons"),
                     *[plain[f].alias(f) for f in kinds])
    out = with_plain_sale(df, text, with_sale_id, name).withColumn(
        name, F.when(plain.isNotNull(), known).when(text.isNotNull(), _by_all_rules(text, kinds)))
    return out.select(*df.columns, *[F.coalesce(plain[f], F.lit(False)).alias(f"{prefix}_{f}") for f in ("json", "obj")],
                      *[plain[f].alias(f"{prefix}_{f}") for f in kinds],
                      plain["reasons"].alias("field_reasons"))
