"""Typed field rules over JSON text, evaluated as Spark column expressions.

Request bodies and log payloads arrive as JSON text whose fields may carry the
wrong JSON type ("three" for a quantity, 5 for a store name).  Spark's
``from_json`` cannot tell a JSON string from a JSON number once both land in a
string column, so the text is parsed once into a VARIANT, cast in one step to a
struct of VARIANT fields, and each field's JSON type is read with
``schema_of_variant`` ('STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN',
'VOID' for JSON null; SQL null when the key is absent).  Everything stays in the
JVM; no Python runs per row.

``with_json_fields`` adds, per declared field ``f`` and a column prefix ``p``:

* ``p_sent_f``  the key is present, even with a null value;
* ``p_has_f``   the key is present with a non-null value;
* ``p_f``       the typed value, null when absent, null or of the wrong type;

plus ``p_json`` (the text is valid JSON) and ``p_obj`` (it is one JSON object).
A field is of the wrong type exactly when ``p_has_f`` holds and ``p_f`` is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound of the unsigned 32-bit ids and quantities the stores accept.
UINT32_MAX = 4294967295

# Field kinds: whole numbers (JSON integers, integral numbers or strings of them),
# numbers (JSON numbers or numeric strings), JSON strings, and year-month-day dates
# with one- or two-digit month and day.
INT, NUMBER, STRING, DATE = "int", "number", "string", "date"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Text that counts as a number: plain or with an exponent, but no NaN, Infinity or suffix.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def typed_value(t: Column, fv: Column, kind: str) -> Column:
    """The value of the VARIANT ``fv``, whose JSON type name is ``t``, as a field of ``kind``;
    null when it is of the wrong type."""
    text_value = F.when(t == "STRING", F.try_variant_get(fv, "$", "string"))
    if kind == STRING:
        return text_value
    if kind == DATE:
        return F.when(text_value.rlike(DATE_PATTERN), F.try_to_date(text_value, "yyyy-M-d"))
    number_text = F.when(F.trim(text_value).rlike(NUMBER_PATTERN), F.trim(text_value))
    if kind == INT:
        d = F.coalesce(F.when(_is_number_type(t), F.try_variant_get(fv, "$", "decimal(38,18)")),
                       number_text.try_cast("decimal(38,18)"))
        return F.when(d == F.floor(d), d.try_cast("bigint"))
    if kind == NUMBER:
        return F.coalesce(F.when(_is_number_type(t), F.try_variant_get(fv, "$", "double")),
                          number_text.try_cast("double"))
    raise ValueError(f"unknown field kind {kind}")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` names it, and only
    where the result is needed: in a branch of a condition, for the rows that take it."""
    return F.transform(F.array(value), use)[0]


def _enclosed(text: Column, end: Column) -> Column:
    """``text`` parsed in an array that its own hash closes, so nothing may follow its one value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))


def _first_value(whole: Column, end: Column) -> Column:
    return F.when(F.try_variant_get(whole, "$[1]", "string") == end, F.try_variant_get(whole, "$[0]", "variant"))


def checked_fields(text: Column, fields: dict[str, str], check: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``check`` of the one JSON value in ``text``: it gets the value, its fields as a struct of
    VARIANT (null unless it is an object), their JSON type names and their typed values.

    One expression in place of the columns of ``with_json_fields``, for texts of which few need it."""
    struct_type = "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"
    end = F.hex(F.xxhash64(text))
    return let(_enclosed(text, end), lambda whole: let(_first_value(whole, end), lambda v: let(
        F.try_variant_get(v, "$", struct_type), lambda s: let(
            F.struct(*[F.schema_of_variant(s[f]).alias(f) for f in fields]), lambda t: let(
                F.struct(*[typed_value(t[f], s[f], kind).alias(f) for f, kind in fields.items()]),
                lambda x: check(v, s, t, x))))))


def last_key_counts(df: DataFrame) -> None:
    """Of a key that an object repeats, the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_value(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the VARIANT ``name``: the one JSON value that ``text`` consists of, else null.
    The column it is taken from, ``name`` and ``_w``, stays for the caller to drop."""
    last_key_counts(df)
    end = F.hex(F.xxhash64(text))
    return df.withColumn(f"{name}_w", _enclosed(text, end)).withColumn(name, _first_value(F.col(f"{name}_w"), end))


def with_json_fields(df: DataFrame, text: Column, fields: dict[str, str], prefix: str) -> DataFrame:
    """Parse ``text`` and add presence flags and typed values of ``fields``."""
    p = prefix
    struct_type = "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"
    out = with_json_value(df, text, f"{p}_v")
    out = out.withColumn(f"{p}_s", F.try_variant_get(F.col(f"{p}_v"), "$", struct_type))
    out = out.withColumn(f"{p}_json", F.col(f"{p}_v").isNotNull()).withColumn(f"{p}_obj", F.col(f"{p}_s").isNotNull())

    # Stage 1: the JSON type name of each field.
    out = out.select("*", *[F.schema_of_variant(F.col(f"{p}_s").getField(f)).alias(f"{p}_t_{f}") for f in fields])

    # Stage 2: presence flags and typed values.  Text is extracted only from JSON
    # strings and numbers only from JSON numbers, so each value is cast once.
    stage2 = []
    drop = [f"{p}_v_w", f"{p}_v", f"{p}_s"]
    for f, kind in fields.items():
        t, fv = F.col(f"{p}_t_{f}"), F.col(f"{p}_s").getField(f)
        stage2.append(t.isNotNull().alias(f"{p}_sent_{f}"))
        stage2.append(F.coalesce(t != F.lit("VOID"), F.lit(False)).alias(f"{p}_has_{f}"))
        stage2.append(typed_value(t, fv, kind).alias(f"{p}_{f}"))
        drop.append(f"{p}_t_{f}")
    out = out.select("*", *stage2)
    return out.drop(*drop)


def in_uint32(x: Column) -> Column:
    return x.between(0, UINT32_MAX)


def wrong_type(prefix: str, f: str) -> Column:
    return F.col(f"{prefix}_has_{f}") & F.col(f"{prefix}_{f}").isNull()


def reasons_array(*pairs: tuple[Column, str | Column]) -> Column:
    """Sorted distinct array of the reason texts whose condition holds."""
    items = [F.when(cond, F.lit(r) if isinstance(r, str) else r) for cond, r in pairs]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))
