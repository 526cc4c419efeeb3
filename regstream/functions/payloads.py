"""Parse topic records into typed registration and sale rows.

Parsing is permissive and per field: a field that is missing, JSON null or of
the wrong JSON type becomes NULL while the others are kept, and a payload that
is not one complete JSON object gives NULL for every field. Works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstream.functions import schemas
from regstream.functions.text import iso_timestamp, latin1_text, to_second, utf8_text

# Strict JSON numbers: quoted "NaN" or "Infinity" is text, not a number.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


END = "end of payload"


def _parsed(text: Column, payload: T.StructType) -> Column:
    """`text` parsed as the first of two elements of an array, of which the second holds a hash of the text.

    If that is not where the array's second and last element should be, the text was not
    one complete value. Text fields are read as variants, which keep the JSON type.
    """
    as_variant = lambda f: T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
    element = T.StructType([*(as_variant(f) for f in payload), T.StructField(END, T.LongType())])
    return F.from_json(_marked(text), T.ArrayType(element), JSON_OPTIONS)


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def _is_object(parsed: Column, text: Column) -> Column:
    """True when `_parsed` found one complete object in `text`."""
    ended = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END] == F.xxhash64(text))
    return F.coalesce(ended & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object and nothing else (NULL or '' are not)."""
    return _is_object(_parsed(text, T.StructType([])), text)


def _typed(parsed: Column, text: Column, schema: T.StructType) -> Column:
    """The payload of a `_parsed` value under `schema`; NULL unless it is one complete object."""

    def field(f: T.StructField) -> Column:
        value = F.get(parsed, F.lit(0))[f.name]
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(f.dataType, T.StringType) else value

    return F.when(_is_object(parsed, text), F.struct(*(field(f).alias(f.name) for f in schema)))


def parse_fields(text: Column, schema: T.StructType) -> Column:
    """The flat JSON object in `text` under `schema`, as `with_parsed` gives it, for few fields."""
    return _typed(_parsed(text, schema), text, schema)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The nested JSON object in `text` under `schema`, or NULL when it is not one complete object."""
    return F.when(is_json_object(text), F.from_json(text, schema, JSON_OPTIONS))


def with_parsed(df: DataFrame, text: Column, schema: T.StructType, name: str = "_payload") -> DataFrame:
    """Add the JSON object in `text` as struct column `name` (NULL when it is not one), parsed once per row.

    The parser's result comes out of a generator (one row in, one row out).
    Filters on fields derived from it therefore stay above the parse: the
    optimizer can neither push them beneath it, where they would repeat the
    JSON parse for every reference, nor below a repartition that spreads the
    parsing work.
    """
    rows = df.select("*", F.inline(F.array(F.struct(_parsed(text, schema).alias("_json")))))
    return rows.select(*df.columns, _typed(F.col("_json"), text, schema).alias(name))


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add `value` as column `name` out of a generator, so that it is evaluated once per row wherever it is used."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def with_field_types(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column `name`: the top-level fields of the JSON object in `text` with their JSON types; NULL unless it is one complete object.

    An array of (field, json_type), of a repeated name the first. Types are
    string, number, boolean, object, array and null.
    """
    told = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    kinds = F.create_map(*(F.lit(x) for pair in told.items() for x in pair))

    def kind(value: Column) -> Column:
        # The type is looked up by its name, so that each value is examined only once.
        type_name = F.substring_index(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1)
        return F.coalesce(F.try_element_at(kinds, type_name), F.lit("number"))

    # Functions over arrays would parse the text again for each element.
    rows = _once(df, F.from_json(_marked(text), T.ArrayType(T.MapType(T.StringType(), T.VariantType())), JSON_OPTIONS), "_maps")
    rows = _once(rows, F.map_keys(F.get("_maps", F.lit(0))), "_names")
    end = F.filter(F.map_entries(F.get("_maps", F.lit(1))), lambda e: e["key"] == END)
    ended = (F.size("_maps") == 2) & (F.get(end, F.lit(0))["value"].try_cast("long") == F.xxhash64(text))
    first = F.filter(F.map_entries(F.get("_maps", F.lit(0))), lambda e, k: F.array_position("_names", e["key"]) == k + 1)
    types = F.transform(first, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("json_type")))
    return _once(rows, F.when(ended, types), name).drop("_maps", "_names")


def with_raw_text(records: DataFrame, charset: str = "utf-8") -> DataFrame:
    """Add `raw_text`: the value bytes as text (UTF-8 by default, or ISO-8859-1)."""
    if charset.lower().replace("_", "-") in ("utf-8", "utf8"):
        text = utf8_text("value")
    elif charset.lower().replace("_", "-") in ("iso-8859-1", "latin-1", "latin1"):
        text = latin1_text("value")
    else:
        text = F.decode(F.col("value"), charset)
    return records.withColumn("raw_text", text)


def _record_columns(keep: list[str] | None) -> tuple[list[str], list[str]]:
    """The columns to carry along, and those of them that records have before parsing."""
    keep = list(keep or [])
    return keep, [name for name in keep if name != "is_object"]


def parse_registrations(
    records: DataFrame, keep: list[str] | None = None, charset: str = "utf-8", fields: list[str] | None = None
) -> DataFrame:
    """One row per registration record: coordinates, raw text, the user fields and registration_ts.

    `fields` limits parsing to the user fields a job needs (all 13 by default):
    the JSON is still scanned once, but only those values are converted.
    `keep` names extra record columns to carry along (for example `value` or `topic`);
    `is_object` there tells whether the text is one complete JSON object.
    """
    keep, extra = _record_columns(keep)
    wanted = [f for f in schemas.USER_FIELD_NAMES if fields is None or f in fields]
    payload = T.StructType([schemas.REGISTRATION_PAYLOAD[f] for f in wanted])
    staged = with_parsed(
        with_raw_text(records, charset).select(
            "partition", "offset", F.col("timestamp").alias("arrival_ts"), "raw_text", *extra
        ),
        F.col("raw_text"),
        payload,
    )
    columns = [
        iso_timestamp(F.col("_payload.registration_dttm")).alias("registration_dttm")
        if name == "registration_dttm"
        else F.col(f"_payload.{name}").alias(name)
        for name in wanted
    ]
    staged = staged.withColumn("is_object", F.col("_payload").isNotNull())
    parsed = staged.select("partition", "offset", "arrival_ts", "raw_text", *columns, *keep)
    if "registration_dttm" in wanted:
        parsed = parsed.withColumn("registration_ts", to_second("registration_dttm"))
        wanted = wanted + ["registration_ts"]
    return parsed.select("partition", "offset", "arrival_ts", "raw_text", *wanted, *keep)


def parse_sales(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sale record: coordinates, raw text, sale_dt, price, user_id and sale_ts; `keep` as above."""
    keep, extra = _record_columns(keep)
    staged = with_parsed(
        with_raw_text(records).select("partition", "offset", F.col("timestamp").alias("arrival_ts"), "raw_text", *extra),
        F.col("raw_text"),
        schemas.SALE_PAYLOAD,
    )
    return staged.withColumn("is_object", F.col("_payload").isNotNull()).select(
        "partition",
        "offset",
        "arrival_ts",
        "raw_text",
        F.col("_payload.sale_dt").alias("sale_dt"),
        F.col("_payload.price").alias("price"),
        F.col("_payload.user_id").alias("user_id"),
        to_second(iso_timestamp(F.col("_payload.sale_dt"))).alias("sale_ts"),
        *keep,
    )


def payload_problem(value: Column, raw_text: Column, is_object: Column | None = None) -> Column:
    """First payload-level problem of a record, or NULL: null_value, empty, invalid_utf8, not_json.

    `is_object` spares a second look at a text that is parsed already.
    """
    is_object = is_json_object(raw_text) if is_object is None else is_object
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(raw_text.isNull(), F.lit("invalid_utf8"))
        .when(~is_object, F.lit("not_json"))
    )


def registration_problem(value: Column, raw_text: Column, is_object: Column | None = None) -> Column:
    """First reason a parsed registration cannot be counted, or NULL when it can."""
    return F.coalesce(
        payload_problem(value, raw_text, is_object),
        F.when(F.col("id").isNull(), F.lit("no_id")).when(
            F.col("registration_dttm").isNull(), F.lit("bad_time")
        ),
    )


def sale_problem(value: Column, raw_text: Column, is_object: Column | None = None) -> Column:
    """First reason a parsed sale cannot be used, or NULL when it can."""
    return F.coalesce(
        payload_problem(value, raw_text, is_object),
        F.when(F.col("user_id").isNull(), F.lit("no_user_id"))
        .when(F.col("sale_ts").isNull(), F.lit("bad_sale_dt"))
        .when(F.col("price").isNull(), F.lit("bad_price")),
    )
