"""Strict JSON parsing.

Spark's typed JSON reader is permissive: it coerces numbers to strings and strings to decimals, and
ignores trailing content after the first value. Parsing values as variants first preserves their
JSON type, so a type mismatch can be distinguished from a null.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
ISO_TIMESTAMP_NTZ_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def parse_objects(spark: SparkSession, text: Column) -> Column:
    """Parse JSON into an array of variant maps, or null unless it is exactly one well-formed array of objects."""
    return _parse(
        spark,
        text,
        "array<map<string,variant>>",
        '[{"mark":"%s"}]',
        mark_in=lambda value: F.get(value, 0)["mark"],
        accept=lambda objects: F.forall(objects, lambda element: element.isNotNull()),
    )


def parse_entries(spark: SparkSession, text: Column, key: str) -> Column:
    """Extract the variant array under a top-level key, or null unless the text is exactly one well-formed object."""
    sentinel_template = f'{{"{key}":["%s"]}}'
    return _parse(
        spark,
        text,
        f"struct<{key}:array<variant>>",
        sentinel_template,
        lambda value: F.get(value[key], 0),
    )[key]


def _parse(
    spark: SparkSession,
    text: Column,
    data_type: str,
    sentinel_template: str,
    mark_in: Callable[[Column], Column],
    accept: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Parse JSON text by wrapping it between two sentinels in a three-element array.

    Each sentinel is ``sentinel_template`` filled with the text's own digest, so the input cannot
    forge it. All three elements parse into one array only if the text is a single complete value,
    with no truncation, trailing content or unmatched closing brackets.
    """
    # JSON permits duplicate keys, but Spark only allows them in variants through a session-wide setting.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope_type = f"struct<values:array<{data_type}>,error:string>"

    def parse_with_sentinels(digest: Column) -> Column:
        def extract_value(parsed: Column) -> Column:
            before, value, after = (
                F.get(parsed["values"], index) for index in range(3)
            )
            sentinels_match = (mark_in(before).cast("string") == digest) & (
                mark_in(after).cast("string") == digest
            )
            is_well_formed = (
                parsed["error"].isNull()
                & (F.array_size(parsed["values"]) == 3)
                & sentinels_match
            )
            return F.when(is_well_formed & accept(value), value)

        sentinel = F.format_string(sentinel_template, digest)
        parts = (
            F.lit('{"values":['),
            sentinel,
            F.lit(","),
            F.try_validate_utf8(text),
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        return F.transform(
            F.array(F.from_json(F.concat(*parts), envelope_type, PARSER_OPTIONS)),
            extract_value,
        )[0]

    # Bind the digest and envelope as lambda arguments so each is evaluated once, however often it is referenced.
    return F.transform(F.array(F.sha2(text, 256)), parse_with_sentinels)[0]


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if it has the wrong JSON type or does not fit.

    Decimals round half away from zero. Integers must be whole numbers, and timestamps ISO 8601 without a time zone.
    """
    converted = value.try_cast(data_type)
    if data_type.startswith("array"):
        return converted
    variant_type = F.schema_of_variant(value)
    # JSON numbers parse as BIGINT, DECIMAL or DOUBLE, and no other type parsed from JSON starts with a D.
    is_integer = variant_type == "BIGINT"
    is_real = variant_type.startswith("D")
    match data_type:
        case "string" | "boolean":
            is_valid = variant_type == data_type.upper()
        case "timestamp_ntz":
            is_valid = value.cast("string").rlike(ISO_TIMESTAMP_NTZ_PATTERN)
        case "int" | "bigint":
            # Detect a fractional part from the scale for decimals and from the value for doubles.
            is_valid = variant_type.rlike(r"^(BIGINT|DOUBLE|DECIMAL\(\d+,0\))$") & (
                value.try_cast("double") == converted
            )
        case "double":
            is_valid = is_integer | (is_real & (F.abs(converted) < math.inf))
        case _:
            is_valid = is_integer | is_real
    return F.when(is_valid, converted)
