"""Serialize tables to line-delimited text extracts, and parse those lines into typed rows.

Each line is parsed and validated independently, so an unclosed quote can't corrupt subsequent
records, and a file of any size can be split across tasks.

JSON lines contain one object each, and missing fields are null. CSV lines contain the declared
columns in order, with an optional header. Strings may be quoted, with embedded quotes doubled. Line
feeds, carriage returns and backslashes are escaped as ``\\n``, ``\\r`` and two backslashes. An
empty field or ``\\N`` is null, and ``""`` is an empty string.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FORMATS = ("json", "csv")

_LINE_BREAKS = {"\n": r"\n", "\r": r"\r"}
# Spark's built-in CSV parser accepts unclosed quotes and drops NUL characters.
_NEXT_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_CORRUPT_RECORD_COLUMN = "_unparsed"

# A cast alone would also accept "2026" or "2026-02-03 anything" as a date.
_DATE_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d"
_TEMPORAL_PATTERNS = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}

# Decimals are first parsed at a higher scale than declared, to prevent silent rounding.
_HIGH_PRECISION_DECIMAL = DecimalType(38, 18)


def _check_format(form: str, schema: StructType) -> None:
    if form not in FORMATS:
        raise ValueError(f"an extract is one of {FORMATS}, not {form!r}")
    nested = [
        field.name for field in schema if not isinstance(field.dataType, AtomicType)
    ]
    if form == "csv" and nested:
        raise ValueError(f"CSV can't hold the nested columns {nested}; use JSON")


def _quote(text: Column) -> Column:
    for char, escaped in {"\\": "\\\\", '"': '""', **_LINE_BREAKS}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(~field.isin("", r"\N"), field)


def _unescape(text: Column) -> Column:
    def unescape_line_breaks(segment: Column) -> Column:
        for char, escaped in _LINE_BREAKS.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(char))
        return segment

    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_line_breaks), "\\"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def to_lines(df: DataFrame, form: str, *extra_columns: Column) -> DataFrame:
    """Serialize each row to a ``value`` column for ``write.text``, plus any ``extra_columns``."""
    _check_format(form, df.schema)

    def serialize_field(field: StructField) -> Column:
        value, kind = F.col(field.name), field.dataType
        if form == "json":
            return value.cast("string") if kind in _TEMPORAL_PATTERNS else value
        text = _quote(value) if kind == StringType() else value.cast("string")
        return F.coalesce(text, F.lit(""))

    fields = [serialize_field(field).alias(field.name) for field in df.schema]
    line = F.to_json(F.struct(*fields)) if form == "json" else F.concat_ws(",", *fields)
    return df.select(line.alias("value"), *extra_columns)


def read_lines(
    spark: SparkSession, path: str, schema: StructType, form: str
) -> DataFrame:
    """Read all lines from a file or directory, keeping blank lines and dropping CSV headers."""
    lines = spark.read.text(path).select("value")
    return (
        lines.filter(F.col("value") != ",".join(schema.names))
        if form == "csv"
        else lines
    )


def _parse_lines(
    lines: DataFrame, schema: StructType, form: str
) -> tuple[DataFrame, list[Column], Column]:
    """Return the parsed DataFrame, its loosely typed fields, and a flag for well-formed records."""
    line = F.col("value")
    if form == "csv":
        tokens = F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(_NEXT_CSV_FIELD)
        )
        values = [_unquote(F.get("found", i)) for i in range(len(schema))]
        is_well_formed = (F.size("found") == len(schema)) & (
            F.array_join("found", ",") == line
        )
        return lines.withColumn("found", tokens), values, is_well_formed

    def widen_type(kind: DataType) -> DataType:
        if isinstance(kind, DecimalType):
            return _HIGH_PRECISION_DECIMAL
        return StringType() if kind in _TEMPORAL_PATTERNS else kind

    json_schema = StructType(
        [StructField(field.name, widen_type(field.dataType)) for field in schema]
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowSingleQuotes": "false",
    }
    fields = F.from_json(
        line, json_schema.add(_CORRUPT_RECORD_COLUMN, StringType()), options
    )
    # The parser stops after one object and would silently drop a second one on the same line.
    is_single_object = F.json_array_length(
        F.concat(F.lit("["), line, F.lit("]"))
    ).eqNullSafe(1)
    is_well_formed = (
        F.col("fields").isNotNull()
        & F.col("fields")[_CORRUPT_RECORD_COLUMN].isNull()
        & is_single_object
    )
    values = [F.col("fields")[name] for name in schema.names]
    return lines.withColumn("fields", fields), values, is_well_formed


def _cast_lossless(value: Column, kind: DataType) -> Column:
    """Cast a value to its declared type, or return null if it can't be represented exactly."""
    if kind in _TEMPORAL_PATTERNS:
        return F.when(
            value.rlike(rf"\A{_TEMPORAL_PATTERNS[kind]}\z"), value.try_cast(kind)
        )
    if isinstance(kind, DecimalType):
        return F.when(
            value.try_cast(kind) == value.try_cast(_HIGH_PRECISION_DECIMAL),
            value.try_cast(kind),
        )
    return value.try_cast(kind)


def _amount(text: Column, kind: DecimalType) -> Column:
    """Parse a decimal string like :func:`_cast_lossless`, casting only once if it fits the scale."""
    point_position = F.instr(text, ".")
    fits_scale = (point_position == 0) | (
        F.octet_length(text) - point_position <= kind.scale
    )
    is_exact = fits_scale & ~text.contains("e") & ~text.contains("E")
    amount = F.when(is_exact, text.try_cast(kind)).otherwise(_cast_lossless(text, kind))
    return F.when(text.isNotNull(), amount)


def parse_lines(
    lines: DataFrame, schema: StructType, form: str, required: Collection[str] = ()
) -> DataFrame:
    """Parse each line into a typed ``record``, or its ``raw`` text and an error in ``fault``.

    A line is rejected if it isn't valid UTF-8, isn't exactly one record with the schema's fields,
    has a value that doesn't fit its type, or has a null ``required`` field. Values are not trimmed.
    """
    _check_format(form, schema)
    parsed_df, values, is_well_formed = _parse_lines(lines, schema, form)
    error = F.col("fault")
    indexed_fields = list(enumerate(schema))

    def cast_field(value: Column, kind: DataType) -> Column:
        if form == "csv" and kind == StringType():
            return _unescape(value)
        if form == "csv" and isinstance(kind, DecimalType):
            return _amount(value, kind)
        return _cast_lossless(value, kind)

    first_error = F.when(~F.is_valid_utf8("value"), "not UTF-8")
    first_error = first_error.when(~F.col("is_whole"), "malformed record")
    for i, field in indexed_fields:
        name = field.name
        type_name = field.dataType.simpleString()
        is_null = F.isnull(f"typed_{i}")
        if type_name != "string":
            first_error = first_error.when(
                is_null & F.col(f"given_{i}"), f"{name} is no {type_name}"
            )
        if name in required:
            first_error = first_error.when(is_null, f"{name} is missing")
    record = F.struct(
        *(F.col(f"typed_{i}").alias(field.name) for i, field in indexed_fields)
    )
    # Each projection copies the row, so keep columns flat and select only those still needed.
    fields = (value.alias(f"field_{i}") for i, value in enumerate(values))
    typed_df = parsed_df.select(
        "value", is_well_formed.alias("is_whole"), *fields
    ).select(
        "value",
        "is_whole",
        *(
            cast_field(F.col(f"field_{i}"), field.dataType).alias(f"typed_{i}")
            for i, field in indexed_fields
        ),
        *(F.isnotnull(f"field_{i}").alias(f"given_{i}") for i, _ in indexed_fields),
    )
    return typed_df.withColumn("fault", first_error).select(
        F.when(error.isNull(), record).alias("record"),
        F.when(error.isNotNull(), F.col("value")).alias("raw"),
        error,
    )
