"""Raw indicator files, parsed from their landed lines.

The three files are ';'-separated, unquoted, with a header on line 1 that
starts with a byte-order mark. Fields are bound by position (two header names
embed URLs). A field that is missing, empty or unparsable becomes null; text
is kept as stored; numbers ignore outer white space and use '.' as the
decimal mark; dates are dd/MM/yyyy and only their year is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REGIONAL_ACCESS = "regional_access.csv"
DEVELOPMENT_SERIES = "development_series.csv"
DIGITAL_INDICATORS = "digital_indicators.csv"
INDICATOR_FILES = [REGIONAL_ACCESS, DEVELOPMENT_SERIES, DIGITAL_INDICATORS]

# Natural key columns of each parsed file.
NATURAL_KEYS = {
    REGIONAL_ACCESS: ["locality", "yr"],
    DEVELOPMENT_SERIES: ["indicator", "geo", "yr"],
    DIGITAL_INDICATORS: ["indicator", "geo", "yr"],
}


def data_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """The file's lines after the header, without a byte-order mark, split on ';'."""
    text = F.regexp_replace("line", "^﻿", "")
    return (lines.where((F.col("file_name") == file_name) & (F.col("line_no") > 1))
            .select("line_no", text.alias("_text"))
            .where(F.col("_text") != "")
            .select("line_no", F.split("_text", ";", -1).alias("_f")))


def _raw(i: int) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(i))


def text_field(i: int) -> Column:
    v = _raw(i)
    return F.when(v != "", v)


def _stripped(i: int) -> Column:
    return F.regexp_replace(_raw(i), r"^\s+|\s+$", "")


def number_field(i: int, dtype: str) -> Column:
    return _stripped(i).try_cast(dtype)


def year_field(i: int) -> Column:
    return F.year(F.try_to_date(_stripped(i), "dd/MM/yyyy"))


# Typed fields of each file by position: (column, kind, 1-based field, type).
FIELDS = {
    REGIONAL_ACCESS: [("locality", "text", 1, None), ("yr", "year", 2, None), ("accesses", "number", 3, "bigint"),
                      ("population", "number", 4, "bigint"), ("ratio", "number", 5, "decimal(9,4)")],
    DEVELOPMENT_SERIES: [("yr", "year", 1, None), ("indicator", "text", 2, None), ("geo", "text", 3, None),
                         ("value", "number", 4, "decimal(20,9)")],
    DIGITAL_INDICATORS: [("indicator", "text", 1, None), ("geo", "text", 2, None), ("yr", "number", 3, "int"),
                         ("value", "number", 4, "decimal(20,9)"), ("unit", "text", 5, None)],
}


def typed_fields(file_name: str) -> list[Column]:
    """The file's typed columns, read by position from the split fields."""
    out = []
    for name, kind, i, dtype in FIELDS[file_name]:
        if kind == "text":
            out.append(text_field(i).alias(name))
        elif kind == "year":
            out.append(year_field(i).cast("int").alias(name))
        else:
            out.append(number_field(i, dtype).alias(name))
    return out


def parse_regional_access(lines: DataFrame) -> DataFrame:
    """Typed rows of the regional access file: line_no, locality, yr, accesses, population, ratio."""
    return data_lines(lines, REGIONAL_ACCESS).select("line_no", *typed_fields(REGIONAL_ACCESS))


def parse_development_series(lines: DataFrame) -> DataFrame:
    """Typed rows of the development series file: line_no, yr, indicator, geo, value."""
    return data_lines(lines, DEVELOPMENT_SERIES).select("line_no", *typed_fields(DEVELOPMENT_SERIES))


def parse_digital_indicators(lines: DataFrame) -> DataFrame:
    """Typed rows of the digital indicators file: line_no, indicator, geo, yr, value, unit."""
    return data_lines(lines, DIGITAL_INDICATORS).select("line_no", *typed_fields(DIGITAL_INDICATORS))


def read_indicator_file(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read one indicator file straight from CSV (';', header, no quoting),
    binding fields by position, with the same typed columns as the line parsers
    (without line numbers). Spark's CSV reader drops the byte-order mark and
    handles CRLF line ends."""
    width = max(i for _, _, i, _ in FIELDS[file_name])
    raw = (spark.read.option("sep", ";").option("header", True).option("quote", "\u0000")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE")
           .schema(", ".join(f"_c{i} string" for i in range(1, width + 1))).csv(path))
    fields = F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(1, width + 1)])
    return raw.select(fields.alias("_f")).select(*typed_fields(file_name))


PARSERS = {
    REGIONAL_ACCESS: parse_regional_access,
    DEVELOPMENT_SERIES: parse_development_series,
    DIGITAL_INDICATORS: parse_digital_indicators,
}
