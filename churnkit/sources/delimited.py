"""Semicolon-separated text files with a header, as the feature builder exchanges them.

Writing keeps text exactly (no trimming; empty text is quoted, so it stays
distinct from null) and writes doubles with Java's shortest round-trip form, so a
file read back with its declared types gives the same rows.  Reading first takes
every field as text, turns the warehouse null tokens into null, then parses each
column by its declared type; a field that does not parse fails the job instead of
becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as null in every column of an exported table.
NULL_TOKENS = ("\\N", "None", "NA", "NaN", "")

EXPORT_NULL = "\\N"

# Stands in for a quoted empty field while reading, so it stays apart from an unquoted one (null).
_EMPTY_MARK = "\u0000empty\u0000"


def write_delimited(df: DataFrame, path: str, null_value: str = EXPORT_NULL, header: bool = True,
                    sep: str = ";", mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 text: header line, ``sep``-separated fields, ``null_value`` for null."""
    out = df.select(*[
        (F.date_format(F.col(f.name), "yyyy-MM-dd") if isinstance(f.dataType, T.DateType) else F.col(f.name))
        .alias(f.name)
        for f in df.schema.fields
    ])
    (
        out.write.mode(mode)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _parse(field: Column, data_type: T.DataType, name: str) -> Column:
    if isinstance(data_type, T.StringType):
        return field
    if isinstance(data_type, T.DateType):
        parsed = F.try_to_timestamp(field, F.lit("yyyy-MM-dd")).cast("date")
    else:
        parsed = field.try_cast(data_type)
    bad = F.raise_error(F.concat(F.lit(f"column {name}: cannot parse "), field))
    return F.when(field.isNotNull() & parsed.isNull(), bad.cast(data_type)).otherwise(parsed)


def read_delimited(spark: SparkSession, path: str, schema: str, null_tokens=NULL_TOKENS, sep: str = ";",
                   multi_line: bool = False, header: bool = True) -> DataFrame:
    """Read a delimited file by its declared DDL ``schema``; tokens in ``null_tokens`` are null.

    An unquoted empty field is null; a quoted empty field is empty text, unless the
    empty string is among ``null_tokens``.
    """
    declared = spark.createDataFrame([], schema).schema
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in declared.fields])
    raw = (
        spark.read.schema(as_text)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    tokens = [t for t in null_tokens]
    cols = []
    for f in declared.fields:
        text = F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
        field = F.when(~F.coalesce(text.isin(*tokens), F.lit(True)), text) if tokens else text
        cols.append(_parse(field, f.dataType, f.name).alias(f.name))
    return raw.select(*cols)
