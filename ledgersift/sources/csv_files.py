"""Batch and streaming readers, and writers, for CSV files that share a header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    isnan,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    replace,
    size,
    when,
)

from ledgersift import storage
from ledgersift.functions import csv_text
from ledgersift.functions.columns import named
from ledgersift.operators.conformance import INVALID_COLUMNS, cast_columns, infer_types
from ledgersift.runtime import fills_all_cores
from ledgersift.schema import RECORD, SOURCE_RECORDS
from ledgersift.sources import csv_blocks, csv_lines

# A quoted field still open after this many bytes of a record is treated as unclosed.
MAX_RECORD_BYTES = 2 << 20

# By default Spark escapes quotes with a backslash, trims on write and reads NUL as an escape.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_BACK_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
}


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read non-blank records from a CSV file, folder or glob as string columns named by the header.

    Parsing follows the `csv_text` grammar regardless of file size or line endings. Short records
    are padded with nulls. The read fails if any file has a different header.

    The extra `RECORD` column holds the raw text of malformed records (see `parse_error_reason`) and
    is otherwise null. A quote not closed by the end of the file or within ``max_record_bytes``
    invalidates only its own line; the following lines of that field are read as one record each.
    """
    lines_df = csv_lines.with_blocks(spark.read.text(path, lineSep="\n"))
    nonblank_df = lines_df.where(~col("line").rlike(r"\A\x{FEFF}?+ *+\r?\z"))
    header = nonblank_df.select("line").first()
    if header is None:
        raise ValueError(f"{path} has no header")
    columns = csv_blocks.parse_header(header.line.encode())
    if not all(columns) or len({name.lower() for name in columns}) < len(columns):
        raise ValueError(
            f"the header of {path} has empty or repeated names: {header.line}"
        )
    return parse_lines(lines_df, columns, max_record_bytes)


def stream_lines(
    spark: SparkSession, landing_path: str, **options: str | int
) -> DataFrame:
    """Stream lines from files in a landing folder. Pass each micro-batch to `parse_lines`."""
    return csv_lines.with_blocks(
        spark.readStream.options(**options).text(landing_path, lineSep="\n")
    )


def parse_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse the lines of complete files with a known header, as described in `read_records`."""
    records_df = (
        csv_lines.records(lines_df, columns, max_record_bytes)
        .withColumn("record", csv_text.strip_trailing_cr(col("record")))
        .where(~csv_text.is_blank(col("record")))
        .withColumn("fields", csv_text.fields(col("record")))
    )
    is_malformed = col("is_unclosed") | (size("fields") > len(columns))
    return records_df.select(
        *(
            nullif(get("fields", i), lit("")).alias(name)
            for i, name in enumerate(columns)
        ),
        when(is_malformed, col("record")).alias(RECORD),
    )


def parse_error_reason() -> Column:
    """Classify `RECORD` as ``unclosed_quote`` or ``too_long`` (too many fields); null if valid."""
    record = col(RECORD)
    reason = when(csv_text.opens_quoted_field(record), "unclosed_quote")
    return reason.when(record.isNotNull(), "too_long")


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV into typed columns, with missing-value markers as nulls. Fail on malformed records.

    If ``column_types`` is omitted, types are inferred from all values, which takes a second pass.
    """
    records_df = read_records(spark, path)
    error_message = concat(
        lit("an open quote or more fields than the header: "), col(RECORD)
    )
    raw_df = records_df.where(
        col(RECORD).isNull() | raise_error(error_message).isNull()
    ).drop(RECORD)
    return cast_columns(
        raw_df, infer_types(raw_df) if column_types is None else column_types
    ).drop(INVALID_COLUMNS)


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with CSV files, each with a header, and return the data read back.

    As in pandas, null and NaN are written as empty fields and infinities as ``inf`` and ``-inf``.
    """
    spark = rows.sparkSession
    fields = []
    for name, sql_type in rows.dtypes:
        field = named(name)
        if sql_type in ("float", "double"):
            number_text = when(~isnan(field), field).cast("string")
            field = replace(number_text, lit("Infinity"), lit("inf"))
        fields.append(field.alias(name))
    storage.check_only_spark_output(spark, folder)
    rows.select(*fields).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(folder)
    return spark.read.schema(rows.schema).options(**_READ_BACK_OPTIONS).csv(folder)


def restore_source(
    lines_df: DataFrame, columns: Sequence[str] = tuple(SOURCE_RECORDS.columns)
) -> str:
    """Write archived records, one per ``line``, as CSV to a scratch folder and return its path.

    Unclosed quotes are closed so that later records are not parsed as part of the quoted field.
    """
    spark = lines_df.sparkSession
    folder = storage.new_scratch_folder(spark, "source")
    header = ",".join(columns)
    records_per_file = 1 << (20 if fills_all_cores(lines_df) else 14)
    # Row IDs in each partition start at a multiple of 2**33, so this finds each file's first row.
    is_first_row = monotonically_increasing_id() % records_per_file == 0
    line = col("line")
    record = when(csv_text.opens_quoted_field(line), concat(line, lit('"'))).otherwise(
        line
    )
    text = concat_ws("\n", when(is_first_row, header), record)
    lines_df.select(text).write.option("maxRecordsPerFile", records_per_file).text(
        folder
    )
    # Write a header-only file so that an empty source still has a header.
    storage.write_note(spark, f"{folder}/header.csv", header + "\n")
    return folder
