"""CSV with RFC 4180 quoting.

Input files hold one record per line and are read as text first. This keeps large files splittable,
stops an unclosed quote from consuming subsequent records, and preserves malformed lines for
quarantine. Lines are split with a stateless expression, since ``from_csv`` treats U+FFFF as end of
input and leaks the rest of that line into the next. Use ``scan_records`` for multiline records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from shelfrank.functions.expressions import let
from shelfrank.sources import files

# Options for multiline CSV files. An explicit line separator preserves carriage returns.
FILE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which makes the reader drop a NUL next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so exports are written as part files of about this size.
PART_BYTES = 16 << 20
# Size estimate for non-string values: the length of a timestamp, the widest of the common types.
_VALUE_BYTES = 26

# Options for reading lines. By default, Spark would also end a line at a carriage return inside a field.
LINE_OPTIONS = {"lineSep": "\n"}

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def get_write_options(df: DataFrame) -> dict[str, str]:
    """Return ``FILE_OPTIONS`` with a record limit targeting ``PART_BYTES`` per file, based on average row size."""

    def estimate_bytes(name: str, dtype: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        return (
            coalesce(octet_length(column), lit(0))
            if dtype == "string"
            else lit(_VALUE_BYTES)
        )

    (avg_row_bytes,) = df.select(
        avg(sum(estimate_bytes(*column) + 1 for column in df.dtypes))
    ).first()
    return FILE_OPTIONS | {
        "maxRecordsPerFile": str(max(1, int(PART_BYTES / (avg_row_bytes or 1))))
    }


def has_fields(line_col: str, field_count: int) -> Column:
    """Check that a line has ``field_count`` fields, with quotes only around whole fields or doubled inside them."""
    return col(line_col).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )


def split_fields(line_col: str, field_names: Sequence[str]) -> Column:
    """Parse a well-formed line into a struct of string fields. Empty fields become null."""
    text = col(line_col)
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )

    def to_struct(values: Column) -> Column:
        return struct(
            *(
                when(values[i] != "", values[i]).alias(name)
                for i, name in enumerate(field_names)
            )
        )

    return let(
        when(text.contains('"'), unquoted).otherwise(split(text, ",")), to_struct
    )


def try_split_fields(line_col: str, field_names: Sequence[str]) -> Column:
    """Parse a line like ``split_fields``, but return null if it is malformed."""
    return when(
        has_fields(line_col, len(field_names)), split_fields(line_col, field_names)
    )


def filter_data_lines(lines: DataFrame, header: str) -> DataFrame:
    """Drop empty lines and headers, including repeated headers in concatenated files."""
    return lines.filter(~col("line_text").isin("", header))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a file or of a folder's first file, or None if there are no lines."""
    for file in files.list_data_files(spark, path):
        for line in scan_lines(spark, file).filter("block_start = 0").head(1):
            return line.line_text
    return None


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder and apply ``with_file_metadata``."""
    return with_file_metadata(spark.read.text(path, **LINE_OPTIONS))


def scan_records(
    spark: SparkSession, path: str, field_names: Sequence[str]
) -> DataFrame:
    """Read multiline CSV files, each with a header and LF line endings.

    Returns ``file_path``, ``fields`` as in ``try_split_fields``, and ``line_text`` for malformed records. These
    files are not splittable, so a large table should be a folder of part files, as written by ``export_csv``.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, "line_text"))
    parsed = spark.read.load(
        path, "csv", schema, columnNameOfCorruptRecord="line_text", **FILE_OPTIONS
    )
    fields = when(col("line_text").isNull(), struct(*field_names)).alias("fields")
    return parsed.select("_metadata.file_path", "line_text", fields)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line_text`` of a batch or streaming text source with its file path and block offset."""
    return text_df.selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Convert the output of ``with_file_metadata`` to ``line_text`` and a ``line_id`` that sorts in file order."""
    return lines.selectExpr(
        "struct(file_path, block_start, monotonically_increasing_id() AS position) AS line_id",
        "line_text",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as ``line_id`` and ``line_text``. The ids follow file name order."""
    return with_line_ids(scan_lines(spark, path))
