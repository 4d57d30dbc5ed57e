"""CSV and JSON Lines I/O for landing directories, parsed strictly to prevent silent data loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 quoting. Whitespace is preserved, and quoted values may span multiple lines.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files, failing on a malformed row or a header that does not match ``schema``."""
    return spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        columnPruning=False,
        # Use a null marker that matches no real value, so only unquoted empty fields read as null.
        nullValue=uuid4().hex,
    ).csv(path, schema)


def parse_json_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each line's ``value`` into a ``record`` column and flag malformed lines as ``broken``.

    A line is malformed unless it is exactly one JSON object that matches the schema.
    """
    options = {"columnNameOfCorruptRecord": "_unparsed", "allowSingleQuotes": "false"}
    record = F.from_json("value", f"{schema}, _unparsed string", options)
    is_single_object = r"value RLIKE r'\A\s*\{' AND json_array_length(concat('[', value, ', 0]')) <=> 2"
    is_malformed = F.expr(f"NOT ({is_single_object} AND record._unparsed IS NULL)")
    return lines_df.withColumn("record", record).withColumns(
        {"broken": is_malformed, "record": F.col("record").dropFields("_unparsed")}
    )
