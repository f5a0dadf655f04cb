"""CSV validation for errors that Spark's reader silently accepts.

After an unclosed quote, Spark reads to the end of the file and merges the remaining records into
one value. Given the wrong line ending, it leaves a carriage return in each record's last field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class MalformedCsv(ValueError):
    """Raised when CSV record boundaries cannot be determined reliably."""


def line_ending(
    spark: SparkSession, paths: Sequence[str], separator: str = ",", quote: str = '"'
) -> str:
    """Detect the line ending, LF or CRLF, shared by all records in the files.

    Raises :class:`MalformedCsv` on mixed line endings, or if a quote is unclosed or misplaced
    (neither enclosing a field nor doubled within one). Only a few flags per line are shuffled.
    """
    file_window = Window.partitionBy("file").orderBy("place")
    ends_in_quotes = F.sum(F.col("flips").cast("int")).over(file_window) % 2 == 1
    is_valid = F.when(ends_in_quotes != F.col("flips"), F.col("fits_inside")).otherwise(
        F.col("fits")
    )
    is_last_line = F.lead("place").over(file_window).isNull()
    line_flags_df = _validate_line_quoting(spark, paths, separator, quote).select(
        "file",
        (~is_valid | is_last_line & ends_in_quotes).alias("broken"),
        (~ends_in_quotes & F.col("has_return")).alias("crlf"),
        # The last line may have no line terminator.
        (~ends_in_quotes & ~F.col("has_return") & ~is_last_line).alias("lf"),
    )
    first_file_aggs = (
        F.min(F.when(F.col(flag), F.col("file"))) for flag in ("broken", "crlf", "lf")
    )
    malformed_file, crlf_file, lf_file = line_flags_df.agg(*first_file_aggs).first()
    if malformed_file:
        raise MalformedCsv(
            f"{malformed_file} has a quote that is misplaced or never closed"
        )
    if crlf_file and lf_file:
        raise MalformedCsv(
            f"Records end in CRLF in {crlf_file}, but in LF in {lf_file}"
        )
    return "\r\n" if crlf_file else "\n"


def _validate_line_quoting(
    spark: SparkSession, paths: Sequence[str], separator: str, quote: str
) -> DataFrame:
    """Flag whether each physical line is valid when starting outside or inside a quoted field."""
    quote_pattern, separator_pattern = (
        rf"(?:\Q{token}\E)" for token in (quote, separator)
    )
    non_quote_pattern = rf"[^\Q{quote}\E]*+"
    # Matches the remainder of a quoted field, which may continue on the next line.
    quoted_tail_pattern = rf"{non_quote_pattern}(?:{quote_pattern}{quote_pattern}{non_quote_pattern})*+(?:{quote_pattern}|\z)"
    field_pattern = rf"(?:{quote_pattern}{quoted_tail_pattern}|(?:(?!{separator_pattern})[^\Q{quote}\E])*+)"
    remaining_fields_pattern = rf"(?:{separator_pattern}{field_pattern})*+\r?\z"
    line = F.col("value")
    quote_count = F.length(line) - F.length(F.replace(line, F.lit(quote)))
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        (quote_count % 2 == 1).alias("flips"),
        (
            ~line.contains(quote)
            | line.rlike(rf"\A\uFEFF?{field_pattern}{remaining_fields_pattern}")
        ).alias("fits"),
        (
            ~line.contains(quote)
            | line.rlike(rf"\A{quoted_tail_pattern}{remaining_fields_pattern}")
        ).alias("fits_inside"),
        line.endswith("\r").alias("has_return"),
    )
