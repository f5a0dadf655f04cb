"""Line-based readers for landed CSV shards, so that each record can be validated independently.

Each line becomes a row of ``file_path`` and ``line_text``. The files are splittable across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.skew import salted_rebalance
from tallydock.sources.csv_files import BYTE_ORDER_MARK
from tallydock.sources.folders import count_entries, folder_uri

# The first character of an unpacked shard's name marks its lines as plain or URL-encoded.
_PLAIN, _ESCAPED = "/", "~"


def read_shards(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read the lines of every ``.csv`` file under ``root``; ``file_path`` is relative to it."""
    reader = spark.readStream if streaming else spark.read
    lines_df = reader.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv")
    relative_path = F.substr(
        F.col("_metadata.file_path"), F.lit(len(folder_uri(spark, root)) + 2)
    )
    # A plus sign is literal in a file URI, so escape it to keep it from decoding to a space.
    decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    file_path = F.when(relative_path.contains("%"), decoded_path).otherwise(
        relative_path
    )
    return lines_df.select(
        file_path.alias("file_path"), F.col("value").alias("line_text")
    )


def unpack_lines(lines_df: DataFrame, root: str) -> None:
    """Append shard lines to ``root`` as text files, partitioned by shard.

    Records that contain a newline or start with a byte order mark would not round-trip as plain
    text, so they are URL-encoded and written to a separate partition.
    """
    text = F.col("line_text")
    is_plain = ~(text.contains("\n") | text.startswith(BYTE_ORDER_MARK))
    encoded_df = lines_df.select(
        F.concat(F.when(is_plain, _PLAIN).otherwise(_ESCAPED), "file_path").alias(
            "shard"
        ),
        F.when(is_plain, text).otherwise(F.url_encode(text)).alias("line_text"),
    )
    salted_rebalance(encoded_df, ["shard"]).write.mode("append").partitionBy(
        "shard"
    ).text(root)


def read_unpacked(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read the lines written by :func:`unpack_lines`, restoring their original ``file_path``."""
    reader = spark.readStream if streaming else spark.read
    lines_df = reader.schema("line_text string, shard string").text(root, lineSep="\n")
    if not streaming and not count_entries(spark, root, "shard=*"):
        # With no partition folders, the text source would treat shard as a data column and fail.
        lines_df = lines_df.limit(0)
    shard, text = F.col("shard"), F.col("line_text")
    return lines_df.select(
        F.substr(shard, F.lit(2)).alias("file_path"),
        F.when(shard.startswith(_PLAIN), text)
        .otherwise(F.url_decode(text))
        .alias("line_text"),
    )
