"""Bad-record policies for landed shards: reject the whole folder, or quarantine the record."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import columns
from tallydock.operators.records import is_loaded, validate_records, parse_records
from tallydock.parallel import together
from tallydock.plans.merges import with_batch
from tallydock.skew import Lookup
from tallydock.sources.folders import Spool, Workspace
from tallydock.sources.schemas import Schema
from tallydock.sources.tables import Table

log = logging.getLogger(__name__)


def append_valid_folders(lines: DataFrame, schema: Schema, table: Table) -> DataFrame:
    """Append the records from all folders that have no invalid records, in a single write.

    A folder is ``file_path`` up to its last slash. Returns ``folder, bad_records`` for rejected
    folders. The lines are scanned twice regardless of folder count: to validate, then to load.
    """
    lines = lines.withColumn("folder", F.regexp_extract("file_path", r"(?s)\A(.*)/", 1))
    invalid = validate_records(lines, schema).filter(~is_loaded())
    bad_folders = invalid.groupBy("folder").agg(F.count("*").alias("bad_records"))
    rejected = Lookup.of(bad_folders, ["folder"])
    accepted_lines = rejected.attach(lines).filter(F.col("bad_records").isNull())
    table.append(parse_records(accepted_lines, schema))
    for folder, bad_records in rejected.rows.toLocalIterator():
        log.warning(
            "Refused the folder %s, which has %d bad records", folder, bad_records
        )
    return rejected.rows


def split_records_by_validity(
    lines: DataFrame, schema: Schema, spool: Spool | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as typed records, and invalid lines with their raw text and ``verdict``.

    With a ``spool``, the lines are read and parsed once for both outputs.
    """
    validated = validate_records(lines, schema)
    if spool:
        invalid_text = F.when(~is_loaded(), F.col("line_text"))
        validated = spool.hold(validated.withColumn("line_text", invalid_text))
    valid = validated.filter(is_loaded()).drop("line_text", "verdict")
    return valid, validated.filter(~is_loaded()).select(
        *columns(lines.columns), "verdict"
    )


def load_with_quarantine(
    lines: DataFrame, batch_id: int, schema: Schema, raw: Table, quarantine: Table
) -> None:
    """Write each line to exactly one table: parsed to ``raw``, or unparsed to ``quarantine``.

    Both are batch tables, so retrying after either write fails creates no duplicates.
    """
    with Workspace(lines.sparkSession, "judged") as workspace:
        valid, invalid = split_records_by_validity(
            with_batch(lines, batch_id), schema, workspace.spool()
        )
        together(
            lines.sparkSession,
            lambda: raw.unshuffled().replace_partitions(valid, [batch_id]),
            lambda: quarantine.unshuffled().replace_partitions(invalid, [batch_id]),
        )
