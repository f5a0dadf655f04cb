"""Run requested audits, persist their findings and report a verdict for each."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.columns import Field
from tallydock.operators.duplicates import find_duplicate_keys
from tallydock.operators.integrity import audit_keys
from tallydock.operators.periods import PeriodSpec, build_period_report
from tallydock.parallel import together
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df
from tallydock.sources.tables import Table

log = logging.getLogger(__name__)

OpenTable = Callable[[str], DataFrame]


class Audit(IntEnum):
    """Supported audit types."""

    DUPLICATES = 1
    INTEGRITY = 2
    PERIODS = 3


@dataclass(frozen=True)
class AuditRequest:
    """A request to audit ``fields`` in ``table``.

    The duplicate audit also accepts expressions. The integrity audit requires a ``check_table``
    and defaults to checking every shared warehouse key. The period audit uses the fields as its key.
    """

    choice: int
    table: str
    fields: Sequence[Field] = ()
    check_table: str | None = None


@dataclass(frozen=True)
class AuditResult:
    """A request's persisted ``findings`` and their counts by type, or the reason it was refused."""

    findings: DataFrame | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    refusal: str | None = None

    @property
    def total(self) -> int | None:
        """The number of findings; ``None`` for a refused request."""
        return None if self.refusal else sum(self.counts.values())

    @property
    def verdict(self) -> str:
        """The audit status: ``clean``, ``issues`` or ``refused``."""
        if self.refusal:
            return "refused"
        return "issues" if self.total else "clean"

    def __str__(self) -> str:
        counts = ", ".join(
            f"{count or 'no'} {kind}" for kind, count in self.counts.items()
        )
        return f"{self.verdict}: {self.refusal or counts}"


class InvalidAuditRequest(ValueError):
    """Raised when a request has an unknown audit type or is incompatible with its tables."""


def run_audit(
    request: AuditRequest, read_table: OpenTable, output_table: Table | None = None
) -> AuditResult:
    """Run one audit. ``read_table`` resolves a table name to a DataFrame, like ``spark.table``.

    The findings overwrite ``output_table`` if given, or are materialized to scratch storage. Raises
    :class:`InvalidAuditRequest` if the request does not match the schemas of its tables.
    """
    try:
        findings, predicates = _plan_audit(request, read_table)
    except (ValueError, AnalysisException) as error:
        raise InvalidAuditRequest(str(error).splitlines()[0]) from error
    if output_table is None:
        findings = materialize(findings, "findings")
    else:
        output_table.replace(findings)
        findings = output_table.read()
    counts = findings.agg(
        *(F.count_if(predicate).alias(kind) for kind, predicate in predicates.items())
    )
    result = AuditResult(findings, counts.first().asDict())
    log.info(
        "%s audit of %s: %s", Audit(request.choice).name.title(), request.table, result
    )
    return result


def run_audits(
    spark: SparkSession,
    requests: Sequence[AuditRequest],
    read_table: OpenTable,
    namespace: str | None = None,
) -> list[AuditResult]:
    """Run audits concurrently. An invalid request gets a refused result without stopping the rest.

    With a ``namespace``, findings are written to its tables ``request_1``, ``request_2``, etc.
    """

    def run_request(request_no: int, request: AuditRequest) -> AuditResult:
        output_table = (
            Table(spark, f"{namespace}.request_{request_no}") if namespace else None
        )
        try:
            return run_audit(request, read_table, output_table)
        except InvalidAuditRequest as error:
            log.warning("Refused an audit of %s: %s", request.table, error)
            return AuditResult(refusal=str(error))

    return together(
        spark, *(partial(run_request, *args) for args in enumerate(requests, 1))
    )


def summarize_results(spark: SparkSession, results: Sequence[AuditResult]) -> DataFrame:
    """Return one ``request_no, verdict, findings`` row per result, numbered from 1."""
    rows = [
        (request_no, result.verdict, result.total)
        for request_no, result in enumerate(results, 1)
    ]
    return create_literal_df(
        spark, rows, "request_no int, verdict string, findings bigint"
    )


def _plan_audit(
    request: AuditRequest, read_table: OpenTable
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the findings DataFrame for a request and a predicate for each finding type."""
    audit = Audit(request.choice)
    df = read_table(request.table)
    if audit is Audit.DUPLICATES:
        _require_fields(request, df)
        return find_duplicate_keys(df, request.fields), {"duplicates": F.lit(True)}
    if not all(isinstance(name, str) for name in request.fields):
        raise ValueError("Only the duplicate audit takes expressions")
    if audit is Audit.INTEGRITY:
        if request.check_table is None:
            raise ValueError("The integrity audit needs a check table")
        orphans = audit_keys(df, read_table(request.check_table), request.fields)
        return orphans, {"orphans": F.lit(True)}
    spec = PeriodSpec(request.fields)
    issue = F.col("issue")
    _require_fields(request, df, spec.start, spec.end)
    return build_period_report(df, spec), {
        "overlaps": issue == "overlap",
        "gaps": issue == "gap",
    }


def _require_fields(request: AuditRequest, df: DataFrame, *extra_columns: str) -> None:
    if not request.fields:
        raise ValueError("The audit needs at least one field")
    names = [
        name for name in (*request.fields, *extra_columns) if isinstance(name, str)
    ]
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{request.table} lacks the columns {missing}")
    if len(set(names)) < len(names):
        raise ValueError(f"The audit would use a column more than once: {names}")
