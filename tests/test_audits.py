"""Tests for duplicate, integrity and period audits and audit requests, using handwritten cases."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallydock.operators import integrity, periods
from tallydock.operators.duplicates import find_duplicate_keys
from tallydock.operators.periods import PeriodSpec
from tallydock.plans.audits import (
    Audit,
    AuditRequest,
    InvalidAuditRequest,
    run_audit,
    run_audits,
)
from tallydock.session import configured
from tests.support import bag


def jan(day, *time):
    return datetime(2024, 1, day, *time)


# Maps each case to its ordered periods as (start, end, expected issue).
PERIOD_CASES = {
    "next day": [(jan(1), jan(10), None), (jan(11), jan(20), None)],
    "touching": [(jan(1), jan(10), None), (jan(10), jan(20), None)],
    "overlap": [(jan(1), jan(10, 0, 0, 0, 1), "overlap"), (jan(10), jan(20), None)],
    "24 hours": [(jan(1), jan(10, 12), None), (jan(11, 12), jan(20), None)],
    "a second more": [(jan(1), jan(10, 12), "gap"), (jan(11, 12, 0, 1), jan(20), None)],
    "nested": [
        (jan(1), jan(31), "overlap"),
        (jan(5), jan(6), "gap"),
        (jan(20), jan(25), None),
    ],
    "open end": [(jan(1), None, None), (jan(5), jan(10), None)],
    "copies": [(jan(1), jan(10), "overlap"), (jan(1), jan(10), None)],
    "far future": [
        (jan(1), datetime(9999, 12, 31), "overlap"),
        (jan(20), jan(25), None),
    ],
    "no start": [(None, jan(10), "overlap"), (jan(5), jan(20), None)],
    "single": [(jan(1), jan(10), None)],
    None: [(jan(1), jan(10), "overlap"), (jan(5), jan(20), None)],
}
PERIOD_ROWS = [
    (case, *period)
    for case, case_periods in PERIOD_CASES.items()
    for period in case_periods
]


@pytest.fixture
def tables(spark):
    def create_keys_df(*values):
        return spark.createDataFrame(
            [(value,) for value in values], "dw_item_id bigint"
        )

    code_rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "á"),
        (4, "B"),
        (None, None),
        (None, None),
    ]
    history_schema = (
        "`the.case` string, start_dttm timestamp_ntz, end_dttm timestamp_ntz"
    )
    return {
        "codes": spark.createDataFrame(code_rows, "id bigint, code string"),
        "main": create_keys_df(1, 1, 2, 3, 3, 4, None, None),
        "check": create_keys_df(1, 1, 2, None),
        "history": spark.createDataFrame(
            [row[:3] for row in reversed(PERIOD_ROWS)], history_schema
        ),
    }


def test_finds_duplicate_keys_by_column_or_expression(tables):
    codes_df = tables["codes"]
    assert bag(find_duplicate_keys(codes_df, ["id"])) == Counter([(1,), (2,), (None,)])
    assert bag(find_duplicate_keys(codes_df, ["id", "code"])) == Counter(
        [(1, "a"), (None, None)]
    )
    assert bag(find_duplicate_keys(codes_df, [F.lower("code")])) == Counter(
        [("a",), ("b",), (None,)]
    )


def test_orphan_check_is_directional_and_ignores_null_keys(tables):
    def count_orphans(main_df, check_df):
        return dict(integrity.orphan_keys(main_df, check_df, "dw_item_id").collect())

    assert count_orphans(tables["main"], tables["check"]) == {3: 2, 4: 1}
    assert count_orphans(tables["main"], tables["check"].limit(0)) == {
        1: 2,
        2: 1,
        3: 2,
        4: 1,
    }
    assert count_orphans(tables["check"], tables["main"]) == {}


def test_string_and_numeric_keys_are_compared_as_strings(spark, tables):
    main_df = spark.createDataFrame([("1",), ("01",), ("n/a",)], "dw_item_id string")
    orphans_df = integrity.audit_keys(main_df, tables["check"])
    assert {row.key_value for row in orphans_df.collect()} == {"01", "n/a"}
    coverage_df = integrity.compute_key_coverage(
        {"main": main_df, "check": tables["check"]}
    )
    assert dict(coverage_df.select("main_table", "orphan_keys").collect()) == {
        "main": 2,
        "check": 1,
    }


def test_missing_ranges_are_found_across_all_block_boundaries(spark):
    boundaries = [sign * 2**bits for sign in (-1, 1) for bits in (0, 16, 17, 32, 48)]
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(boundary + offset for boundary in boundaries for offset in (-1, 0, 2)),
        }
    )
    df = spark.createDataFrame([(value,) for value in [*ids, None] * 2], "id bigint")
    expected = [(low + 1, high - 1) for low, high in pairwise(ids) if high - low > 1]
    assert bag(integrity.find_missing_ranges(df, "id")) == Counter(expected)


def test_warehouse_keys_are_detected_by_column_name(spark):
    names = [
        "dw_item_id",
        "DW_site_id",
        "dwid",
        "dwell_grid",
        "dw_dock_ID",
        "item_id",
        "dw_code",
    ]
    main_df, check_df = (
        spark.range(0).select(
            *(F.col("id").alias(name) for name in [*names, case_variant])
        )
        for case_variant in ("dw_case_id", "DW_case_id")
    )
    assert integrity.get_shared_keys(main_df, check_df) == names[:4]


@pytest.mark.usefixtures("either_size")
def test_detects_gaps_and_overlaps_between_consecutive_periods(tables):
    history_df = tables["history"]
    spec = PeriodSpec(["the.case"])
    for issue, audit in (("overlap", periods.overlaps), ("gap", periods.gaps)):
        findings_df = audit(history_df, spec).drop("next_start_date")
        assert bag(findings_df) == Counter(
            row[:3] for row in PERIOD_ROWS if row[3] == issue
        )
    report = bag(periods.build_period_report(history_df, spec))
    assert report.total() == 8
    assert ("no start", "overlap", None, "2024-01-10", "2024-01-05") in report


def test_gaps_support_date_columns_and_custom_tolerance(spark):
    rows = [(1, date(2024, 1, 1), date(2024, 1, 10)), (1, date(2024, 1, 13), None)]
    history_df = spark.createDataFrame(rows, "id bigint, since date, until date")
    for tolerance_days, expected in ((2, 1), (3, 0)):
        spec = PeriodSpec(["id"], "since", "until", timedelta(days=tolerance_days))
        assert periods.gaps(history_df, spec).count() == expected


def test_dst_transition_is_not_reported_as_gap(spark):
    previous_end, next_start = (
        datetime(2018, 3, day, 12, tzinfo=UTC) for day in (10, 11)
    )
    history_df = spark.createDataFrame(
        [(1, previous_end, previous_end), (1, next_start, None)],
        PeriodSpec(["id"]).names,
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert periods.gaps(history_df, PeriodSpec(["id"])).isEmpty()


@pytest.mark.usefixtures("either_size")
def test_gaps_respect_case_insensitive_key_collation(spark):
    rows = [("aA"[day % 2], jan(day), jan(day, 12)) for day in range(1, 31)]
    case_sensitive_df = spark.createDataFrame(rows, PeriodSpec(["id"]).names)
    case_insensitive_df = case_sensitive_df.withColumn(
        "id", F.collate("id", "UNICODE_CI")
    )
    assert [
        periods.gaps(df, PeriodSpec(["id"])).count()
        for df in (case_sensitive_df, case_insensitive_df)
    ] == [28, 0]


def test_run_audits_returns_verdicts_and_continues_after_invalid_request(spark, tables):
    requests = [
        AuditRequest(Audit.DUPLICATES, "codes", [F.lower("code")]),
        AuditRequest(7, "codes", ["id"]),
        AuditRequest(Audit.INTEGRITY, "check", check_table="main"),
        AuditRequest(Audit.PERIODS, "history", ["the.case"]),
    ]
    results = run_audits(spark, requests, tables.__getitem__)
    assert [result.total for result in results] == [3, None, 0, 8]
    assert [result.verdict for result in results] == [
        "issues",
        "refused",
        "clean",
        "issues",
    ]
    assert list(map(str, results[2:])) == [
        "clean: no orphans",
        "issues: 6 overlaps, 2 gaps",
    ]
    assert results[0].findings.count() == 3


@pytest.mark.parametrize(
    "audit_request, reason",
    [
        (AuditRequest(Audit.DUPLICATES, "codes"), "at least one field"),
        (AuditRequest(Audit.DUPLICATES, "codes", ["id", "id"]), "more than once"),
        (
            AuditRequest(Audit.DUPLICATES, "codes", ["id; DROP TABLE codes"]),
            "lacks the columns",
        ),
        (AuditRequest(Audit.INTEGRITY, "main"), "needs a check table"),
        (AuditRequest(Audit.INTEGRITY, "main", [], "codes"), "share no column"),
        (
            AuditRequest(Audit.INTEGRITY, "main", ["id"], "check"),
            "not among the shared",
        ),
        (AuditRequest(Audit.PERIODS, "codes", ["id"]), "start_dttm"),
    ],
)
def test_rejects_invalid_audit_request(tables, audit_request, reason):
    with pytest.raises(InvalidAuditRequest, match=reason):
        run_audit(audit_request, tables.__getitem__)


def test_rejects_request_for_unknown_table(spark):
    with pytest.raises(InvalidAuditRequest, match="nowhere"):
        run_audit(AuditRequest(Audit.DUPLICATES, "nowhere", ["id"]), spark.table)
