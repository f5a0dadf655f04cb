"""Test audits, dimensions and reports against manually computed expected rows."""

from datetime import date

import pytest

from tallydock.operators.counts import find_reporting_issues
from tallydock.operators.dimensions import build_complete_dimension
from tallydock.queries import duplicates, profiles, star
from tallydock.sources.bikeshare import REGIONS, STATIONS
from tallydock.sources.literals import create_literal_df
from tests.awkward_tables import write_table
from tests.support import bag, data_dir


def jan(day):
    return date(2018, 1, day)


def test_audit_flags_every_missing_day_since_first_fleet_report(spark):
    rows = [
        ("gone", date(2017, 6, 1), 5),
        ("late", jan(2), 1),
        ("late", jan(2), 2),
        ("steady", jan(1), 7),
        ("steady", jan(1), 7),
        ("steady", jan(3), None),
        ("future", jan(9), 1),
        (None, jan(2), 4),
        ("undated", None, 4),
    ]
    reports_df = create_literal_df(spark, rows, "fleet string, day date, n bigint")

    def run_audit(*days):
        return bag(
            find_reporting_issues(reports_df, "fleet", "day", "n", list(map(jan, days)))
        )

    expected = [
        *(("gone", jan(day), 0, None, None, "missing") for day in (1, 2, 3)),
        ("late", jan(2), 2, 1, 2, "conflicting"),
        ("late", jan(3), 0, None, None, "missing"),
        ("steady", jan(1), 2, 7, 7, "repeated"),
        ("steady", jan(2), 0, None, None, "missing"),
        ("steady", jan(3), 1, None, None, "no_figure"),
        (None, jan(2), 1, 4, 4, "no_reporter"),
    ]
    assert run_audit(1, 2, 3) == dict.fromkeys(expected, 1)
    assert run_audit(2) == {row: 1 for row in expected if row[1] == jan(2)}
    assert not run_audit()


def test_dimension_has_one_row_per_known_inferred_and_unknown_station(spark):
    trips = [("1", "x"), ("7", "Pier"), ("7", "Pier"), ("7", "PIER"), (None, "Lost")]
    stations = [
        ("1", "Old", "3", 5),
        ("1", "New", "3", 9),
        ("2", "Far", "03", 4),
        (None,) * 4,
    ]
    dimension_df = build_complete_dimension(
        create_literal_df(
            spark, trips, "start_station_id string, start_station_name string"
        ),
        create_literal_df(spark, stations, STATIONS),
        create_literal_df(spark, [(3, "North"), (3, "Uptown")], REGIONS),
    )
    expected = [
        ("1", "New", "North", 9, False),
        ("2", "Far", None, 4, False),
        ("7", "Pier", None, None, True),
        (None, "Unknown station", None, None, True),
    ]
    assert bag(dimension_df) == dict.fromkeys(expected, 1)


def test_dimension_join_preserves_fact_total(spark):
    fact_df = star.daily_fact(spark, data_dir("sf0.01"))
    dimension_df = star.lossless_dimension(spark, data_dir("sf0.01"))
    joined_df = fact_df.join(
        dimension_df, fact_df["start_station_id"].eqNullSafe(dimension_df["station_id"])
    )
    assert bag(joined_df.groupBy().sum("total_trips")) == bag(
        fact_df.groupBy().sum("total_trips")
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_true_foreign_keys_rank_above_false_positives(spark, size):
    candidates = profiles.foreign_key_discovery(spark, data_dir(size)).collect()
    candidates.sort(key=lambda row: -row.score)
    member_key = "dw_members", "dw_member_id"
    assert {row[:4] for row in candidates[:6]} == {
        ("dw_charges", "trip_id", "trips", "trip_id"),
        ("dw_charges", "dw_member_id", *member_key),
        ("dw_member_history", "dw_member_id", *member_key),
        ("dw_members", "merged_into_id", *member_key),
        ("member_reviews", "left_member_id", *member_key),
        ("member_reviews", "right_member_id", *member_key),
    }
    assert {row.rank for row in candidates[:6]} == {1} and candidates[
        5
    ].score > candidates[6].score + 0.1


def test_charge_rekey_resolves_merge_chains_and_skips_cycles_and_dangling_refs(
    spark, tmp_path
):
    merged_into = {1: 2, 2: 3, 3: None, 4: 5, 5: 4, 6: 99}
    write_table(
        tmp_path,
        "dw_members",
        [(key, *[None] * 4, target) for key, target in merged_into.items()],
    )
    member_ids = [1, 2, 3, 4, 6, 77, None]
    write_table(
        tmp_path,
        "dw_charges",
        [(0, member_id, *[None] * 7) for member_id in member_ids],
    )
    rekeyed_df = duplicates.charge_rekey(spark, str(tmp_path))
    id_pairs = bag(rekeyed_df.select("old_dw_member_id", "dw_member_id"))
    assert id_pairs == dict.fromkeys(zip(member_ids, [3, 3, 3, 4, 6, 77, None]), 1)
