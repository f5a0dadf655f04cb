"""Tests for CLI output and exit codes."""

import json

import pytest

from tallydock.cli import main
from tallydock.sources.bikeshare import SCHEMAS
from tallydock.sources.schemas import to_field_list_json
from tests.support import data_dir


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert "daily_fact" in capsys.readouterr().out
    assert main(["list", "period_defects"]) == 0
    assert "open_not_last" in capsys.readouterr().out


def test_query_writes_full_result(spark, tmp_path):
    output_dir = str(tmp_path / "checks")
    command = [
        "query",
        "day_count_check",
        "--data",
        data_dir("sf0.001"),
        "--output",
        output_dir,
    ]
    assert main(command, spark) == 0
    assert spark.read.parquet(output_dir).count() == 42


@pytest.mark.parametrize(
    "words, code, verdict",
    [
        ("duplicates trip_lines file_path line_no", 0, "clean: no duplicates"),
        ("duplicates regions --expression left(name,1)", 1, "issues: "),
        ("integrity dw_charges --check dw_members", 1, "issues: "),
        ("periods dw_member_history dw_member_id", 1, "issues: "),
        ("periods trips bike_id", 2, "refused: trips lacks"),
    ],
)
def test_audit_exit_code_matches_verdict(spark, capsys, words, code, verdict):
    assert main(["audit", *words.split(), "--data", data_dir("sf0.001")], spark) == code
    assert capsys.readouterr().out.startswith(verdict)


def test_load_and_publish_fail_for_day_without_trips(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path), "--prefix", "cli_"]
    load_command = ["load", *warehouse_args, "--data", data_dir("sf0.001")]
    assert main([*load_command, "2017-12-24", "2017-12-25"], spark) == 1
    assert main([*load_command, "--dates", "changed", "2017-12-24"], spark) == 0
    assert main(["publish", *warehouse_args, "2017-12-24", "2017-12-25"], spark) == 1
    assert "Published 1 of 2" in capsys.readouterr().out

    source_configs = {
        name: {"kind": "parquet", "location": f"{data_dir('sf0.001')}/{name}.parquet"}
        | {"schema": json.loads(to_field_list_json(SCHEMAS[name]))}
        for name in ("trips", "stations", "regions")
    }
    (sources_path := tmp_path / "sources.json").write_text(json.dumps(source_configs))
    assert (
        main(
            ["load", *warehouse_args, "--sources", str(sources_path), "2017-12-24"],
            spark,
        )
        == 0
    )
    for expected in ("Published 1 of 1", "Published 0 of 0"):
        assert main(["publish", *warehouse_args], spark) == 0
        assert expected in capsys.readouterr().out


def test_rejects_reversed_date_range(capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--warehouse", "unused", "2018-01-03", "2018-01-01"])
    assert "before the first" in capsys.readouterr().err
