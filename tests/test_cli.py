from pathlib import Path

import pytest

from tests.support import read_report_rows, get_sample_dir
from tieout import Profile
from tieout.cli import main


def test_passes_profile_and_options_to_job(spark, tmp_path, out):
    profile_path = tmp_path / "firm.toml"
    lenient_rules = "[rules]\nunits_tolerance = 1e9\nmv_tolerance = 1e9"
    profile_path.write_text(
        f"data_dir = '{get_sample_dir('sf0.001')}'\noutput_dir = '{out}'\n{lenient_rules}\n"
    )
    main(["position_breaks", str(profile_path), "--day", "2025-03-20"])
    assert len(read_report_rows(f"{out}/2025-03-20/breaks_only")) == 1


def test_job_without_reports_writes_result_as_parquet(spark, out):
    main(
        [
            "tolerance_sweep",
            get_sample_dir("sf0.001"),
            "--tolerances",
            "5",
            "7",
            "--output-dir",
            out,
        ]
    )
    assert {
        row.mv_tolerance
        for row in spark.read.parquet(f"{out}/tolerance_sweep").collect()
    } == {5, 7}


def test_parses_example_profile_and_rejects_unknown_key():
    example_toml = (Path(__file__).parent.parent / "example_profile.toml").read_text()
    assert (
        Profile.from_toml(example_toml)
        .csv["custodian_lots"]
        .path.endswith("{date}/Position.csv")
    )
    with pytest.raises(TypeError, match="mv_tolerence"):
        Profile.from_toml(example_toml.replace("mv_tolerance", "mv_tolerence"))
