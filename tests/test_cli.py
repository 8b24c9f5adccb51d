import json

import pytest

from lakekit.cli import main
from lakekit.storage import unique_name
from tests.support import write_file_tree


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test's lake and returns the captured output."""
    common_args = ["--root", str(tmp_path / "lake"), "--user", unique_name("user")]

    def run_command(*args, status: int = 0) -> str:
        assert main([*common_args, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_upload_deploy_and_download_end_to_end(run, tmp_path):
    step = "{name: totals, query: SELECT sum(amount) AS total FROM sales}"
    files = {
        "sales.csv": "store,amount\n007,5\n007,7",
        "flows/totals.yml": f"dataset: crm\ntasks: [steps: [{step}]]",
    }
    write_file_tree(tmp_path, files)
    assert "ok" in run("upload", "crm", tmp_path / "sales.csv", "--zone", "raw")
    assert "TableExistsError" in run(
        "upload", "crm", tmp_path / "sales.csv", "--zone", "raw", status=1
    )
    assert json.loads(run("tables", "crm"))[0]["columns"] == {
        "store": "string",
        "amount": "bigint",
    }
    assert json.loads(run("deploy", "--path", tmp_path / "flows")) == {
        "totals": {"totals": "SUCCEEDED"}
    }
    assert "24" in run(
        "sql", "crm", "SELECT total * :factor FROM totals", "--params", "{factor: 2}"
    )
    downloaded_paths = json.loads(
        run("download", "crm", "totals", "--target", tmp_path / "out")
    )
    assert downloaded_paths == [f"{tmp_path}/out/totals.0.parquet"]


def test_job_output_can_be_saved_and_used_for_training(run, data_dir):
    assert "cohort_retention" in run("job", "unknown", data_dir, status=1)
    run("job", "cohort_retention", data_dir, "--into", "crm.derived.cohorts")
    train_args = [
        "--type",
        "REGRESSION",
        "--features",
        "n_buyers",
        "--test-where",
        "months_since = 2",
    ]
    assert (
        json.loads(run("train", "m", "crm", "cohorts", "revenue", *train_args))[
            "status"
        ]
        == "SUCCEEDED"
    )
    assert "prediction" in run("score", "m", "crm", "cohorts")
