import pandas as pd
import pytest

from ledgerloom import cli
from ledgerloom.catalog import get_all_queries
from tests.deliveries import companies, history


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_queries(capsys):
    assert cli.main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_run_accepts_parameters_and_writes_output(deliver, tmp_path):
    input_dir = deliver(
        companies=companies("A"), profitandloss=history("A", sales=[1, 1, 9])
    )
    options = [
        "--run-date",
        "2030-01-02",
        "--set",
        "threshold=1.1",
        "--store",
        str(tmp_path / "s"),
    ]
    options += ["--output", str(tmp_path / "o")]
    assert cli.main(["run", "zscore_anomalies", input_dir, *options]) == 0
    assert list(pd.read_parquet(tmp_path / "o").flagged_at.astype(str)) == [
        "2030-01-02"
    ]


def test_persistent_job_failure_returns_nonzero_exit_code(tmp_path):
    assert cli.main(["run", "nightly_refresh", str(tmp_path)]) == 1


def test_rejects_unknown_parameter(tmp_path):
    with pytest.raises(SystemExit, match="colour"):
        cli.main(["run", "leaderboard", str(tmp_path), "--set", "colour=red"])
