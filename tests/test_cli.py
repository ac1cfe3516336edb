import pytest

from spendlens import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_measures_accept_group_by_and_filter_options(run, small_sample):
    stdout = run(
        "dashboard_measure_model", small_sample, "--by", "year", "--where", "year=2024"
    )
    assert "|custom|2024|" in stdout and "|custom|2025|" not in stdout
