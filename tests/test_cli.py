"""The command line runs the migration and fails when a table fails."""

from __future__ import annotations

from cellguard.__main__ import main


def test_dry_run_reports_and_fails_on_failed_table(spark, sf_dir, tmp_path, capsys):
    code = main(["migrate", "--source", sf_dir, "--warehouse", str(tmp_path / "wh"), "--cipher", "mock", "--dry-run"])
    out = capsys.readouterr().out
    assert code == 1
    assert "crm_customer\t1\t" in out and "customer_legacy" in out and "FAILED" in out
    assert not (tmp_path / "wh").exists()


def test_run_of_one_table_succeeds(spark, sf_dir, tmp_path, capsys):
    code = main(["migrate", "--source", sf_dir, "--warehouse", str(tmp_path / "wh"), "--cipher", "mock", "--table", "crm_customer"])
    assert code == 0
    assert "COMPLETE" in capsys.readouterr().out
