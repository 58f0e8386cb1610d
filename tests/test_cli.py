"""The command line computes and publishes the dated status table."""

from __future__ import annotations

from odoline.__main__ import main


def test_cli_publishes_the_dated_table(spark, small_dir, capsys):
    main(["--data", small_dir, "--as-of", "2024-02-29", "--db", "clitest"])
    name, rows = capsys.readouterr().out.strip().split("\t")
    assert name == "clitest.subscription_status_2024_02_29"
    assert int(rows) == spark.table(name).count() > 0
