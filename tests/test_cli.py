"""The command line: estimate prints the day's losses; daily publishes them idempotently."""

import os

from curtailwatch.__main__ import main
from curtailwatch.plans.refresh import Workspace


def test_estimate_prints_losses(spark, data_root, capsys):
    main(["estimate", "--tables", os.path.join(data_root, "sf0.001"), "--show", "3"])
    out = capsys.readouterr().out
    assert "station_code" in out and "limit_power" in out


def test_daily_twice_gives_the_same_table(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "ws")
    main(["daily", "--tables", tables, "--workspace", root, "--show", "1"])
    first = sorted(map(tuple, Workspace(spark, root).loss.read().collect()))
    main(["daily", "--tables", tables, "--workspace", root, "--show", "1"])
    assert sorted(map(tuple, Workspace(spark, root).loss.read().collect())) == first
    assert first
