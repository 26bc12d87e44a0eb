"""The command-line runner finds every query and runs one."""

from sensorlake import cli


def test_runs_a_query(spark, small, tmp_path, capsys):
    out = tmp_path / "hourly"
    cli.main(["hourly_sensor_stats", small, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
    cli.main(["--list"])
    assert "route_topic" in capsys.readouterr().out
