"""The command line lists queries and runs one into a new Parquet folder."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "strata", *args], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)


def test_list_names_every_query():
    out = run_cli("list")
    assert out.returncode == 0
    assert "approved_share_trend_day" in out.stdout.split()


def test_run_writes_a_new_folder(data_root, tmp_path):
    target = str(tmp_path / "states")
    out = run_cli("run", "build_states", "--tables", os.path.join(data_root, "sf0.001"),
                  "--output", target)
    assert out.returncode == 0, out.stderr[-2000:]
    assert pq.read_table(target).num_rows > 0
    again = run_cli("run", "build_states", "--tables", os.path.join(data_root, "sf0.001"),
                    "--output", target)
    assert again.returncode != 0
