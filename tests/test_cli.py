"""The command-line runner, in its own process since it owns (and stops) its Spark session."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from oracle import duckdb_rows
from tessera.plans import retail

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, cwd):
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))}
    return subprocess.run([sys.executable, "-m", "tessera", *args], cwd=cwd, env=env, capture_output=True,
                          text=True, timeout=600)


def test_cli_writes_a_job_result_and_never_overwrites(sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "segments")
    args = ["retail.customers_per_segment", sf0001, "--out", out, "--shuffle-partitions", "2",
            "--conf", f"spark.checkpoint.dir={scratch_dir}/state"]
    first = _run(args, scratch_dir)
    assert first.returncode == 0, first.stderr[-2000:]
    got = sorted(tuple(r.values()) for r in pq.read_table(out).to_pylist())
    _, expected = duckdb_rows(sf0001, retail.CUSTOMERS_PER_SEGMENT_SQL)
    assert got == sorted(tuple(r) for r in expected)
    second = _run(args, scratch_dir)
    assert second.returncode != 0
    assert sorted(tuple(r.values()) for r in pq.read_table(out).to_pylist()) == got
