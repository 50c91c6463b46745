"""The command line runs each job and writes under --out."""

from __future__ import annotations

import os
import tempfile

import pytest

from qualm.cli import parse_args, run


@pytest.mark.parametrize("command, written", [("remediate", "remediation_log"),
                                              ("ingest", "rejects")])
def test_cli_runs_job(spark, data_root, command, written):
    out = tempfile.mkdtemp(prefix=f"qualm-cli-{command}-")
    args = parse_args([command, "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    assert run(args, spark).count() >= 1
    assert os.path.isdir(os.path.join(out, written))


def test_cli_rejects_unknown_command():
    with pytest.raises(SystemExit):
        parse_args(["explode", "--data", "x", "--out", "y"])
