"""Reading `;` export files, and starting a live query from the command line."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from tardy.operators.ingest import incidents
from tardy.schemas import REPORT_FIELDS
from tardy.sources.reports import read_report_csv


def test_csv_export_reads_by_position_with_quotes(spark, scratch_dir):
    # made-up export rows: a quoted school list holding ';' and a vendor holding ','
    header = ";".join(f.title() for f in REPORT_FIELDS)
    row = ["2021-2022", "1", "Pre-K", "7", "K1", "Heavy Traffic", '"11;22;33"', "2021-09-01T07:00:00.000", "x",
           "Bronx", '"ACME, INC."', "16-30 Min"] + [""] * 9
    bad = list(row)
    bad[11] = "6 hours"
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as f:
        f.write("\n".join([header, ";".join(row), ";".join(bad)]) + "\n")
    got = incidents(read_report_csv(spark, path)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.reason, r.boro, r.vendor, r.delay_min) == ("Heavy Traffic", "Bronx", "ACME, INC.", 23)


def test_cli_runs_a_live_query(data_dir, scratch_dir):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                                         env.get("PYTHONPATH", "")])
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    cmd = [sys.executable, "-m", "tardy.streaming.cli", "--query", "boro_delay", "--grain", "week",
           "--connector", "file", "--source", os.path.join(data_dir, "sf0.001"), "--glob", "feed_messages.parquet",
           "--out", out, "--checkpoint", ck]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = json.loads(done.stdout.strip().splitlines()[-1])
    assert [(c["query"], c["grain"]) for c in counts] == [("query1", "week")]
    assert counts[0]["messages"] > counts[0]["rejected"] > 0 == counts[0]["late"]
    assert any(p.endswith(".parquet") for p in os.listdir(os.path.join(out, "batch_id=0")))
