"""The command-line entry runs the full refresh and single reports."""

from __future__ import annotations

import os

from tripmill.__main__ import main
from tripmill.plans.layers import ALL_DATASETS, Layers


def test_report_and_full_refresh(spark, data_root, workdir, capsys):
    src = f"{data_root}/sf0.001"
    args = ["--yellow", f"{src}/yellow_tripdata.parquet", "--green", f"{src}/green_tripdata.parquet",
            "--format", "parquet"]
    assert main(["report", "vendors", *args]) == 0
    assert "AverageTips" in capsys.readouterr().out
    root = os.path.join(workdir, "out")
    assert main(["full-refresh", *args, "--root", root]) == 0
    counts = {r.dataset: r.row_count for r in Layers(spark, root).manifest(ALL_DATASETS).collect()}
    assert counts["bronze/yellow"] == spark.read.parquet(f"{src}/yellow_tripdata.parquet").count()
    assert counts["silver/valid"] + counts["silver/invalid"] == counts["silver/merged"]
