"""Physical plan shape: pruned, pushed-down scans, JVM-only expressions, one dedupe shuffle."""

from __future__ import annotations

import re

from tripmill.plans.flow import TripFlow
from tripmill.sources import csv_lines


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.001")
    for df in (flow.valid, flow.deduped, flow.vendor_report(), flow.location_report(),
               csv_lines.conform_lines(spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet"))):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.001")
    text = plan_text(flow.vendor_report())
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)>", text)
    assert schemas, text
    for s in schemas:
        names = {f.split(":")[0] for f in s.split(",")}
        assert "fare_amount" not in names and "congestion_surcharge" not in names
        assert len(names) == 9


def exchanges(df) -> int:
    return len(re.findall(r"\(\d+\) Exchange\n", plan_text(df)))


def test_dedupe_is_one_shuffle(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.001")
    assert exchanges(flow.deduped) - exchanges(flow.valid) == 1


def test_reports_combine_before_shuffle(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.001")
    text = plan_text(flow.vendor_report())
    assert "partial_sum" in text and "partial_max" in text


def test_silver_reads_bronze_parquet_not_the_csv(spark, data_root, workdir, monkeypatch):
    from tripmill.plans import layers as layers_module
    from tripmill.sources import sinks as sinks_module
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.001")
    y, g = f"{workdir}/y", f"{workdir}/g"
    sinks_module.write_csv(flow.yellow, y)
    sinks_module.write_csv(flow.green, g)
    seen = []
    original = layers_module.Layers.silver_conform

    def capture(self, yellow_raw, green_raw):
        seen.extend(plan_text(df) for df in (yellow_raw, green_raw))
        return original(self, yellow_raw, green_raw)

    monkeypatch.setattr(layers_module.Layers, "silver_conform", capture)
    layers_module.full_refresh(spark, y, g, f"{workdir}/out", fmt="csv").collect()
    assert len(seen) == 2
    assert all("Scan parquet" in text and "Scan csv" not in text for text in seen)
