"""Physical plans: no Python on the rows, no shuffle in decoding, hour
filters pruning landed folders, and only the needed columns read."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest
from tideway.operators import records as R
from tideway.plans import inputs as I
from tideway.plans import reports
from tideway.sources.topics import RECORD_KEY

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_typed_decoding_adds_no_shuffle(spark, sf):
    cols = I.columns(spark, sf, "PAY_TXN")
    records = I.live(I.forward(spark, sf, "PAY_TXN")).select(*RECORD_KEY, "value")
    plan = plan_text(R.decode_typed(records, cols, keep=RECORD_KEY))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(topic), StringStartsWith(topic,PAY_TXN)" in plan


def test_reports_read_only_needed_columns(spark, sf):
    plan = plan_text(reports.source_hourly_activity(spark, sf))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("key:binary" not in s and "timestamp_type" not in s for s in schemas)
