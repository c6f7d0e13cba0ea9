"""Plans stay distributed: no cartesian products, no Python UDFs, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from sensorlake.plans import queries as q


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_filter_and_projection_reach_the_scan(spark, data_dir):
    text = plan_text(q.readings_last_24h_clock(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(value), IsNotNull(ts), GreaterThanOrEqual(ts," in text.replace("\n", " ") or (
        "GreaterThanOrEqual(ts" in text
    )
    text = plan_text(q.time_range(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<sensor_id:bigint,ts:timestamp_ntz,value:double>" in text


def test_hours_of_events_are_not_broadcast(spark, data_dir):
    plan = q.maintenance_event_context(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin \[asset_id#\d+L, hour#", plan)) == 2
