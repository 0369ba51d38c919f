"""Physical plans stay on the JVM and push work to the scans."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from usagelens.operators.activity import daily_usage
from usagelens.plans import history, models, reports
from usagelens.plans.warehouse import RESOLVED_SCHEMA

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")

def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "location"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


JOBS = {name: fn for module in (models, reports, history) for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and _is_job(fn)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_nodes(spark, location, name):
    plan = _plan(JOBS[name](spark, location))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_staging_pushes_flag_filter_and_prunes_columns(spark, location):
    plan = _plan(models.stage_product_events(spark, location))
    assert "PushedFilters: [IsNull(_airbyte_meta.changes)]" in plan
    assert "properties" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_slice_reads_only_requested_days(spark, location):
    import tempfile

    from usagelens.operators.reports import date_range
    from usagelens.plans.marts import Marts
    from usagelens.sinks.tables import VersionedTable

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="mart-"))
    table.write(Marts(spark, location).daily, partition_by="activity_date", cluster_by=["org_id"])
    plan = _plan(date_range(table.read(), "2024-12-01", "2024-12-31"))
    pruned = plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert ">= 2024-12-01" in pruned and "<=" in pruned


def test_trailing_window_prunes_the_written_mart(spark, location):
    import tempfile

    from usagelens.operators.readiness import reference_readiness
    from usagelens.plans.marts import Marts
    from usagelens.sinks.tables import VersionedTable

    marts = Marts(spark, location)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="mart-"))
    table.write(marts.daily, partition_by="activity_date", cluster_by=["org_id"])
    scores = reference_readiness(table.read(), marts.sources.users, marts.sources.accounts, "2025-01-01")
    plan = _plan(scores)
    assert "PartitionFilters: [isnotnull(activity_date" in plan and "2024-10-03" in plan


def test_daily_usage_shuffles_folded_rows_twice(spark):
    rows = [("o1", None, actor, event, category, 0)
            for actor, event, category in [("u1", "a", "Other"), ("u1", "a", "Other"), ("u1", "b", "Other"),
                                           ("u2", "b", "Other"), (None, "b", "Other"), ("u2", None, "Other")]]
    usage = daily_usage(spark.createDataFrame(rows, RESOLVED_SCHEMA))
    assert len(re.findall("Exchange (?:hash|range)partitioning", _plan(usage))) == 2
    found = usage.select("total_event_count", "unique_user_count", "distinct_event_types", "top_event_type", "top_event_count")
    assert [tuple(r) for r in found.collect()] == [(6, 2, 2, "b", 3)]
