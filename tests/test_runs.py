"""Run entry points: reruns, resumed replays and empty stores."""

from __future__ import annotations

import os
import tempfile

from sql_compare import normalize
from usagelens.plans import history, runs
from usagelens.sinks.tables import VersionedTable


def test_daily_run_rerun_writes_new_versions_only(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    store = tempfile.mkdtemp(prefix="daily-run-")
    first = {r.table_name: r.row_count for r in runs.daily_build_run(spark, location, store=store).collect()}
    again = {r.table_name: r.row_count for r in runs.daily_build_run(spark, location, store=store).collect()}
    assert first == again and len(first) == 6
    for name in first:
        assert len(VersionedTable(spark, f"{store}/{name}").commits()) == 2
    checks = VersionedTable(spark, f"{store}/checks").read()
    assert checks.count() == 20


def test_weekly_run_on_empty_store_holds_the_snapshot(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    store = tempfile.mkdtemp(prefix="weekly-run-")
    counts = {r.table_name: r.row_count for r in runs.weekly_scores_run(spark, location, store=store).collect()}
    assert set(counts) == {"customer_ai_adoption_30d", "reference_readiness_30d"}
    adoption = VersionedTable(spark, f"{store}/customer_ai_adoption_30d")
    assert len(adoption.commits()) == 1 and adoption.read().count() == counts["customer_ai_adoption_30d"]


def test_replay_resumes_after_a_stop(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    straight = history.ai_adoption_table_after_weekly_runs(spark, location)
    store = tempfile.mkdtemp(prefix="replay-")
    table = VersionedTable(spark, store)
    # A replay stopped after its fifth run, then started again.
    history.replay_weekly_adoption(spark, location, table, last="2024-11-27")
    assert len(table.commits()) == 5
    resumed = history.ai_adoption_table_after_weekly_runs(spark, location, store=store)
    assert len(VersionedTable(spark, store).commits()) == 10
    cols = [c for c in straight.columns]
    assert normalize(resumed.select(*cols).collect()) == normalize(straight.select(*cols).collect())
