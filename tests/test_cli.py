"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from usagelens.__main__ import jobs, main


def test_cli_runs_a_job_to_parquet(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "users")
    main(["stage_users", location, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(location, "app_users.parquet")).count()


def test_cli_lists_every_job():
    names = jobs()
    assert {"org_daily_activity", "data_quality_report", "stream_stage_events",
            "daily_activity_incremental_refresh"} <= set(names)


def test_cli_reports_read_a_store(spark, data_dir):
    location, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="cli-")
    report = ["feature_category_breakdown", location, "--as-of", "2024-12-20"]
    main([*report, "--out", f"{root}/expected"])
    main(["resolve_event_orgs", location, "--store", f"{root}/store", "--out", f"{root}/resolved"])
    # No raw events are landed here, so only the store can serve the report.
    os.makedirs(f"{root}/landed")
    for name in ("app_users", "organizations", "crm_accounts"):
        os.symlink(os.path.join(location, f"{name}.parquet"), f"{root}/landed/{name}.parquet")
    spark.read.parquet(os.path.join(location, "product_events.parquet")).limit(0).write.parquet(f"{root}/landed/product_events.parquet")
    try:
        main([report[0], f"{root}/landed", *report[2:], "--store", f"{root}/store", "--out", f"{root}/found"])
    finally:
        spark.conf.unset("usagelens.store")
    expected, found = (sorted(map(tuple, spark.read.parquet(f"{root}/{name}").collect())) for name in ("expected", "found"))
    assert found == expected and found


def test_cli_merges_into_a_kept_table(spark, data_dir):
    location, root = os.path.join(data_dir, "sf0.01"), tempfile.mkdtemp(prefix="cli-")
    for as_of in ("2024-09-01", "2025-01-01"):
        main(["customer_ai_adoption_30d", location, "--as-of", as_of, "--store", f"{root}/adoption", "--out", f"{root}/{as_of}"])
    first, both = (spark.read.parquet(f"{root}/{as_of}") for as_of in ("2024-09-01", "2025-01-01"))
    assert first.join(both, "org_id", "left_anti").isEmpty()
