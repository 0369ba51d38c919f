"""Working-folder resolution and the audit stamp."""

from __future__ import annotations

import datetime as dt

from usagelens.session import fresh_dir, work_dir
from usagelens.sinks.tables import stamp_loaded_at


def test_work_dir_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = work_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    else:
        assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_fresh_dirs_are_unique_and_inside_the_work_dir(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/x-")


def test_loaded_at_can_be_pinned(spark):
    at = dt.datetime(2025, 1, 1, 6, 30)
    df = stamp_loaded_at(spark.range(2), at)
    assert {r._loaded_at for r in df.collect()} == {at}
    assert stamp_loaded_at(spark.range(1)).collect()[0]._loaded_at is not None
