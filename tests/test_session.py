"""Session helpers: UTC, the shared work folder and per-input targets."""

from __future__ import annotations

from dimweave.session import default_target, use_utc, work_dir


def test_targets_are_stable_per_job_and_input(spark, sf001, sf0001):
    a = default_target(spark, "job", sf001, 2021)
    assert a == default_target(spark, "job", sf001, 2021)
    assert a != default_target(spark, "job", sf0001, 2021)
    assert a != default_target(spark, "job", sf001, 2020)
    assert a != default_target(spark, "other", sf001, 2021)
    assert a.startswith(work_dir(spark))


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_use_utc_pins_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
