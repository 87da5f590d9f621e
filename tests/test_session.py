"""Output and checkpoint folders come from the session's settings."""

from __future__ import annotations

from vigia import session


def test_folders_follow_settings(spark, tmp_path):
    before = spark.conf.get(session.OUTPUT_DIR_CONF)
    spark.conf.set(session.OUTPUT_DIR_CONF, str(tmp_path / "out"))
    try:
        assert session.output_root(spark) == str(tmp_path / "out")
        a, b = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
        assert a != b and a.startswith(str(tmp_path / "out") + "/x/")
    finally:
        spark.conf.set(session.OUTPUT_DIR_CONF, before)
    assert session.checkpoint_dir(spark)
    assert session.table_path("/data/", "notifications") == "/data/notifications.parquet"
