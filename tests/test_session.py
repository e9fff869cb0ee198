import threading

import pytest

from kerbline.session import (
    build_session,
    settings,
    settings_for_one_call,
    run_concurrently,
    clone_session,
)
from kerbline.storage.scratch import CHECKPOINT_DIR

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
UNSET_SETTING = "spark.kerbline.test.unset"


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: 3, UNSET_SETTING: "set"}
    ):
        raise KeyError(spark.conf.get(UNSET_SETTING))
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
        spark.conf.get(UNSET_SETTING, None),
    ) == ("8", None)


def test_settings_context_does_not_block_threads_started_inside_it(spark):
    def apply_settings() -> None:
        with settings_for_one_call(spark, {UNSET_SETTING: "set"}):
            pass

    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: 3}):
        thread = threading.Thread(target=apply_settings, daemon=True)
        thread.start()
        thread.join(timeout=20)
        assert not thread.is_alive()


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    with settings(spark, {UNSET_SETTING: "inherited"}):
        clone = clone_session(spark, {SHUFFLE_PARTITIONS_SETTING: 3})
    assert (
        clone.conf.get(UNSET_SETTING),
        clone.conf.get(SHUFFLE_PARTITIONS_SETTING),
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
    ) == ("inherited", "3", "8")


def test_cloned_session_inherits_checkpoint_dir_set_after_startup(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_DIR)
    try:
        clone = clone_session(build_session(conf={CHECKPOINT_DIR: str(tmp_path)}), {})
    finally:
        build_session(conf={CHECKPOINT_DIR: original_dir})
    assert clone.conf.get(CHECKPOINT_DIR) == str(tmp_path)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
