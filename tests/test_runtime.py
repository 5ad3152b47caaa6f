import logging
import tracemalloc
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from pixelfold import reports, runtime, storage

SETTING_KEY = "spark.sql.files.openCostInBytes"


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes needed to resolve the shared folder."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        runtime.shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        runtime.shared_folder(make_stub_session(master, {}))


def test_shared_folder_is_created_once_in_local_mode():
    session = make_stub_session("local[4]", {})
    assert runtime.shared_folder(session) == runtime.shared_folder(session)
    assert Path(runtime.shared_folder(session)).is_dir()


def test_temporary_folder_is_under_shared_folder_and_removed_on_error(spark):
    with pytest.raises(InterruptedError), runtime.temporary_folder(
        spark, "test"
    ) as location:
        temp_dir = Path(location.removeprefix("file:"))
        (temp_dir / "inner").mkdir()
        raise InterruptedError
    assert location.startswith(runtime.shared_folder(spark))
    assert not temp_dir.exists()


def test_default_settings_respect_overrides_and_restore_conf(spark):
    with runtime.default_settings(spark):
        assert spark.conf.get(SETTING_KEY) == runtime.WIDE_ROW_SETTINGS[SETTING_KEY]
    assert spark.conf.get(SETTING_KEY, None) is None
    with runtime.settings(spark, {SETTING_KEY: "1m"}):
        with runtime.default_settings(spark):
            assert spark.conf.get(SETTING_KEY) == "1m"
        assert spark.conf.get(SETTING_KEY) == "1m"


def test_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(runtime.settings(spark, {SETTING_KEY: "1m"}))
        second_stack.enter_context(runtime.settings(spark, {SETTING_KEY: "1m"}))
        first_stack.close()
        assert spark.conf.get(SETTING_KEY) == "1m"
    assert spark.conf.get(SETTING_KEY, None) is None


@pytest.mark.parametrize(
    ("level", "shown"), [(logging.NOTSET, "pixelfold: done\n"), (logging.ERROR, "")]
)
def test_log_info_writes_to_stderr_unless_suppressed_by_log_level(
    capsys, caplog, level, shown
):
    with caplog.at_level(level, "pixelfold"):
        reports.log_info("done")
    assert capsys.readouterr().err == shown


def test_model_is_broadcast_once(spark):
    model = np.zeros(3)
    assert runtime.broadcast(model) is runtime.broadcast(model)
    assert [runtime.broadcast(np.full(1, value)).value[0] for value in range(3)] == [
        0,
        1,
        2,
    ]


def test_write_bytes_avoids_full_in_memory_copy(spark, tmp_path):
    content = np.random.default_rng(0).bytes(8 * 2**20 + 1)
    tracemalloc.start()
    storage.write_bytes(spark, str(tmp_path / "model"), content)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(content) and (tmp_path / "model").read_bytes() == content


def test_map_records_bounds_memory_use_for_large_batches(spark):
    def measure_memory(records):
        tracemalloc.start()
        next(records)
        buffered_bytes = sum(
            trace.size
            for trace in tracemalloc.take_snapshot().traces
            if 2000 < trace.size < 2100
        )
        tracemalloc.stop()
        yield {"held": buffered_bytes, "n_records": 1 + sum(1 for _ in records)}

    df = spark.range(8000, numPartitions=1).selectExpr(
        "binary(rpad(string(id), 2000, 'x')) AS content"
    )
    buffered_bytes, n_records = runtime.map_records(
        df, measure_memory, "held bigint, n_records bigint"
    ).first()
    assert n_records == 8000 and 0 < buffered_bytes < 2 * 2**20
