from types import SimpleNamespace

import pytest

from tabulith import runtime


def make_stub_session(master: str, checkpoint_dir: str | None):
    conf = {runtime.CHECKPOINT_SETTING: checkpoint_dir}
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert runtime.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job_")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.new_scratch_path(make_stub_session(master, None), "job")


def test_rejects_local_dir_not_shared_with_executors(spark, tmp_path, monkeypatch):
    runtime._require_shared_folder(spark, f"file:{tmp_path}/mounted")
    write_file = runtime.files.write_file
    monkeypatch.setattr(
        runtime.files,
        "write_file",
        lambda session, path, content: write_file(session, path),
    )
    with pytest.raises(RuntimeError, match="Executors cannot see"):
        runtime._require_shared_folder(spark, f"file:{tmp_path}/private")


def test_checkpointed_dataframe_is_not_recomputed(spark):
    checkpointed_df = runtime.checkpoint_frame(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert checkpointed_df.collect() == checkpointed_df.collect()
