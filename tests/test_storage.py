from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from adscreen.sources import storage
from adscreen.sources.tables import replace_dataset, write_dataset


def test_write_dataset_does_not_overwrite_existing_data(spark, tmp_path):
    written_df = write_dataset(spark.range(3), f"{tmp_path}/ids")
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(5), f"{tmp_path}/ids")
    assert written_df.count() == 3


def test_replace_dataset_is_atomic(spark, tmp_path):
    dataset_dir = str(tmp_path)
    replace_dataset(spark.range(3), dataset_dir)
    with pytest.raises(Exception, match="half way"):
        replace_dataset(
            spark.range(4).selectExpr("if(id < 3, id, raise_error('half way')) AS id"),
            dataset_dir,
        )
    assert spark.read.parquet(storage.latest_version(spark, dataset_dir)).count() == 3
    replace_dataset(spark.range(5), dataset_dir)
    assert spark.read.parquet(storage.latest_version(spark, dataset_dir)).count() == 5


def make_fake_session(conf: dict, master: str = "yarn"):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        storage.make_scratch_path(cluster_session, "sets") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/adscreen-sets-")
    assert first_path != second_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.make_scratch_path(make_fake_session({}), "sets")


def test_scratch_path_uses_spark_temp_dir_in_local_mode(spark):
    assert SparkFiles.getRootDirectory() in storage.make_scratch_path(
        make_fake_session({}, "local[2]"), "sets"
    )
