"""File system utilities for the cluster's shared storage.

Outputs are written to a hidden staging path and renamed on success, so partial writes are never visible.
Nothing is overwritten: a replaceable output is stored as numbered versions, and readers use the
latest. Like Spark's own streaming checkpoints, this relies on an atomic rename.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_VERSION_NAME = re.compile(r"v(\d{8})\w*")


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, skipping those Spark treats as hidden, or [] if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the entries that :func:`list_names` would return, without fetching their names."""
    fs, pattern = _locate(spark, f"{folder}/[^_.]*")
    return len(fs.globStatus(pattern) or ())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
    require_absent(spark, target)
    fs, hadoop_path = _locate(spark, target)
    if not fs.rename(_locate(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a model config."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def require_outside(spark: SparkSession, path: str, input_folder: str) -> None:
    """Reject an output path inside the input directory, where the next run would read it as input."""
    if f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, input_folder)}/"
    ):
        raise ValueError(f"{path} lies inside the input folder {input_folder}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` if the block succeeds.

    Raises ``FileExistsError`` if ``path`` exists at commit time. The staging path is deleted on failure.
    """
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
        move(spark, staging_path, path)
    except Exception:
        fs, hadoop_path = _locate(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:08d}"


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the numbered versions in a directory, oldest first."""
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if _VERSION_NAME.fullmatch(name)
    ]


def latest_version(spark: SparkSession, folder: str) -> str:
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been saved in {folder}")
    return versions[-1]


def next_version(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next version."""
    versions = list_versions(spark, folder)
    latest_number = (
        int(_VERSION_NAME.fullmatch(posixpath.basename(versions[-1]))[1])
        if versions
        else 0
    )
    return version_path(folder, latest_number + 1)


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the directory that all executors share for intermediate results.

    The setting is optional only in local mode, which falls back to a session directory under
    ``spark.local.dir``. Spark cleans that directory up when the session ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{SparkFiles.getRootDirectory()}/adscreen"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/adscreen-{purpose}-{uuid.uuid4().hex}"
