"""File system helpers that work with any Hadoop-compatible path."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Raises if the file system is unreachable."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file unless it exists. Returns whether this call created it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Raises if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory shared by all executors. It is deleted when the application exits."""
    temp_dir = (
        f"{_get_shared_root(spark).rstrip('/')}/demandloom-{label}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
