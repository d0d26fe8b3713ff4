"""File operations for any Hadoop-compatible file system. None of them deletes data."""

from __future__ import annotations

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duesight.errors import DuesightError


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped = "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in folder)
    fs, glob = resolve_hadoop_path(spark, f"{escaped}/{pattern}")
    if not (statuses := fs.globStatus(glob)):
        return []
    # Fetch the paths from the JVM as a single string to avoid several Py4J calls per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_tree(spark: SparkSession, folder: str) -> list[str]:
    """List all files and directories under ``folder`` as relative paths, in breadth-first order."""
    relative_paths, depth = [], 1
    while paths := list_folder(spark, folder, "/".join("*" * depth)):
        relative_paths += ["/".join(path.split("/")[-depth:]) for path in paths]
        depth += 1
    return relative_paths


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a new file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a file, or None if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    can_move = fs.exists(source_path) and not fs.exists(target_path)
    if not (
        can_move
        and fs.mkdirs(target_path.getParent())
        and fs.rename(source_path, target_path)
    ):
        raise DuesightError(f"cannot move {source} to {target}")


def read_footer_columns(df: DataFrame) -> list[str] | None:
    """Read the column names from the first input file's Parquet footer, or return None if there are no files.

    Unlike schema inference, this does not trigger a Spark job. The full file list stays in the JVM.
    """
    input_files = df._jdf.inputFiles()
    if len(input_files) == 0:
        return None
    java_class = partial(_java_class, df.sparkSession)
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    path = java_class("org.apache.hadoop.fs.Path")(
        java_class("java.net.URI")(input_files[0])
    )
    # Pass explicit read options so the reader does not re-parse the Hadoop configuration files.
    reader = java_class("org.apache.parquet.hadoop.ParquetFileReader").open(
        java_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            path, hadoop_conf
        ),
        java_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build(),
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()
