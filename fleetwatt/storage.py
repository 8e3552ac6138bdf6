"""List folders and read or write small text files on any file system Spark supports.

These helpers never delete or overwrite files, and are not used for table data.
"""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    # Serialize the listing as "{path,path}" in the JVM, so the number of Py4J calls is independent of folder size.
    statuses = fs.listStatus(jvm_path)
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    serialized = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    names = f",{serialized[1:-1]}".split(f",{paths[0].toString().rpartition('/')[0]}/")
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers would resolve it."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a text file, or an empty string if the file is empty."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = getattr(spark._jvm, "java.io.InputStreamReader")(
        fs.open(jvm_path), "UTF-8"
    )
    with closing(getattr(spark._jvm, "java.io.BufferedReader")(stream)) as reader:
        return reader.readLine() or ""


def write_line_atomically(
    spark: SparkSession, folder: str, name: str, line: str
) -> None:
    """Atomically create a one-line file. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = hadoop_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(f"{line}\n".encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another run")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
