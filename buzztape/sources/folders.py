"""Directory operations for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Directories created or published by this process. Only these can be deleted.
_owned_folders: set[str] = set()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one "{a,b}" string, since a Py4J call per entry is slow for long listings.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not paths:
        return []
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:])


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a completed staging directory to its target path, which must not already exist."""
    file_system, source = _get_filesystem_and_path(spark, draft)
    _, destination = _get_filesystem_and_path(spark, target)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not publish {draft} as {target}")
    _owned_folders.add(target)


def create(spark: SparkSession, path: str) -> None:
    """Create an empty directory, failing if the path already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    _owned_folders.add(path)


def is_owned(path: str) -> bool:
    """Return whether this process created or published the directory."""
    return path in _owned_folders


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory, raising ``PermissionError`` if this process does not own it."""
    if not is_owned(path):
        raise PermissionError(f"{path} was not made by this process")
    _owned_folders.remove(path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
