"""Manage directories, small control files and checkpoints on any Spark-supported file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from flightloom.errors import MissingCheckpointDirError
from flightloom.session import is_local, use_performance_settings

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Reader options. On mounted directories Hadoop looks for a checksum file next to each data file,
# and that lookup fails for file names containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Parquet options for intermediate data with rows of up to several megabytes.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "snappy",
    # By default the writer buffers 100 rows before checking their size.
    "parquet.page.size.row.check.min": "1",
    # The reader decodes thousands of rows per batch unless the row group ends first.
    "parquet.block.size": str(8 * 1024 * 1024),
}


def join_path(base: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([base.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """File and directory operations backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of a path that may be relative or lack a scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the `qualified` path as a percent-encoded URI."""
        return self._path(self.qualified(path)).toUri().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """The names directly inside ``folder``; none if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def paths_under(self, directory: str) -> list[str]:
        """Recursively list `qualified` file paths, fetching them from the JVM in bulk."""
        apache = self._jvm.org.apache
        scala = self._jvm.scala
        leaf_statuses = apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(
            *self._locate(directory)
        )
        hadoop = apache.hadoop.fs
        statuses = leaf_statuses.toArray(
            scala.reflect.ClassTag.apply(hadoop.FileStatus().getClass())
        )
        paths = scala.Predef.genericWrapArray(hadoop.FileUtil.stat2Paths(statuses))
        return paths.mkString("", "\0", "\0").split("\0")[: paths.size()]

    def first_data_file(self, directory: str) -> str | None:
        """Return the path of any entry in ``directory`` that is not a marker or hidden, or None."""
        name = next(
            (name for name in self.names(directory) if name[0] not in "_."), None
        )
        return name and join_path(directory, name)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a small file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_file(temp_path, path)

    def move_file(self, source: str, target: str) -> None:
        """Rename a fully written file to ``target``, overwriting any existing file."""
        fs, src_path = self._locate(source)
        dst_path = self._path(target)
        if ":" in dst_path.getName() and fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        if fs.isDirectory(dst_path):
            raise IsADirectoryError(target)
        fs.mkdirs(dst_path.getParent())
        if not fs.rename(src_path, dst_path):
            # HDFS and object stores support rename with overwrite only through FileContext.
            hadoop = self._jvm.org.apache.hadoop.fs
            overwrite = hadoop.Options.Rename.OVERWRITE
            options = self._jvm.java.lang.reflect.Array.newInstance(
                overwrite.getClass(), 1
            )
            options[0] = overwrite
            file_context = hadoop.FileContext.getFileContext(
                fs.getUri(), self._configuration
            )
            file_context.rename(src_path, dst_path, options)

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file to a new path, preserving its modification time."""
        (src_fs, src_path), (dst_fs, dst_path) = self._locate(source), self._locate(
            target
        )
        if src_fs.getUri().getScheme() == "file":
            src_fs = src_fs.getRawFileSystem()
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(src_fs, src_path, dst_fs, dst_path, False, False, self._configuration)
        dst_fs.setTimes(
            dst_path, src_fs.getFileStatus(src_path).getModificationTime(), -1
        )

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent``."""
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return OwnFolder(path, fs, hadoop_path)


class OwnFolder:
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, path: str, fs: JavaObject, hadoop_path: JavaObject):
        self.path = path
        self._system = fs
        self._located = hadoop_path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._located, True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. On a cluster that
    would lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise MissingCheckpointDirError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage for output that has no explicit destination."""
    return HadoopFileSystem(spark).new_folder(get_shared_dir(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    with use_performance_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored(rows: DataFrame, *folder_keys: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet on shared storage for the duration of the context.

    Unlike `cached`, this holds no data in executor memory, and each action benefits from column
    pruning and from partition pruning on ``folder_keys``.
    """
    spark = rows.sparkSession
    staging_dir = HadoopFileSystem(spark).new_folder(get_shared_dir(spark), "rows")
    try:
        with use_performance_settings(spark):
            rows.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
                staging_dir.path, "append", list(folder_keys)
            )
        yield spark.read.schema(rows.schema).parquet(escape_glob(staging_dir.path))
    finally:
        staging_dir.remove()
