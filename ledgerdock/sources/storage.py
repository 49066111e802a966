"""Path and small-file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as resolved by the session."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it doesn't exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(filter(_is_visible, names))


def has_file(spark: SparkSession, location: str) -> bool:
    """Return whether a non-hidden file exists at or below the location, stopping at the first match."""
    fs, path = _get_filesystem_and_path(spark, location)

    def contains_file(status) -> bool:
        children = (
            fs.listStatusIterator(status.getPath()) if status.isDirectory() else None
        )
        while children and children.hasNext():
            if _is_visible(
                (child := children.next()).getPath().getName()
            ) and contains_file(child):
                return True
        return children is None

    return fs.exists(path) and contains_file(fs.getFileStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a path with a single rename. Raises FileExistsError if the destination exists."""
    fs, target = _get_filesystem_and_path(spark, destination)
    if fs.exists(target):
        raise FileExistsError(f"{destination} already exists")
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target):
        raise OSError(f"Could not move {source} to {destination}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read the full contents of a small file as text."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a file atomically. Raises FileExistsError if it already exists."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def concat_files(
    spark: SparkSession, parts: Sequence[str], destination: str, header: bytes
) -> None:
    """Concatenate ``parts`` into a new file, in order. Each must start with ``header``, which is written only once."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    fs, path = _get_filesystem_and_path(spark, destination)
    with closing(fs.create(path, False)) as output_stream:
        output_stream.write(header)
        for part in parts:
            part_fs, part_path = _get_filesystem_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                if bytes(input_stream.readNBytes(len(header))) != header:
                    raise ValueError(f"{part} doesn't begin with the header")
                copy_bytes(input_stream, output_stream, 2**20, False)


class UniqueFolder:
    """A uniquely named folder. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        fs, path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(path, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerdock-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root, for data that a returned DataFrame still depends on."""
    return UniqueFolder(spark, checkpoint_root(spark), label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint root and delete it on exit."""
    folder = UniqueFolder(spark, checkpoint_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.discard()


def write_parquet(rows: DataFrame, location: str, by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder. No ``_SUCCESS`` marker is needed, as readers only get the path after the write."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).partitionBy(*by).parquet(location)


def materialize(
    rows: DataFrame, location: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    Unlike a checkpoint, the result supports column pruning and has size statistics.
    """
    spark = rows.sparkSession
    location = location or scratch_folder(spark, "step")
    write_parquet(rows, location, by)
    return spark.read.schema(rows.schema).parquet(location)
