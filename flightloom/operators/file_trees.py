"""Distributed listing, copying and checksumming of directory trees, for files of any format.

Spark's built-in readers skip empty, hidden and marker files and load each file fully into memory. These tasks use
Arrow's file system API instead, which supports mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

import hashlib
import posixpath
import shutil
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flightloom.errors import JobError, MissingData
from flightloom.schemas import BOOLEAN, LONG, STRING, record
from flightloom.sources.files import Location
from flightloom.workspace import materialize

BUFFER_BYTES = 8 << 20
_ROWS_PER_BATCH = 1000
# Matches the checksum sidecar files that Hadoop writes next to each file on a mounted file system.
CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]+\.crc$"


def open_tree(uri: str) -> FileSystem:
    """Return a file system rooted at the directory given by a fully qualified Hadoop URI."""
    scheme, rest = uri.split(":", 1)
    filesystem, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return SubTreeFileSystem(path, filesystem)


def create_file(tree: FileSystem, path: str) -> pa.NativeFile:
    """Open an output stream that creates or overwrites `path`, creating parent directories as needed."""
    if parent_dir := posixpath.dirname(path):
        tree.create_dir(parent_dir)
    return tree.open_output_stream(path, compression=None)


def walk_tree(root: Location) -> DataFrame:
    """Recursively list the `relative_path` of every file. Directories at the same depth are listed in parallel."""
    if not root.exists() or root.is_file():
        raise MissingData(f"There is no folder {root.path}")
    directories = root.spark.range(1).select(F.lit("").alias("relative_path"))
    levels = []
    while not levels or not directories.isEmpty():
        entries = _flat_map_paths(
            directories, _list_folder, [root], relative_path=STRING, is_folder=BOOLEAN
        )
        levels.append(materialize(entries))
        directories = levels[-1].where("is_folder")
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def copy_tree(source: Location, target: Location) -> int:
    """Recursively copy all files from `source` to `target`, byte for byte, and return the file count.

    Existing files at the same relative path are overwritten; other files are left untouched. If a file cannot be
    copied, the remaining files are still copied before the job fails. It is safe to rerun.
    """
    shorter_path, longer_path = sorted(
        (f"{location.absolute().path}/" for location in (source, target)), key=len
    )
    if longer_path.startswith(shorter_path):
        raise JobError(
            f"{source.path} and {target.path} must not lie within each other"
        )
    files = walk_tree(source)
    target.make_folder()
    results = _flat_map_paths(files, _copy_file, [source, target], error=STRING)
    file_count, failed_count, sample_error = results.agg(
        F.count("*"), F.count("error"), F.min("error")
    ).first()
    if failed_count:
        raise JobError(
            f"{failed_count} of {file_count} files could not be copied, such as {sample_error}"
        )
    return file_count


def checksum_tree(root: Location) -> DataFrame:
    """Return `relative_path`, `size_bytes` and `sha256` for every file except Hadoop's checksum files."""
    files = walk_tree(root).where(~F.col("relative_path").rlike(CHECKSUM_FILE_PATTERN))
    return _flat_map_paths(
        files,
        _checksum_file,
        [root],
        relative_path=STRING,
        size_bytes=LONG,
        sha256=STRING,
    )


def _flat_map_paths(
    paths: DataFrame, action: Callable, roots: list[Location], **columns
) -> DataFrame:
    """Distribute the paths evenly across partitions and return the rows that `action(path, *trees)` yields."""
    schema = record(**columns)
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uris = [root.absolute().path for root in roots]
    map_partition = partial(
        _apply_path_action, action=action, uris=uris, layout=to_arrow_schema(schema)
    )
    return (
        paths.select("relative_path")
        .repartition(num_partitions, "relative_path")
        .mapInArrow(map_partition, schema)
    )


def _apply_path_action(
    batches: Iterable[pa.RecordBatch],
    action: Callable,
    uris: list[str],
    layout: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    trees = [open_tree(uri) for uri in uris]
    rows = (
        row
        for batch in batches
        for path in batch[0].to_pylist()
        for row in action(path, *trees)
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=layout)


def _list_folder(path: str, tree: FileSystem) -> Iterator[tuple]:
    return (
        (entry.path, entry.type == FileType.Directory)
        for entry in tree.get_file_info(FileSelector(path))
    )


def _copy_file(path: str, source: FileSystem, target: FileSystem) -> Iterator[tuple]:
    parent_dir, name = posixpath.split(path)
    checksum_path = posixpath.join(parent_dir, f".{name}.crc")
    try:
        with source.open_input_stream(path, compression=None) as reader, create_file(
            target, path
        ) as writer:
            shutil.copyfileobj(reader, writer, BUFFER_BYTES)
        # Truncate a stale checksum, which would make Hadoop reject the new file. Hadoop ignores empty checksums.
        if (
            target.get_file_info(checksum_path).is_file
            and not source.get_file_info(checksum_path).is_file
        ):
            create_file(target, checksum_path).close()
    except OSError as error:
        yield (f"{path}: {error}",)
    else:
        yield (None,)


def _checksum_file(path: str, tree: FileSystem) -> Iterator[tuple]:
    digest, size = hashlib.sha256(), 0
    with tree.open_input_stream(path, compression=None) as file:
        while data := file.read(BUFFER_BYTES):
            digest.update(data)
            size += len(data)
    yield path, size, digest.hexdigest()
