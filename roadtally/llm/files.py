"""Direct file I/O from Spark tasks, on a file system shared by all executors."""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from roadtally.sources import folders


def ensure_folder_uri(spark: SparkSession, path: str) -> str:
    """Create the folder if needed and return the URI that tasks use to access it."""
    return folders.make_folder(spark, path).replace("s3a://", "s3://", 1)


def write_file_atomic(uri: str, name: str, content: bytes | pa.Buffer) -> None:
    """Write to a hidden temporary file and rename it, so failed or retried tasks never expose a partial file."""
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file as a memory map if it is mounted locally, otherwise as a seekable remote file."""
    fs, root = FileSystem.from_uri(uri)
    path = f"{root}/{name}"
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
