"""Files that tasks write to and read from the shared folder, on any file system Arrow can reach."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(path: str):
    """Open a new file for writing, with the folders above it."""
    system, name = _locate(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def read(path: str):
    """Open a file for reading from its start."""
    system, name = _locate(path)
    return system.open_input_stream(name, compression=None, buffer_size=1 << 20)


def one_file_per_task(listed: DataFrame, most_tasks: int = 20_000) -> DataFrame:
    """Spread a list of files so that each task reads one, or a few where there are very many."""
    return listed.repartition(max(1, min(listed.count(), most_tasks)))
