"""Binary files that tasks write and read themselves, in a folder that every executor can reach."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame


def locate(path: str) -> tuple[FileSystem, str]:
    """File system and path within it, for a plain path or any URI that Arrow opens."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def fresh_name(partition: int) -> str:
    """A file name no other attempt of the same task uses; only names in a manifest are ever read."""
    return f"part-{partition:05d}-{uuid.uuid4().hex}"


def create(folder: str, name: str) -> NativeFile:
    files, path = locate(folder)
    files.create_dir(path, recursive=True)
    return files.open_output_stream(f"{path}/{name}", compression=None)


def open_ranged(path: str) -> NativeFile:
    """The file for reading at any place: memory-mapped where it is mounted."""
    files, path = locate(path)
    if isinstance(files, LocalFileSystem):
        files = LocalFileSystem(use_mmap=True)
    return files.open_input_file(path)


def one_task_each(rows: DataFrame) -> DataFrame:
    """Deal a short list of work items out so that each gets a task of its own."""
    return rows.repartition(max(1, rows.count()))
