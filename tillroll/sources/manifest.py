"""Which folders make up a stored table right now.

A table that is never changed in place writes new folders and then publishes a list of those
that count. Lists are numbered files of JSON; a number appears by renaming a finished file, so a
job that stops before publishing leaves readers with the previous list. Older lists and their
folders stay readable. One job at a time may publish to the same folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifest:
    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self.folder = folder.rstrip("/")
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._path(f"{self.folder}/{name}")

    def versions(self) -> list[int]:
        """All published numbers, oldest first."""
        if not self._files.exists(self._path(self.folder)):
            return []
        names = [found.getPath().getName() for found in self._files.listStatus(self._path(self.folder))]
        return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())

    def read(self, version: int | None = None) -> dict:
        """What a number (default: the latest) lists; nothing if none was published."""
        if version is None:
            published = self.versions()
            if not published:
                return {}
            version = published[-1]
        stream = self._files.open(self._file(f"{version:09d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, content: dict) -> int:
        """Make ``content`` the latest list and return its number."""
        version = max(self.versions(), default=0) + 1
        draft, final = self._file(f"draft-{uuid.uuid4().hex}"), self._file(f"{version:09d}.json")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job published version {version} of {self.folder} at the same time")
        return version
