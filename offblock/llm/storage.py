"""Plain files that tasks write and read by byte range, on any file system that Arrow can open."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs


@dataclass(frozen=True)
class Folder:
    """A folder by local path or URI (``file:``, ``hdfs:``, ``s3:``, ``s3a:``, ``gs:``, ``abfs:``)."""

    uri: str

    def open(self, name: str) -> pa.NativeFile:
        system, path = self._locate()
        return system.open_input_file(f"{path}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    def write(self, chunks: Iterable[bytes], suffix: str) -> str:
        """Store a file under the hash of its content, and return that name.

        The file gets its name only when it is complete. A task that is lost or run twice therefore leaves neither
        half a file nor other bytes under a name that is already in use.
        """
        system, path = self._locate()
        system.create_dir(path)
        draft = f"{path}/.{uuid.uuid4().hex}.draft"
        digest = hashlib.sha256()
        with system.open_output_stream(
            draft, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chunks:
                digest.update(chunk)
                stream.write(chunk)
        name = digest.hexdigest()[:32] + suffix
        system.move(draft, f"{path}/{name}")
        return name

    def _locate(self) -> tuple[fs.FileSystem, str]:
        scheme, found, rest = self.uri.partition(":/")
        if not found or scheme == "file":
            return fs.LocalFileSystem(), (
                f"/{rest.lstrip('/')}" if found else os.path.abspath(self.uri)
            )
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")
