"""Files with a byte format of their own in the shared folder, written and read by tasks.

A task that is repeated writes a new file, since each name holds a fresh id.
Only files named in the rows that a finished task returned are ever read, so a
lost executor leaves at most an unread file behind.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolved(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a path or URI; ``file:/x`` is a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


@contextmanager
def new_file(folder: str, ending: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file in a folder, open for writing, with its full name."""
    system, path = resolved(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}{ending}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def read_ranges(ranges: Iterator[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of each (file, offset, length); a file stays open while it repeats."""
    name, source = None, None
    try:
        for uri, offset, length in ranges:
            if uri != name:
                if source:
                    source.close()
                system, path = resolved(uri)
                name, source = uri, system.open_input_file(path)
            yield source.read_at(length, offset)
    finally:
        if source:
            source.close()
