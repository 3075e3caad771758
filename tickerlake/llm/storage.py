"""Files that tasks write to and read from storage shared by the whole cluster.

Paths are URIs or absolute paths that Arrow's file systems understand (``file:``,
``s3:``, ``gs:``, ``hdfs:``).  A retried or speculative task writes under another
name, and only files named by the task that succeeded are ever read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it."""
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a new, uniquely named file in ``folder``; gives (stream, path)."""
    system, base = resolve(folder)
    system.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{base}/{name}", compression=None) as out:
        yield out, f"{folder.rstrip('/')}/{name}"


def open_stream(path: str):
    """Open a file for one pass from start to end, without inflating it."""
    system, base = resolve(path)
    return system.open_input_stream(base, compression=None, buffer_size=1 << 20)


def open_random(path: str):
    """Open a file for reads at any position."""
    system, base = resolve(path)
    return system.open_input_file(base)
