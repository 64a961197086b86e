"""Binary files in a folder that all executors share.

Spark has no writer for custom binary formats, so tasks write such files
themselves, through pyarrow's file systems. A file gets its final name only
when it is complete. A repeated or speculative task replaces it with equal
content, so losing an executor leaves no half-written file behind.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of ``path``, a local path or a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@contextmanager
def new_file(path: str) -> Iterator:
    """A writable stream whose content appears under ``path`` when the block ends well."""
    system, inner = file_system(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    part = f"{inner}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, inner)


def open_file(path: str):
    """A readable file with random access."""
    system, inner = file_system(path)
    return system.open_input_file(inner)
