"""Binary files on storage that all executors share, read and written inside tasks."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, with its folder."""
    files, inner = FileSystem.from_uri(path)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    return files.open_output_stream(inner)


def open_ranges(path: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    files, inner = FileSystem.from_uri(path)
    return files.open_input_file(inner)
