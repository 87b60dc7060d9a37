"""Binary files in the folder that all executors share, whatever file system it is on."""

from __future__ import annotations

from pyarrow import NativeFile
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def open_output(path: str) -> NativeFile:
    """A new file for writing; missing folders are made."""
    system, name = _located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None, buffer_size=1 << 20)


def open_input(path: str) -> NativeFile:
    """A file for reading from any position."""
    system, name = _located(path)
    return system.open_input_file(name)
