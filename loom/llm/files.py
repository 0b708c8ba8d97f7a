"""Byte access from Spark tasks to the shared folder, for formats Spark does not write.

Paths are URIs, as the session's scratch folder gives them; PyArrow's file systems
serve local mounts, HDFS and object stores alike.
"""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path``, and its name there."""
    if re.match(r"(?!file:)[a-z][a-z0-9+.-]*://", path):
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


def create(path: str):
    """An output stream for a new file, its folder made where needed."""
    fs, name = resolve(path)
    fs.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(name, compression=None)


def open_random(path: str):
    """A seekable input file; local files are memory-mapped."""
    fs, name = resolve(path)
    if isinstance(fs, pafs.LocalFileSystem):
        import pyarrow as pa
        return pa.memory_map(name)
    return fs.open_input_file(name)
