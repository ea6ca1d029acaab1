"""Paths to ``pyarrow.fs`` file systems, for tasks that write files themselves."""

from __future__ import annotations


def filesystem_for(path: str):
    """(file system, path inside it) for a local path, ``file:`` URI or a URI
    that ``pyarrow.fs`` opens (HDFS, S3, GCS)."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path
