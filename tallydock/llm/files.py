"""Access to shared filesystems from Spark tasks."""

from __future__ import annotations

import os
import re

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI or local path to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if not path.startswith("/") or not scheme.isalnum():
        return LocalFileSystem(), os.path.abspath(uri)
    if scheme == "file":
        return LocalFileSystem(), re.sub("^/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
