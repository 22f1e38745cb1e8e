"""Executor-side access to raw binary files, which Spark can neither split nor write."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
