"""Write files with custom names from within a task, which Spark's built-in sinks do not support."""

import posixpath
import uuid
from collections.abc import Iterable

from pyarrow import fs

from kerf.distributed.execution import register_module_by_value

register_module_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_named_file(root_uri: str, relative_path: str, chunks: Iterable[bytes]) -> int:
    """Stream `chunks` to a file on shared storage and return its size in bytes.

    Data goes to a temporary file that is renamed on completion, so failed or retried tasks are safe.
    """
    file_system, root = resolve_filesystem(root_uri)
    path = posixpath.join(root, relative_path)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        bytes_written = sum(stream.write(chunk) for chunk in chunks)
    file_system.move(temp_path, path)
    return bytes_written
