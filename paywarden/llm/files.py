"""Multi-member gzip files on shared storage, written whole by tasks and read by byte range."""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_BUFFER_BYTES = 2**20


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-qualified folder URI to a PyArrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder, ":/@").replace("s3a://", "s3://", 1)
    )


class GzipMemberWriter:
    """Appends gzip members to the file ``name`` and tracks the bytes written in ``size``."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, data: bytes) -> dict:
        """Write ``data`` as one gzip member and return its ``file``, ``offset`` and ``length``."""
        member = zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return {
            "file": self.name,
            "offset": self.size - len(member),
            "length": len(member),
        }


@contextmanager
def new_file(folder: str, extension: str) -> Iterator[GzipMemberWriter]:
    """Write to a hidden file and rename it on success, using a name unique to this task attempt.

    A failed or discarded attempt may leave an orphan file. Files are referenced only by the output
    rows of the attempt that Spark accepts, so orphans are never read.
    """
    filesystem, path = _resolve_filesystem(folder)
    name = uuid.uuid4().hex + extension
    with filesystem.open_output_stream(
        f"{path}/.{name}", None, _BUFFER_BYTES
    ) as stream:
        yield GzipMemberWriter(name, stream)
    filesystem.move(f"{path}/.{name}", f"{path}/{name}")


class GzipMemberReader(ExitStack):
    """Reads individual gzip members from files in a folder, keeping the most recent file open."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self._system, self._path = _resolve_filesystem(folder)
        self._name = self._file = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self._name:
            self.close()
            self._file = self.enter_context(
                self._system.open_input_file(f"{self._path}/{file}")
            )
            self._name = file
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)
