"""Directory operations on any Hadoop-compatible file system (local, HDFS, object stores).

This module handles only metadata and small files; table data is always read and written by Spark.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


@dataclass(frozen=True)
class Folder:
    """A directory or file path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toString()

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_path, other_path = (
            folder.qualified().rstrip("/") + "/" for folder in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def existing(self) -> "Folder":
        """Return ``self``, or raise ``FileNotFoundError`` so that a mistyped path fails fast."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def is_file(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.getFileStatus(hadoop_path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self) -> datetime:
        fs, hadoop_path = self._resolve()
        mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def read_bytes(self) -> bytes:
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def hidden_files(self, unless: re.Pattern) -> Iterator["Folder"]:
        """Recursively yield the files that Spark's readers skip due to a ``.`` or ``_`` prefix.

        Files and directories whose names match ``unless`` are excluded. Visible names are filtered
        out by globbing in the JVM and are never transferred to Python.
        """
        fs, hadoop_path = self._resolve()
        root = Folder(self.spark, self.qualified())
        if self.is_file():
            yield from root._files(unless) if _is_hidden(hadoop_path.getName()) else ()
            return
        level_glob = Folder(self.spark, re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", root.path))
        while fs.globStatus((level_glob / "*")._resolve()[1]):
            for status in fs.globStatus((level_glob / "[._]*")._resolve()[1]):
                path = status.getPath().toString()
                *parents, name = path.removeprefix(root.path).split("/")
                if _is_hidden(name) and not any(map(_is_hidden, parents)):
                    yield from Folder(self.spark, path)._files(unless)
            level_glob = level_glob / "*"

    def _files(self, unless: re.Pattern) -> Iterator["Folder"]:
        if unless.fullmatch(self.path.rpartition("/")[2]):
            return
        if self.is_file():
            yield self
        else:
            for name in self.names():
                yield from (self / name)._files(unless)

    def create(self) -> "Folder":
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def change_extension(self, old_suffix: str, new_suffix: str) -> None:
        """Rename direct children ending in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.names():
            if name.endswith(old_suffix):
                (self / name)._rename(
                    self / (name.removesuffix(old_suffix) + new_suffix)
                )

    def move_to(self, target: "Folder") -> None:
        """Move this file or directory to ``target`` without overwriting existing files.

        Object stores move a directory file by file. Calling this again resumes an interrupted move.
        """
        if not target.exists():
            self._rename(target)
        elif not target.is_file():
            for name in self.names():
                (self / name).move_to(target / name)

    def _rename(self, target: "Folder") -> None:
        fs, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._resolve()[1], target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_marker(self, name: str) -> str | None:
        """Return the text of a marker file in this directory, or None if it does not exist."""
        return (self / name).read_bytes().decode() if (self / name).exists() else None

    def write_marker(self, name: str, text: str = "") -> None:
        """Atomically create a small marker file, raising ``FileExistsError`` if it exists."""
        if (self / name).exists():
            raise FileExistsError(
                f"{self.path}/{name} exists; is a second writer running?"
            )
        temp_name = f".{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = (self / temp_name)._resolve()
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        (self / temp_name)._rename(self / name)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        yield temp_dir
        fs, hadoop_path = temp_dir._resolve()
        fs.delete(hadoop_path, True)


def input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones, without leaving the JVM."""
    spark = df.sparkSession
    to_scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    input_files = to_scala_seq(df._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    return uris_df.select(
        F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths overlap, since writing the target would delete or pollute the input."""
    if Folder(spark, source).overlaps(Folder(spark, target)):
        raise ValueError(f"target {target} overlaps source {source}")
