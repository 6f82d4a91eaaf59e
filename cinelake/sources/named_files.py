"""Writing rows as files with given names, many to a folder.

Spark's own writers choose the file names, and a folder per name does not scale.
This data source writes each row's text to the file that the row names.  Tasks
write into a folder that readers skip; only when all have finished does it take
its final name, in one step however many files it holds.  A run that fails
removes it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# A task that is still writing can add a file to the hidden folder while it is being deleted.
_DELETIONS = 20


def write_named_files(files: DataFrame, path: str) -> None:
    """Writes every row of ``files`` (``name``, ``value``) to the file ``name`` in the new folder ``path``.

    ``path`` lies in a store that Arrow can reach from the executors and must
    not exist yet.  Names are plain file names and should occur once: of equal
    names one row's text stays.  Null texts give empty files.
    """
    files.sparkSession.dataSource.register(NamedFiles)
    files.select("name", "value").write.format(NamedFiles.name()).mode("append").save(path)


class NamedFiles(DataSource):
    """The data source behind :func:`write_named_files`."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: T.StructType, overwrite: bool) -> NamedFilesWriter:
        writer = NamedFilesWriter(self.options["path"])
        writer.prepare()
        return writer


@dataclass
class Written(WriterCommitMessage):
    """How many files a task wrote."""

    files: int


class NamedFilesWriter(DataSourceArrowWriter):
    """Writes the files of all tasks into one hidden folder and renames it at the end."""

    def __init__(self, path: str):
        self._path = path.rstrip("/")
        parent, _, name = self._path.rpartition("/")
        self._hidden = f"{parent}/_writing-{name}-{uuid.uuid4().hex}"

    def _places(self) -> tuple[fs.FileSystem, str, str]:
        files, path = fs.FileSystem.from_uri(self._path)
        return files, path, fs.FileSystem.from_uri(self._hidden)[1]

    def prepare(self) -> None:
        """Makes the hidden folder; tasks do not, so that one that outlives a failed write cannot bring it back."""
        files, _, hidden = self._places()
        files.create_dir(hidden)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, _, hidden = self._places()
        count = 0
        for batch in iterator:
            for name, value in zip(batch["name"].to_pylist(), batch["value"].to_pylist()):
                if not name or "/" in name:
                    raise ValueError(f"not a file name: {name!r}")
                with files.open_output_stream(f"{hidden}/{name}") as out:
                    out.write((value or "").encode())
                count += 1
        return Written(count)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, path, hidden = self._places()
        if files.get_file_info(path).type != fs.FileType.NotFound:
            self.abort(messages)
            raise FileExistsError(path)
        files.move(hidden, path)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _, hidden = self._places()
        for attempt in range(_DELETIONS):
            if files.get_file_info(hidden).type == fs.FileType.NotFound:
                return
            try:
                files.delete_dir(hidden)
            except OSError:
                if attempt == _DELETIONS - 1:
                    raise
