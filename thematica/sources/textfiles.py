"""Many named text files from one table, each written in order by one task.

Spark's own writers leave a folder of numbered parts.  Analysts and other tools
expect one file per report under the report's name, so this sink writes the
lines of each name to a file of its own.  Tasks write to a staging folder; the
files move to their places when all tasks have ended, and a failed job removes
the staging folder, so no part of a file is ever seen.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "named_text_files"


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Staged files of one task and the names that they will get."""

    names: dict[str, str]


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def _files(self) -> fs.FileSystem:
        files, root = fs.FileSystem.from_uri(self.path)
        return fs.SubTreeFileSystem(root, files)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write the lines of each name, which come one after another, to a staged file."""
        files, names, current = self._files(), {}, None
        files.create_dir(self.staging)
        with ExitStack() as opened:
            for batch in iterator:
                for name, line in zip(batch.column("name").to_pylist(), batch.column("line").to_pylist()):
                    if name != current:
                        opened.close()
                        # A task that is repeated or runs twice must not write to the same file.
                        staged = f"{self.staging}/{uuid.uuid4().hex}"
                        out = opened.enter_context(files.open_output_stream(staged))
                        names[staged] = current = name
                    out.write(line.encode() + b"\n")
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files = self._files()
        staged = {source: name for m in messages if m for source, name in m.names.items()}
        # Names stay below the target folder whatever dots and slashes they hold.
        places = {source: posixpath.normpath("/" + name).lstrip("/") for source, name in staged.items()}
        if len(set(places.values())) < len(places):
            self.abort(messages)
            raise ValueError("several tasks wrote lines of one file; group the lines by name first")
        for folder in {posixpath.dirname(place) for place in places.values()} - {""}:
            files.create_dir(folder)
        for source, place in places.items():
            files.move(source, place)
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Remove the staging folder with whatever is left in it."""
        files = self._files()
        if files.get_file_info(self.staging).type != fs.FileType.NotFound:
            files.delete_dir(self.staging)


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options["path"])


def write_named_files(lines: DataFrame, path: str, order: list[str]) -> None:
    """One text file below ``path`` per distinct ``name``, holding its ``line`` values in ``order``.

    A file of the same name is replaced.  Each file is streamed by one task, so
    its size is not bound by memory.  ``path`` is a folder or URI that all
    executors reach.
    """
    lines.sparkSession.dataSource.register(NamedFiles)
    (lines.repartition("name").sortWithinPartitions("name", *order).select("name", "line")
     .write.format(FORMAT).mode("append").save(path))
