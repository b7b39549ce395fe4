"""Bulk files as a Spark data source: they appear only once the whole job has succeeded.

    spark.dataSource.register(BulkFiles)
    actions.write.format("bulk_files").option("max_bytes", 5_000_000).mode("append").save("s3://bucket/outgoing")

Tasks write files whose names begin with an underscore, which shippers and readers pass over. When all tasks are
done, the files get their final names. If the job fails, those of finished tasks are removed; a task that is stopped while
it writes may leave such a hidden file.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# The writer runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Written(WriterCommitMessage):
    """The files a task has written, by their final names."""

    names: list[str]


class BulkFiles(DataSource):
    """Writes bulk actions (``action`` and, if any, ``source``) as newline-delimited JSON.

    Options: ``max_actions`` and ``max_bytes`` bound each file; an action never leaves its document, so a single larger one has a file of its own.
    The path may be local or any URI that ``pyarrow.fs`` opens.
    """

    @classmethod
    def name(cls) -> str:
        return "bulk_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("bulk files can only be added; use mode('append')")
        if "action" not in schema.names:
            raise ValueError("bulk files need a column 'action'")
        return BulkFilesWriter(self.options["path"], int(self.options.get("max_actions", 10_000)), int(self.options.get("max_bytes", 50_000_000)))


class BulkFilesWriter(DataSourceWriter):
    def __init__(self, folder: str, max_actions: int, max_bytes: int):
        self.folder, self.max_actions, self.max_bytes = folder, max_actions, max_bytes

    def _open(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder)

    def _bodies(self, rows: Iterator[Row]) -> Iterator[bytes]:
        lines, size = [], 0
        for row in rows:
            fields = row.asDict()
            line = "".join(f"{part}\n" for part in (fields["action"], fields.get("source")) if part is not None).encode()
            if lines and (len(lines) == self.max_actions or size + len(line) > self.max_bytes):
                yield b"".join(lines)
                lines, size = [], 0
            lines.append(line)
            size += len(line)
        if lines:
            yield b"".join(lines)

    def write(self, iterator: Iterator[Row]) -> Written:
        filesystem, base = self._open()
        filesystem.create_dir(base, recursive=True)
        names: list[str] = []
        try:
            for body in self._bodies(iterator):
                names.append(f"{uuid.uuid4().hex}.ndjson")
                with filesystem.open_output_stream(f"{base}/_{names[-1]}") as out:
                    out.write(body)
        except BaseException:
            self._remove(names)
            raise
        return Written(names)

    def _remove(self, names: list[str]) -> None:
        from pyarrow import fs

        filesystem, base = self._open()
        for name in names:
            if filesystem.get_file_info(f"{base}/_{name}").type == fs.FileType.File:
                filesystem.delete_file(f"{base}/_{name}")

    def commit(self, messages: list[Written | None]) -> None:
        filesystem, base = self._open()
        for name in (n for m in messages if m for n in m.names):
            filesystem.move(f"{base}/_{name}", f"{base}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        self._remove([n for m in messages if m for n in m.names])
