"""A streaming source of whole files appearing in a landing folder.

Spark's own file streams skip names starting with ``.`` or ``_`` and empty
files, and cut modification times to milliseconds; this source takes every
file. It notes the files of each batch in a numbered file of its ``log``
folder, and its offset is the number of the last one. A restarted query reads
the log, so it takes every path exactly once, in whatever order files appear
and however old they are. Changes to a file after it was taken are not noticed,
so uploaders should write elsewhere and move finished files in.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from textmill.sources.files import filesystem_of

SOURCE_NAME = "textmill_landing"

SCHEMA = "path string, modified_at timestamp, content binary"

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class FileBatch(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class LandingStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root, self.log = options["path"], options["log"]
        self.bytes_per_partition = int(options.get("bytesPerPartition", 128 << 20))
        self.max_files_per_partition = int(options.get("maxFilesPerPartition", 1000))
        self.taken: set[str] | None = None
        self.last = 0

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        from pyarrow import fs as pafs

        if self.taken is None:
            self._read_log()
        fs, base = filesystem_of(self.root)
        base = base.rstrip("/")
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        new = sorted((i.path[len(base):], i.size) for i in infos if i.type == pafs.FileType.File and i.path[len(base):] not in self.taken)
        if new:
            self._note(self.last + 1, new)
            self.last += 1
            self.taken.update(path for path, _ in new)
        return {"batch": self.last}

    def _read_log(self) -> None:
        """Take up the log. It may be a batch ahead of the query's offsets, which that batch then joins."""
        from pyarrow import fs as pafs

        fs, log = filesystem_of(self.log)
        self.taken = set()
        for info in fs.get_file_info(pafs.FileSelector(log, allow_not_found=True)):
            if info.base_name.isdigit():
                self.last = max(self.last, int(info.base_name))
                self.taken.update(path for path, _ in self._noted(int(info.base_name)))

    def _note(self, batch: int, files: list[tuple[str, int]]) -> None:
        fs, log = filesystem_of(self.log)
        fs.create_dir(log, recursive=True)
        with fs.open_output_stream(f"{log}/{batch}.part") as out:
            out.write("".join(json.dumps(file) + "\n" for file in files).encode())
        fs.move(f"{log}/{batch}.part", f"{log}/{batch}")  # so a broken write leaves no batch

    def _noted(self, batch: int) -> list[tuple[str, int]]:
        fs, log = filesystem_of(self.log)
        with fs.open_input_stream(f"{log}/{batch}", compression=None) as lines:
            return [tuple(json.loads(line)) for line in lines.read().splitlines()]

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        parts, current, held = [], [], 0
        for batch in range(start["batch"] + 1, end["batch"] + 1):
            for path, size in self._noted(batch):
                current.append(path)
                held += size
                if held >= self.bytes_per_partition or len(current) >= self.max_files_per_partition:
                    parts.append(FileBatch(current))
                    current, held = [], 0
        return [*parts, FileBatch(current)] if current else parts

    def read(self, partition: FileBatch) -> Iterator[tuple]:
        fs, base = filesystem_of(self.root)
        for path in partition.paths:
            file = base.rstrip("/") + path
            info = fs.get_file_info(file)
            with fs.open_input_stream(file, compression=None) as f:
                data = f.read()
            if len(data) != info.size:
                raise OSError(f"{path} changed while it was read: {len(data)} of {info.size} bytes")
            yield (path, EPOCH + dt.timedelta(microseconds=info.mtime_ns // 1000), data)

    def commit(self, end: dict) -> None:
        return None


class LandingSource(DataSource):
    """``spark.readStream.format("textmill_landing").option("log", log_folder).load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LandingStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(LandingSource)
