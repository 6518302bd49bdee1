"""A data source for folders of raw message files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from mailscope.schema import MAIL_FILE

# Files are read together up to this size, so that small ones don't make a task each.
PARTITION_BYTES = 64 << 20
# What opening a file costs, in bytes that could be read meanwhile.
OPEN_BYTES = 1 << 20


@dataclass
class Files(InputPartition):
    """Paths and times of the files that one task reads."""

    files: list


class MailFolder(DataSource):
    """Every file of a folder tree whose name ends in ``suffix``, whole.

    The path can be local or a URI that Arrow knows (``hdfs://``, ``s3://``, ...)
    and must be the same for all executors.
    """

    @classmethod
    def name(cls) -> str:
        return "mail_folder"

    def schema(self) -> StructType:
        return MAIL_FILE

    def reader(self, schema: StructType) -> DataSourceReader:
        return MailFolderReader(self.options["path"], self.options.get("suffix", ""))


class MailFolderReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str):
        self.folder, self.suffix = folder, suffix

    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def partitions(self) -> list[Files]:
        store, root = self._opened()
        parts, size = [Files([])], 0
        for file in store.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.type == fs.FileType.File and file.base_name.endswith(self.suffix):
                if size > PARTITION_BYTES:
                    parts.append(Files([]))
                    size = 0
                parts[-1].files.append((file.path, file.mtime))
                size += file.size + OPEN_BYTES
        return parts

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = self._opened()
        for path, modified_at in partition.files:
            with store.open_input_stream(path) as stream:
                yield path, stream.read().decode("utf-8", "replace"), modified_at
