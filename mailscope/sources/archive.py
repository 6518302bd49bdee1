"""Tables of an archive folder and raw message files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.sources.folder import MailFolder

# Tables an archive folder holds, each as <folder>/<name>.parquet.
MAIL_FILES = "mail_files"
MAIL_STORE = "mail_store"
MAIL_CATEGORIES = "mail_categories"
PARSER_RULES = "parser_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A pattern for the table's path alone. A stream can read a pattern whether
    the table is one file or a folder of part files; of a plain path, only a folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of an archive folder."""
    return spark.read.parquet(table_path(folder, name))


def scan_corpus(spark: SparkSession, folder: str, suffix: str = "txt") -> DataFrame:
    """Raw message files under ``folder``, one row per file: (path, raw, modified_at).

    Walks the tree and keeps files whose name ends in ``suffix``, also names that
    start with ``_`` or ``.``, which Spark's own file formats skip. A missing
    folder is an error.
    """
    spark.dataSource.register(MailFolder)
    return spark.read.format(MailFolder.name()).option("suffix", suffix).load(folder)
