"""Landed files on a file system: trees of one-document-per-file JSON and folders of CSV files.

These readers give the same row shapes as the landed tables (``member``/``content`` for documents,
``path``/``content`` for CSV text), so every job downstream works on either source.
"""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
import pyarrow.fs as fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors run the functions below; shipping this module by value spares them an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY = "path string, is_folder boolean, modified long"
ENTRY_ARROW = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("modified", pa.int64())])
# Texts that a reading task holds before it passes them on.
BATCH_BYTES = 1 << 24


def _relative(path_col, root: str):
    """A file URI as a path relative to ``root``, '%xx' escapes decoded ('+' kept as '+')."""
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    base = root.rstrip("/") + "/"
    return F.regexp_replace(decoded, r"^.*?" + _quote_regex(base.lstrip("/")), "")


def _quote_regex(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def _entries(uri: str, recursive: bool):
    """A function over batches of entries that replaces each folder by what it holds."""
    def run(batches):
        store, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                found = [entry]
                if entry["is_folder"]:
                    found = [{"path": i.path, "is_folder": i.type == fs.FileType.Directory, "modified": (i.mtime_ns or 0) // 1000}
                             for i in store.get_file_info(fs.FileSelector(entry["path"], recursive=recursive))]
                yield pa.RecordBatch.from_pylist(found, schema=ENTRY_ARROW)
    return run


def _contents(uri: str):
    """A function over batches of files that adds their text, NULL where it is not UTF-8."""
    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))],
                                          names=["path", "modified", "content"])

    def run(batches):
        store, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            found, size = [], 0
            for entry in batch.to_pylist():
                with store.open_input_stream(entry["path"]) as file:
                    data = file.read()
                try:
                    text = data.decode("utf-8")
                except UnicodeDecodeError:
                    text = None
                found.append((entry["path"], entry["modified"], text))
                size += len(data)
                if size > BATCH_BYTES:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)
    return run


def scan_json_documents(spark: SparkSession, root: str, sub_folder: str = "",
                        landed_at: dt.datetime | None = None) -> DataFrame:
    """Every ``*.json`` file below ``root/sub_folder`` (any depth, any name), one row per file.

    Returns ``archive, member, landed_at, content``: ``member`` is the path relative to ``root``
    exactly as named, ``landed_at`` the given load time or the file's modification time, and
    ``content`` is NULL where a file is not UTF-8 text.

    Spark's own readers skip names that start with '_' or '.', so tasks list the folders and read the
    files: one lists ``sub_folder`` itself, the folders in it are listed in parallel, and the files
    found are dealt anew, so that a large folder is not read by one task.
    """
    base = fs.FileSystem.from_uri(root)[1].rstrip("/")
    top = spark.createDataFrame([(f"{base}/{sub_folder}".rstrip("/"), True, 0)], ENTRY)
    folders = top.mapInArrow(_entries(root, False), ENTRY).repartition("path")
    files = (folders.mapInArrow(_entries(root, True), ENTRY)
             .where(~F.col("is_folder") & F.col("path").endswith(".json")).repartition("path"))
    read = files.mapInArrow(_contents(root), "path string, modified long, content string")
    stamp = F.lit(landed_at).cast("timestamp") if landed_at is not None else F.timestamp_micros("modified")
    return read.select(F.lit(root).alias("archive"), F.substr(F.col("path"), F.lit(len(base) + 2)).alias("member"),
                       stamp.alias("landed_at"), "content")


def scan_csv_texts(spark: SparkSession, root: str, sub_folder: str = "",
                   landed_at: dt.datetime | None = None) -> DataFrame:
    """Every ``*.csv`` file below ``root/sub_folder`` as ``path, content, landed_at`` (whole text per file)."""
    folder = f"{root.rstrip('/')}/{sub_folder}".rstrip("/")
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
          .text(folder, wholetext=True)
          .select(F.col("value").alias("content"), F.col("_metadata.file_path").alias("_path"),
                  F.col("_metadata.file_modification_time").alias("_mtime")))
    stamp = F.lit(landed_at).cast("timestamp") if landed_at is not None else F.col("_mtime")
    return df.select(_relative(F.col("_path"), root).alias("path"), "content", stamp.alias("landed_at"))
