"""ZIP archives as rows: list their members or expand them into one row per member.

Archives arrive as rows with the archive bytes (for example from the ``binaryFile`` source). An
archive cannot be split, so each is opened by one task; the member rows it yields are then
ordinary rows that Spark repartitions for the work downstream. Python's ``zipfile`` reads the
central directory for listings, so listing never decompresses contents.
"""

from __future__ import annotations

import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from io import BytesIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Executors run the functions below; shipping this module by value spares them an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                               T.StructField("member", T.StringType()), T.StructField("uncompressed_size", T.LongType()),
                               T.StructField("crc32", T.LongType())])
EXPANDED_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                                T.StructField("member", T.StringType()), T.StructField("content", T.StringType())])


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for archive, landed_at, data in zip(batch["archive"], batch["landed_at"], batch["bytes"]):
            with zipfile.ZipFile(BytesIO(data)) as zf:
                for info in zf.infolist():
                    out.append((archive, landed_at, info.filename, info.file_size, info.CRC))
        yield pd.DataFrame(out, columns=LISTING_SCHEMA.fieldNames())


def list_zip_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive (``archive``, ``landed_at``, ``bytes``): size and CRC-32."""
    return archives.select("archive", "landed_at", "bytes").mapInPandas(_list, LISTING_SCHEMA)


def expand_zip_members(archives: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """One row per member with its content decoded as UTF-8, restricted to ``members`` when given.

    Names in ``members`` that no archive holds are ignored; a corrupt archive or a member that
    is not UTF-8 text fails the job.
    """
    wanted = frozenset(members)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for archive, landed_at, data in zip(batch["archive"], batch["landed_at"], batch["bytes"]):
                with zipfile.ZipFile(BytesIO(data)) as zf:
                    bad = zf.testzip()
                    if bad is not None:
                        raise zipfile.BadZipFile(f"corrupt member {bad} in {archive}")
                    for info in zf.infolist():
                        if info.is_dir() or (wanted and info.filename not in wanted):
                            continue
                        out.append((archive, landed_at, info.filename, zf.read(info).decode("utf-8")))
            yield pd.DataFrame(out, columns=EXPANDED_SCHEMA.fieldNames())

    return archives.select("archive", "landed_at", "bytes").mapInPandas(expand, EXPANDED_SCHEMA)


CHECK_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                             T.StructField("intact", T.BooleanType())])
# What reading a damaged archive can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, OSError, RuntimeError, ValueError)
PIECE = 1 << 20


def _is_intact(data: bytes) -> bool:
    """Whether every member can be read to its end and matches its recorded CRC-32."""
    try:
        with zipfile.ZipFile(BytesIO(data)) as zf:
            for info in zf.infolist():
                with zf.open(info) as member:
                    while member.read(PIECE):
                        pass
        return True
    except DAMAGE:
        return False


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"archive": batch["archive"], "landed_at": batch["landed_at"],
                            "intact": [_is_intact(data) for data in batch["bytes"]]})


def check_archives(archives: DataFrame) -> DataFrame:
    """Per archive, whether it is a complete ZIP whose members match their checksums."""
    return archives.select("archive", "landed_at", "bytes").mapInPandas(_check, CHECK_SCHEMA)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, landed_at, data in zip(batch["archive"], batch["landed_at"], batch["bytes"]):
            out, size = [], 0
            with zipfile.ZipFile(BytesIO(data)) as zf:
                # A name stored twice stands for its last entry.
                for name, info in {i.filename: i for i in zf.infolist()}.items():
                    if not name.endswith(".json"):
                        continue
                    try:
                        text = zf.read(info).decode("utf-8")
                    except UnicodeDecodeError:
                        text = None
                    out.append((archive, landed_at, name, text))
                    size += info.file_size
                    if size > 16 * PIECE:
                        yield pd.DataFrame(out, columns=EXPANDED_SCHEMA.fieldNames())
                        out, size = [], 0
            if out:
                yield pd.DataFrame(out, columns=EXPANDED_SCHEMA.fieldNames())


def json_members(archives: DataFrame) -> DataFrame:
    """One row per '.json' member of intact archives; ``content`` is NULL where it is not UTF-8 text."""
    return archives.select("archive", "landed_at", "bytes").mapInPandas(_documents, EXPANDED_SCHEMA)
