"""Parquet tables that are replaced or appended to safely.

A table is a folder of part folders plus numbered manifests (``_manifest/00000001.json`` ...).
A manifest lists the committed parts and the schema; the highest-numbered manifest is the table.
Writers first write a new part folder (never touching existing files), then commit by creating
the next manifest, which fails if another writer got there first. So readers always see the
previous complete table or the new one, a failed write leaves the table as it was, and an append
that names its part (such as ``run-0003``) is done at most once even when a job is restarted.
Paths go through Hadoop's FileSystem API, so any file system Spark can write to works.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ManagedTable:
    """A Parquet table with atomic replace and idempotent named appends."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.location).getFileSystem(spark._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ manifests
    def _manifest_dir(self):
        return self._Path(f"{self.location}/_manifest")

    def version(self) -> int:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        return max(numbers, default=0)

    def manifest(self) -> dict | None:
        v = self.version()
        if v == 0:
            return None
        stream = self._fs.open(self._Path(f"{self.location}/_manifest/{v:08d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _commit(self, parts: list[dict], schema: T.StructType, expected_version: int) -> int:
        new_version = expected_version + 1
        path = self._Path(f"{self.location}/_manifest/{new_version:08d}.json")
        draft = self._Path(f"{self.location}/_manifest/{uuid.uuid4().hex}.draft")
        body = json.dumps({"parts": parts, "schema": json.loads(schema.json())})
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        # The manifest appears whole or not at all; this fails when another writer committed this version.
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(path.toUri(), self.spark._jsc.hadoopConfiguration())
        files.rename(draft, path, self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        return new_version

    # ------------------------------------------------------------ reads
    def exists(self) -> bool:
        return self.version() > 0

    def parts(self) -> list[dict]:
        m = self.manifest()
        return [] if m is None else m["parts"]

    def schema(self) -> T.StructType | None:
        m = self.manifest()
        return None if m is None else T.StructType.fromJson(m["schema"])

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or only those of the parts called ``names``."""
        m = self.manifest()
        if m is None:
            raise FileNotFoundError(f"no table at {self.location}")
        schema = T.StructType.fromJson(m["schema"])
        paths = [self.part_location(p) for p in m["parts"]
                 if p.get("rows", 1) > 0 and (names is None or p["name"] in names)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def part_location(self, part: dict) -> str:
        return part["path"] if part.get("absolute") else f"{self.location}/{part['path']}"

    # ------------------------------------------------------------ writes
    def commit_parts(self, parts: list[dict], schema: T.StructType, replace: bool) -> None:
        """Commit parts written elsewhere (such as one output folder of a split write)."""
        before = self.version()
        current = [] if replace else self.parts()
        self._commit(current + parts, schema, before)

    def _write_part(self, df: DataFrame, name: str) -> dict:
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.location}/{folder}")
        rows = self.spark.read.parquet(f"{self.location}/{folder}").count()
        return {"name": name, "path": folder, "rows": rows}

    def overwrite(self, df: DataFrame, name: str = "full") -> dict:
        """Replace the whole table with ``df``; returns the written part (with its row count)."""
        before = self.version()
        part = self._write_part(df, name)
        self._commit([part], df.schema, before)
        return part

    def append(self, df: DataFrame, name: str | None = None) -> dict:
        """Add ``df`` as a new part. A named part already committed is not written again."""
        before = self.version()
        current = self.parts()
        if name is not None:
            for p in current:
                if p["name"] == name:
                    return {**p, "skipped": True}
        schema = self.schema()
        if schema is not None and [(f.name, f.dataType) for f in schema.fields] != \
                [(f.name, f.dataType) for f in df.schema.fields]:
            raise ValueError(f"batch schema {df.schema.simpleString()} differs from table schema "
                             f"{schema.simpleString()} at {self.location}")
        part = self._write_part(df, name or f"part-{len(current) + 1:06d}")
        self._commit(current + [part], schema or df.schema, before)
        return part

    def row_count(self) -> int:
        return sum(p.get("rows", 0) for p in self.parts())
