"""What changed inside documents from one delivery to the next, field by field."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import with_validity
from parlake.sources.landed import all_landings
from parlake.sources.tables import ARCHIVE_TABLES, read_table

# Executors run the functions below; shipping this module by value spares them an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING = ("source_table", "archive", "member", "landed_at")
CHANGE = ("path", "change", "old_value", "new_value")
ROWS_AT_ONCE = 200


def leaves(document: str) -> dict[str, object]:
    """JSON Pointer -> value of each string, number, boolean, null, empty list and empty object."""
    found, waiting = {}, [("", json.loads(document, parse_int=Decimal, parse_float=Decimal))]
    while waiting:
        path, node = waiting.pop()
        if isinstance(node, dict) and node:
            waiting += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", value) for key, value in node.items()]
        elif isinstance(node, list) and node:
            waiting += [(f"{path}/{i}", value) for i, value in enumerate(node)]
        else:
            found[path] = node
    return found


def value_text(value: object) -> str | None:
    """A string as it is, null as None, anything else as JSON text."""
    if value is None or isinstance(value, str):
        return value
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def differences(old: str, new: str) -> Iterator[tuple[str, str, str | None, str | None]]:
    """The ``CHANGE`` of every leaf that two documents don't share; numbers are compared by value."""
    before, after = leaves(old), leaves(new)
    for path in before.keys() | after.keys():
        if path not in after:
            yield path, "removed", value_text(before[path]), None
        elif path not in before:
            yield path, "added", None, value_text(after[path])
        elif type(before[path]) is not type(after[path]) or before[path] != after[path]:
            yield path, "changed", value_text(before[path]), value_text(after[path])


def utf8(texts: list[str | None]) -> pa.Array:
    """An Arrow column; half of a surrogate pair, which JSON may escape but UTF-8 can't hold, becomes '?'."""
    return pa.array([x if x is None else x.encode("utf-8", "replace") for x in texts], pa.binary()).cast(pa.string())


def field_changes(landings: DataFrame) -> DataFrame:
    """The changed leaves of valid documents (``LANDING``, content), each compared with its previous landing.

    Copies of a landing hold the same text, so they add nothing. Only changed texts leave Spark's own operators.
    """
    order = Window.partitionBy(*LANDING[:-1]).orderBy("landed_at")
    changed = (landings.withColumn("previous", F.lag("content").over(order)).where(F.col("previous") != F.col("content"))
               .select(*LANDING, "previous", "content"))
    schema = T.StructType([*[changed.schema[name] for name in LANDING], *[T.StructField(name, T.StringType()) for name in CHANGE]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, of, found = batch.slice(start, ROWS_AT_ONCE), [], []
                for row, texts in enumerate(zip(part["previous"].to_pylist(), part["content"].to_pylist())):
                    more = list(differences(*texts))
                    of += [row] * len(more)
                    found += more
                landing = part.select(list(LANDING)).take(pa.array(of, pa.int64()))
                columns = [utf8([change[i] for change in found]) for i in range(len(CHANGE))]
                yield pa.RecordBatch.from_arrays([*landing.columns, *columns], names=schema.names)

    return changed.mapInArrow(run, schema)


def document_field_changes(spark: SparkSession, tables_dir: str, tables=ARCHIVE_TABLES) -> DataFrame:
    """Which fields of every published document changed from one delivery to the next, with old and new value."""
    landings = [all_landings(read_table(spark, tables_dir, table)).withColumn("source_table", F.lit(table)) for table in tables]
    return field_changes(with_validity(reduce(DataFrame.unionByName, landings)).where("valid"))
