"""Helpers that the corpus operators share: reading tables, holding rows out, and Arrow passes over texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
#: They are also what ``bytes.split()`` splits on.
SEPARATORS = " \t\n\x0b\x0c\r"

#: Rows of an Arrow batch whose texts are held as Python objects at one time.
SLICE_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor`` (0 for a null id): splits rows for hold-out tests."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def quoted(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(rows: DataFrame) -> Column:
    """All columns of ``rows`` in one struct, so that added columns can't clash with them."""
    return F.struct(*[quoted(c) for c in rows.columns])


def decoded(text: bytes) -> str:
    """UTF-8 text; each byte sequence that is not valid UTF-8 counts as U+FFFD."""
    return text.decode(errors="replace")


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS):
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def annotate(rows: DataFrame, text: str, keep: Sequence[str], results: T.StructType,
             start: Callable[[], Callable[[list[bytes]], list[pa.Array]]]) -> DataFrame:
    """Compute ``results`` from each whole text in Python, a bounded slice of rows at a time.

    ``start`` is called once per task; what it returns maps texts (UTF-8 bytes, empty for null)
    to one Arrow array per field of ``results``. The columns named in ``keep`` come back in the
    struct column ``kept``, so their names may be the same as those of the results.
    """
    source = rows.select(F.struct(*[quoted(c) for c in keep]).alias("kept"),
                         F.coalesce(quoted(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([source.schema["kept"], *results.fields])
    names = schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(part.column(1).to_pylist())], names=names)

    return source.mapInArrow(run, schema)


def size_class(count: str = "n") -> Column:
    """Counts in classes of about 9 %, so that a few hundred rows describe how they are spread."""
    return F.floor(F.log2(count) * 8)


def least_class(spread: dict[int, int], most: int) -> int:
    """The lowest size class from which on there are at most ``most`` rows; ``spread``: rows by class."""
    total, least = 0, max(spread, default=0) + 1
    for k in sorted(spread, reverse=True):
        total += spread[k]
        if total > most:
            return least
        least = k
    return 0


def uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 that depends on nothing but ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def words_of(text: Column) -> Column:
    """The words of a text as an array, empty for a null or blank text."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
