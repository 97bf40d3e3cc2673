"""CSV files delivered as text cells: one row per file (``path``, ``content``, ``landed_at``).

Parsing stays in Spark expressions. A record is a run of unquoted characters and quoted fields
(which may hold commas, doubled quotes and line breaks) up to an LF or CRLF line end; fields are
split on the commas outside quotes. Columns are matched by header name, so files that order their
columns differently load alike. Values stay text exactly as written; an empty unquoted field is
NULL, a quoted empty field is ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.sources.landed import strip_bom

# One record: unquoted runs and quoted fields, possessive so long fields do not backtrack.
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'
# One field, matched after a leading comma added to the record.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'

AGENDA_COLUMNS = ("Date", "Heure", "Objet", "Organe", "Statut")
AGENDA_REQUIRED = ("Date", "Heure")
MEMBER_COLUMNS = ("identifiant", "Prénom", "Nom", "Département", "Circonscription", "Groupe politique (abrégé)")
MEMBER_REQUIRED = ("identifiant",)


def split_fields(record: Column) -> Column:
    """The fields of one CSV record as an array of text, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return (F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
                 .when(field == "", F.lit(None).cast("string"))
                 .otherwise(field))
    return F.transform(raw, unquote)


def parse_csv_files(files: DataFrame, columns: Sequence[str], required: Sequence[str] | None = None) -> DataFrame:
    """One row per data record of every file: ``columns`` by header name, then ``path``, ``landed_at``.

    A file whose header lacks a ``required`` column fails the job, naming the file and column.
    Record order is kept in ``record_no`` (1 for the first data record).
    """
    required = list(columns if required is None else required)
    records = F.regexp_extract_all(strip_bom(F.col("content")), F.lit(RECORD_PATTERN), F.lit(0))
    with_header = files.select("path", "landed_at", records.alias("_records")) \
                       .withColumn("_header", split_fields(F.get(F.col("_records"), 0)))
    for name in required:
        missing = F.raise_error(F.concat(F.lit("CSV file "), F.col("path"), F.lit(f" has no column '{name}' in its header")))
        with_header = with_header.where(F.when(~F.array_contains("_header", name), missing.cast("boolean")).otherwise(F.lit(True)))
    positions = [F.array_position(F.col("_header"), name).alias(f"_pos{i}") for i, name in enumerate(columns)]
    exploded = with_header.select("path", "landed_at", *positions,
                                  F.posexplode("_records").alias("record_no", "_record")) \
                          .where(F.col("record_no") > 0)
    fields = split_fields(F.col("_record"))
    out = []
    for i, name in enumerate(columns):
        pos = F.col(f"_pos{i}")
        value = F.get(fields, pos - 1)
        out.append(value.cast("string").alias(name))
    return exploded.select(*out, "path", "landed_at", F.col("record_no").cast("int").alias("record_no"))
