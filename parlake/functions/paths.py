"""Identifiers carried by amendment file paths.

An amendment lands as ``json/<dossier>/<text>/<amendment>.json``. The dossier, the text and the
amendment identifiers are read from the path; the text and amendment identifiers are further
decoded with unanchored patterns in which every digit run may be empty and leading zeros stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed-text prefixes, tried in this order at the leftmost place one of them starts.
BIBARD_PATTERN = r"(BTS|BTC|BTG|B)([0-9]*)"
# Examining body: the Senate marker or a body reference.
ORGANE_PATTERN = r"(SEA|PO[0-9]*)"
PARTIE_PATTERN = r"P([0-9]*)D"
DELIBERATION_PATTERN = r"D([0-9]*)N([0-9]*)"

PATH_COLUMNS = ("id_amendement", "id_texte", "id_dossier_legislatif", "nature_texte", "source_texte",
                "prefix_bibard", "numero_bibard", "code_organe", "numero_partie", "numero_deliberation",
                "numero_court")


def amendment_path_columns(filename: Column) -> list[Column]:
    """The eleven identifier columns decoded from an amendment file path, in output order."""
    bare = F.replace(filename, F.lit(".json"), F.lit(""))
    id_amendement = F.split_part(bare, F.lit("/"), F.lit(-1))
    id_texte = F.split_part(bare, F.lit("/"), F.lit(-2))
    id_dossier = F.split_part(bare, F.lit("/"), F.lit(-3))
    return [
        id_amendement.alias("id_amendement"),
        id_texte.alias("id_texte"),
        id_dossier.alias("id_dossier_legislatif"),
        F.substring(id_texte, 1, 4).alias("nature_texte"),
        F.substring(id_texte, 5, 2).alias("source_texte"),
        F.regexp_extract(id_texte, BIBARD_PATTERN, 1).alias("prefix_bibard"),
        F.regexp_extract(id_texte, BIBARD_PATTERN, 2).alias("numero_bibard"),
        F.regexp_extract(id_amendement, ORGANE_PATTERN, 1).alias("code_organe"),
        F.regexp_extract(id_amendement, PARTIE_PATTERN, 1).alias("numero_partie"),
        F.regexp_extract(id_amendement, DELIBERATION_PATTERN, 1).alias("numero_deliberation"),
        F.regexp_extract(id_amendement, DELIBERATION_PATTERN, 2).alias("numero_court"),
    ]
