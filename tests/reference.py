"""Plain-Python statements of what the jobs compute, used as independent checks.

They read the landed Parquet tables with pyarrow and use the standard json module, sharing
no code with the Spark jobs.
"""

from __future__ import annotations

import collections
import json
import re

import pyarrow.parquet as pq

BOM = "﻿"


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def strict_object(text):
    """The parsed object when ``text`` is exactly one JSON object, else None."""
    def reject(_):
        raise ValueError("non-standard number")
    try:
        value = json.loads(text, parse_constant=reject)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def latest_docs(tables_dir, table, prefix, suffix=".json", cutoff=None):
    """member -> (landed_at, parsed object) for the latest landing of each member, valid only."""
    best = {}
    for r in rows(tables_dir, table):
        m = r["member"]
        if not (m.startswith(prefix) and m.endswith(suffix)):
            continue
        if cutoff is not None and r["landed_at"] > cutoff:
            continue
        key = (r["landed_at"], r["archive"], r["content"])
        if m not in best or key > best[m]:
            best[m] = key
    out = {}
    for m, (landed, _, content) in best.items():
        if content.startswith(BOM):
            content = content[1:]
        obj = strict_object(content)
        if obj is not None:
            out[m] = (landed, obj)
    return out


def text(value):
    """Text of a JSON value as the models render it."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def as_list(node):
    """A list node as is, a lone object as one element, anything else as none."""
    if isinstance(node, list):
        return node
    if isinstance(node, dict):
        return [node]
    return []


def votes_of(doc):
    """The named votes of one ballot document."""
    uid = text(get(doc, "scrutin", "uid"))
    for g in as_list(get(doc, "scrutin", "ventilationVotes", "organe", "groupes", "groupe")):
        if not isinstance(g, dict):
            continue
        for label, bucket in (("pour", "pours"), ("contre", "contres"), ("abstention", "abstentions"),
                              ("nonVotant", "nonVotants")):
            for v in as_list(get(g, "vote", "decompteNominatif", bucket, "votant")):
                v = v if isinstance(v, dict) else {}
                yield (uid, text(g.get("organeRef")), label, text(v.get("acteurRef")), text(v.get("mandatRef")),
                       text(v.get("parDelegation")), text(v.get("numPlace")), text(v.get("causePositionVote")))


def ballot_votes(tables_dir):
    return [vote for _, doc in latest_docs(tables_dir, "ballot_files", "json/").values() for vote in votes_of(doc)]


def values_of(node):
    """Values of a list-or-lone node as text; JSON null or missing gives none."""
    if node is None:
        return []
    if isinstance(node, list):
        return [text(v) for v in node]
    return [text(node)]


def amendment_cosigners(tables_dir):
    out = []
    for _, (_, doc) in latest_docs(tables_dir, "amendment_files", "json/").items():
        uid = text(get(doc, "amendement", "uid"))
        node = get(doc, "amendement", "signataires", "cosignataires")
        node = node.get("acteurRef") if isinstance(node, dict) else None
        out.extend((uid, v) for v in values_of(node))
    return out


def mandates(tables_dir):
    out = []
    for _, (_, doc) in latest_docs(tables_dir, "register_files", "acteur/").items():
        for m in as_list(get(doc, "acteur", "mandats", "mandat")):
            if not isinstance(m, dict):
                continue
            out.append(tuple(text(get(m, *p)) for p in (
                ("uid",), ("acteurRef",), ("legislature",), ("typeOrgane",), ("dateDebut",), ("dateFin",),
                ("preseance",), ("nominPrincipale",), ("infosQualite", "codeQualite"), ("organes", "organeRef"))))
    return out


AMENDMENT_PATHS = [("uid",), ("chronotag",), ("examenRef",), ("amendementParentRef",),
                   ("signataires", "auteur", "typeAuteur"), ("signataires", "auteur", "acteurRef"),
                   ("signataires", "auteur", "groupePolitique"), ("cycleDeVie", "dateDepot"),
                   ("cycleDeVie", "datePublication"), ("cycleDeVie", "soumisArticle40"),
                   ("cycleDeVie", "etatDesTraitements", "etat", "code"),
                   ("cycleDeVie", "etatDesTraitements", "etat", "libelle"),
                   ("cycleDeVie", "etatDesTraitements", "sousEtat", "code"),
                   ("cycleDeVie", "etatDesTraitements", "sousEtat", "libelle"),
                   ("cycleDeVie", "dateSort"), ("cycleDeVie", "sort")]


def decode_path(filename):
    bare = filename.replace(".json", "")
    parts = bare.split("/")
    seg = lambda n: parts[-n] if len(parts) >= n else ""
    ida, idt, idd = seg(1), seg(2), seg(3)

    def find(pattern, s, group):
        m = re.search(pattern, s)
        return m.group(group) if m else ""
    return (ida, idt, idd, idt[0:4], idt[4:6], find(r"(BTS|BTC|BTG|B)([0-9]*)", idt, 1),
            find(r"(BTS|BTC|BTG|B)([0-9]*)", idt, 2), find(r"(SEA|PO[0-9]*)", ida, 1),
            find(r"P([0-9]*)D", ida, 1), find(r"D([0-9]*)N([0-9]*)", ida, 1), find(r"D([0-9]*)N([0-9]*)", ida, 2))


def amendments(tables_dir):
    out = []
    for member, (_, doc) in latest_docs(tables_dir, "amendment_files", "json/").items():
        a = doc.get("amendement")
        out.append(tuple(text(get(a, *p)) for p in AMENDMENT_PATHS) + decode_path(member))
    return out


def counter(rows_):
    return collections.Counter(tuple(r) for r in rows_)
