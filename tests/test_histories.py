"""Changes, versions, clashes and alarms over time, against plain-Python walks through the same deliveries."""

import collections
import datetime as dt
import io
import json
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

import reference as ref
from parlake.operators.tables import ManagedTable
from parlake.plans import changes, deliveries, register

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


# ------------------------------------------------------------------ fields
def walk(node, path=""):
    """Leaves of a parsed document, by JSON Pointer, as (kind, value, text)."""
    if isinstance(node, (dict, list)) and node:
        items = node.items() if isinstance(node, dict) else enumerate(node)
        return {k: v for key, x in items for k, v in walk(x, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}").items()}
    if node is None or isinstance(node, str):
        return {path: (type(node).__name__, node, node)}
    number = isinstance(node, (int, float)) and not isinstance(node, bool)
    return {path: ("number" if number else type(node).__name__, str(node) if not number else node, json.dumps(node))}


def test_field_changes(spark, folder):
    want = collections.Counter()
    for table in ("ballot_files", "meeting_files", "amendment_files", "register_files", "catalog_files"):
        landings = collections.defaultdict(dict)
        for r in ref.rows(folder, table):
            doc = ref.strict_object(r["content"].removeprefix(ref.BOM)) if r["member"].endswith(".json") else None
            if doc is not None:
                landings[r["archive"], r["member"]][r["landed_at"]] = walk(doc)
        for (archive, member), by_time in landings.items():
            times = sorted(by_time)
            for old, new in zip(times, times[1:]):
                a, b = by_time[old], by_time[new]
                for path in a.keys() | b.keys():
                    before, after = a.get(path), b.get(path)
                    if before is None or after is None or before[:2] != after[:2]:
                        change = "added" if before is None else "removed" if after is None else "changed"
                        want[(table, archive, member, new.replace(tzinfo=None), path, change, before and before[2], after and after[2])] += 1
    got = changes.document_field_changes(spark, folder).select(*changes.LANDING, *changes.CHANGE).collect()
    assert want and collections.Counter(map(tuple, got)) == want


def test_field_changes_of_odd_values():
    # Made up: values that look alike but differ, and the reverse.
    old = '{"a":1.50,"b":[],"c":{"x/y":"1","~":null},"d":[1,2],"e":true,"f":"\\ud800","g":100000000000000000001}'
    new = '{"g":100000000000000000002, "f":"\\ud801","e":1,"d":[1],"c":{"x/y":1,"~":"é"},"b":{},"a":15e-1}'
    assert sorted(changes.differences(old, new), key=lambda x: x[0]) == [
        ("/b", "changed", "[]", "{}"), ("/c/x~1y", "changed", "1", "1"), ("/c/~0", "changed", None, "é"), ("/d/1", "removed", "2", None),
        ("/e", "changed", "true", "1"), ("/f", "changed", "\ud800", "\ud801"), ("/g", "changed", "100000000000000000001", "100000000000000000002")]
    assert changes.leaves('{"n":1e2}') == {"/n": Decimal(100)} and changes.utf8(["\ud800", None]).to_pylist() == ["?", None]


# ------------------------------------------------------------------ versions
def slow_history(rows):
    """(archive, member, text, from, to) by playing every archive's intact deliveries in order."""
    found, by_path = [], collections.defaultdict(dict)
    for r in rows:
        by_path[r["path"]][r["landed_at"].replace(tzinfo=None)] = r["content"]
    for path, by_time in by_path.items():
        current = {}
        for time in sorted(by_time):
            try:
                with zipfile.ZipFile(io.BytesIO(by_time[time])) as zf:
                    members = {n: zf.read(n) for n in zf.namelist()}
            except Exception:
                continue
            for name in [n for n in current if n not in members]:
                found.append((path, name, *current.pop(name)[1:], time))
            for name, data in members.items():
                known = any(path.split("/")[-1] == a and name.startswith(f) for a, f, _ in deliveries.DELIVERED)
                try:
                    text = data.decode("utf-8").removeprefix(ref.BOM)
                except UnicodeDecodeError:
                    continue
                value = ref.strict_object(text) if known and name.endswith(".json") else None
                if value is None or (name in current and current[name][0] == value):
                    continue
                if name in current:
                    found.append((path, name, *current.pop(name)[1:], time))
                current[name] = (value, text, time)
        found += [(path, name, text, time, None) for name, (_, text, time) in current.items()]
    return found


def test_document_history(spark, folder):
    root = tempfile.mkdtemp(prefix="parlake-history-")
    got = deliveries.archive_document_history(spark, folder, root)
    want = slow_history(ref.rows(folder, "archive_deliveries"))
    assert want and sorted(map(tuple, got.drop("dataset").collect()), key=str) == sorted(want, key=str)
    assert ManagedTable(spark, f"{root}/quarantine").exists() and ManagedTable(spark, f"{root}/delivery_checks").read().count() > 0


def test_documents_that_leave_and_return(spark):
    # Made up: deliveries 1 to 5 of one archive.
    day = lambda n: dt.datetime(2025, 1, n)
    held = {1: {"a": '{"x":1,"y":2}', "b": '{"v":1}'}, 2: {"a": '{"y": 2, "x": 1}'}, 3: {"a": "{broken", "b": '{"v":1}'}, 4: {"a": '{"x":3}'}, 5: {}}
    members = spark.createDataFrame([("z", day(n), m, t, "d", t != "{broken") for n, docs in held.items() for m, t in docs.items()],
                                    "archive string, landed_at timestamp, member string, content string, dataset string, valid boolean")
    got = deliveries.document_periods(members, spark.createDataFrame([("z", day(n)) for n in held], "archive string, landed_at timestamp"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == sorted([
        ("a", '{"x":1,"y":2}', day(1), day(4)), ("a", '{"x":3}', day(4), day(5)), ("b", '{"v":1}', day(1), day(2)), ("b", '{"v":1}', day(3), day(4))])


# ------------------------------------------------------------------ clashes
def test_meeting_clashes(spark, folder):
    terms, chosen, meetings, want = set(), {}, [], []
    for _, doc in ref.latest_docs(folder, "register_files", "acteur/").values():
        for m in ref.as_list(ref.get(doc, "acteur", "mandats", "mandat")):
            first, last, deputy = (ref.text(ref.get(m, k)) for k in ("dateDebut", "dateFin", "acteurRef"))
            if first is not None and deputy is not None:
                terms |= {(body, deputy, first[:10], last[:10] if last else "9") for body in ref.values_of(ref.get(m, "organes", "organeRef"))}
    for member, (_, doc) in sorted(ref.latest_docs(folder, "meeting_files", "json/reunion/").items()):
        if ref.get(doc, "reunion", "uid") is not None:
            chosen[doc["reunion"]["uid"]] = doc["reunion"]
    for uid, m in chosen.items():
        if ref.get(m, "cycleDeVie", "etat") in ("Annulé", "Supprimé") or not m.get("timeStampDebut"):
            continue
        start = dt.datetime.fromisoformat(m["timeStampDebut"])
        end = dt.datetime.fromisoformat(m["timeStampFin"]) if m.get("timeStampFin") else start
        day, body = m["timeStampDebut"][:10], m.get("organeReuniRef")
        meetings.append((uid, body, start, end, {d for b, d, first, last in terms if b == body and first <= day <= last}))
    for uid, body, start, end, people in meetings:
        busy = set()
        for other, _, s, e, more in meetings:
            together = (s <= start < e or start <= s < end) if s != start else True
            if other != uid and together:
                busy |= people & more
        want.append((uid, body, start.astimezone(UTC).replace(tzinfo=None), len(people), len(busy)))
    got = register.meeting_clashes(spark, folder).collect()
    assert want and sorted(map(tuple, got), key=str) == sorted(want, key=str)


# ------------------------------------------------------------------ alarms
def slow_alarms(rows, silence):
    times, end = collections.defaultdict(set), max(r["checked_at"] for r in rows)
    for r in rows:
        times[r["file_url"].strip()].add(r["checked_at"].replace(tzinfo=None))
    return {(url, t, t + silence) for url, all_times in times.items() for t in all_times
            if not any(t < other <= t + silence for other in all_times) and end.replace(tzinfo=None) > t + silence}
