"""Folder scanners read landed files into the landed-table shapes."""

import datetime as dt
import os
import tempfile

from parlake.operators.tables import ManagedTable
from parlake.plans import flatten as fl
from parlake.plans.agenda import AGENDA_COLUMNS
from parlake.plans.ingest import load_json_folder
from parlake.sources.csv_text import parse_csv_files
from parlake.sources.files import scan_csv_texts, scan_json_documents
from parlake.sources.landed import latest_landings

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_tree_scan(spark):
    # Invented files, made up for the test.
    root = tempfile.mkdtemp(prefix="parlake-files-")
    write(root, "json/VT1.json", '{\n  "scrutin": {"uid": "V1"}\n}\n')
    write(root, "json/a/b/c/VT2.json", '{"scrutin": {"uid": "V2"}}')
    write(root, "json/dé p+x/VT3.json", '{"scrutin": {"uid": "V3"}}')
    write(root, "json/_x/_VT4.json", '{"scrutin": {"uid": "V4"}}')
    write(root, "json/notes.txt", "not json")
    docs = scan_json_documents(spark, root, "json", T)
    members = sorted(r.member for r in docs.collect())
    assert members == ["json/VT1.json", "json/_x/_VT4.json", "json/a/b/c/VT2.json", "json/dé p+x/VT3.json"]
    ballots = fl.flatten_ballots(latest_landings(docs, "json/"))
    assert sorted(r.uid for r in ballots.collect()) == ["V1", "V2", "V3", "V4"]


def test_json_folder_load(spark):
    # Invented files, made up for the test; some are empty, cut off or not UTF-8.
    root, target = tempfile.mkdtemp(prefix="parlake-files-"), tempfile.mkdtemp(prefix="parlake-raw-")
    good = {"json/1.json": '{ "a":\n 1.50 }\n', "json/x/_2.json": "\ufeff{}", "json/x/3 é+%20.json": '{"b": "\\u00e9"}'}
    for rel, text in good.items() | {("json/4.json", ""), ("json/5.json", '{"a":'), ("json/6.JSON", "{}"), ("7.json", "{}")}:
        write(root, rel, text)
    with open(f"{root}/json/8.json", "wb") as f:
        f.write('{"a": "é"}'.encode("latin-1"))
    want = sorted((text.removeprefix("\ufeff"), rel, dt.datetime(2025, 7, 4)) for rel, text in good.items())
    for _ in range(2):  # loading the same folder again changes nothing
        got = load_json_folder(spark, root, target_root=target)
        assert sorted(map(tuple, got.collect())) == want
    bad = ManagedTable(spark, f"{target}/quarantine_folder").read().collect()
    reasons = {r.filename: r.reason.split(":")[0] for r in bad}
    assert reasons == {"json/4.json": "empty content", "json/5.json": "malformed JSON", "json/8.json": "not UTF-8 text"}


def test_csv_folder_scan(spark):
    root = tempfile.mkdtemp(prefix="parlake-files-")
    write(root, "agenda/seances_publiques_1.csv", "Date,Heure,Objet,Organe,Statut\n2025-01-14,15:00,x,,ok\n")
    texts = scan_csv_texts(spark, root, "agenda", T)
    rows = parse_csv_files(texts, AGENDA_COLUMNS).collect()
    assert [(r.Date, r.Heure, r.Organe, r.path) for r in rows] == [("2025-01-14", "15:00", None,
                                                                    "agenda/seances_publiques_1.csv")]
