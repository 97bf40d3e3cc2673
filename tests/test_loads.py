"""Raw loads, archive deliveries, key checks and register checks against plain-Python statements."""

import collections
import csv
import datetime as dt
import io
import tempfile
import zipfile

import pytest

import reference as ref
from parlake.operators.tables import ManagedTable
from parlake.plans import agenda, deliveries, flatten, ingest, models, register, runs

LOAD_TIME = dt.datetime(2025, 7, 4)
LOADS = [(ingest.ingest_ballot_files, "scrutins"), (ingest.ingest_meeting_files, "reunions"),
         (ingest.ingest_amendment_files, "amendements"), (ingest.ingest_actor_files, "acteurs"),
         (ingest.ingest_recusal_files, "deports"), (ingest.ingest_body_files, "organes"),
         (ingest.ingest_country_files, "pays")]


@pytest.mark.parametrize("job, dataset", LOADS, ids=[d for _, d in LOADS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_load(spark, sf001, odd_dir, job, dataset, which):
    folder = sf001 if which == "sf0.01" else odd_dir
    table, prefix = models.DOCUMENT_SOURCES[dataset]
    newest = {}
    for r in ref.rows(folder, table):
        if r["member"].startswith(prefix) and r["member"].endswith(".json"):
            newest[r["member"]] = max(newest.get(r["member"], (r["landed_at"], r["archive"], "")),
                                      (r["landed_at"], r["archive"], r["content"].removeprefix(ref.BOM)))
    want = {(text, member, LOAD_TIME) for member, (_, _, text) in newest.items() if ref.strict_object(text) is not None}
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_member_list_load(spark, sf001):
    want = collections.Counter()
    for r in ref.rows(sf001, "csv_files"):
        if r["path"].startswith("deputes/"):
            for row in csv.DictReader(io.StringIO(r["content"].removeprefix(ref.BOM))):
                want[(row["identifiant"] or None, row["Nom"] or None, r["path"], LOAD_TIME)] += 1
    got = ingest.ingest_member_csv(spark, sf001).select("identifiant", "Nom", "filename", "date_T_insert").collect()
    assert want and collections.Counter(map(tuple, got)) == want


def test_agenda_replay_changes_nothing(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        target = tempfile.mkdtemp(prefix="parlake-agenda-")
        once = collections.Counter(map(tuple, agenda.agenda(spark, folder, target).collect()))
        assert collections.Counter(map(tuple, agenda.agenda(spark, folder, target).collect())) == once


def test_agenda_replay_keeps_rows_without_a_key(spark):
    schema = ("Date string, Heure string, Objet string, Organe string, Statut string, filename string, "
              "date_T_insert timestamp")
    rows = spark.createDataFrame([("d1", None, "x", None, None, "f1", LOAD_TIME),
                                  ("d1", None, "x", None, None, "f1", LOAD_TIME)], schema)
    once = agenda.apply_deliveries(None, rows)
    assert once.count() == 2 and agenda.apply_deliveries(once, rows).count() == 2


def test_nil_marker_is_an_object_not_a_text(spark):
    # Made-up person documents: a nil marker, and a string that holds the same text.
    marker = '{"@xmlns:xsi":"x"}'
    as_text = '"' + marker.replace('"', '\\"') + '"'
    docs = spark.createDataFrame([("a", LOAD_TIME, '{"acteur":{"uri_hatvp":%s}}' % v) for v in (marker, as_text)],
                                 "member string, landed_at timestamp, content string")
    got = [r.uri_hatvp for r in flatten.flatten_actors(docs, nil_aware=True).collect()]
    assert sorted(got, key=str) == sorted([None, marker], key=str)


def zipped(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return out.getvalue()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_archive_deliveries(spark):
    # Archives made up for the test, the newest of each of the first two paths damaged.
    path, register_path = "d/votes_scrutins.zip", "d/registre_divise.zip"
    good = zipped(("json/a.json", '{"v":1}'), ("json/a.json", '﻿{"v": 2}'), ("json/b.json", "{"),
                  ("json/c.json", b'{"v":"\xff"}'), ("other/d.json", "{}"), ("json/e.txt", "{}"))
    flipped = bytearray(zipped(("json/a.json", '{"v":3}')))
    flipped[flipped.index(b'{"v":3}') + 5] ^= 1
    days = [dt.datetime(2025, 1, day) for day in range(1, 5)]
    rows = [(path, days[0], zipped(("json/old.json", "{}"))), (path, days[1], good), (path, days[1], good),
            (path, days[2], bytes(flipped)), (path, days[3], good[:40]),
            (register_path, days[0], zipped(("acteur/p.json", "{}"), ("pays/p.json", "{}"))), ("d/reunions.zip", days[0], b"")]
    folder, root = tempfile.mkdtemp(prefix="parlake-zip-"), tempfile.mkdtemp(prefix="parlake-zip-")
    spark.createDataFrame(rows, "path string, landed_at timestamp, content binary") \
         .write.parquet(f"{folder}/archive_deliveries.parquet")
    got = deliveries.load_archive_deliveries(spark, folder, target_root=root).collect()
    assert {tuple(r) for r in got} == {("scrutins", path, '{"v": 2}', "json/a.json", LOAD_TIME),
                                       ("acteurs", register_path, "{}", "acteur/p.json", LOAD_TIME),
                                       ("pays", register_path, "{}", "pays/p.json", LOAD_TIME)} and len(got) == 3
    bad = ManagedTable(spark, f"{root}/quarantine_scrutins").read().collect()
    assert {r.filename for r in bad} == {"json/b.json", "json/c.json"} and all(r.reason for r in bad)
    broken = ManagedTable(spark, f"{root}/delivery_checks").read().where("NOT intact").collect()
    assert {(r.archive, r.landed_at) for r in broken} == {(path, days[2]), (path, days[3]), ("d/reunions.zip", days[0])}


def test_key_check(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), (None, "x"), (None, "x"), ("", "x")], "k string, l string")
    assert tuple(runs.key_check(rows, "m", ["k", "l"]).first()) == ("m", 6, 2, 1, False)
    assert tuple(runs.key_check(rows.limit(0), "m", ["k"]).first()) == ("m", 0, 0, 0, True)


def test_model_keys(spark, sf001):
    got = {r.model: tuple(r)[1:] for r in runs.check_model_keys(spark, sf001).collect()}
    keys = collections.Counter((v[0], v[3]) for v in ref.ballot_votes(sf001))
    nulls = sum(n for k, n in keys.items() if None in k)
    repeats = sum(n > 1 for k, n in keys.items() if None not in k)
    assert len(got) == 10 and got["ballot_votes"] == (sum(keys.values()), nulls, repeats, not nulls and not repeats)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_votes_outside_own_group(spark, sf001, odd_dir, which):
    folder = sf001 if which == "sf0.01" else odd_dir
    terms = collections.defaultdict(set)
    for _, doc in ref.latest_docs(folder, "register_files", "acteur/").values():
        for m in ref.as_list(ref.get(doc, "acteur", "mandats", "mandat")):
            if isinstance(m, dict) and m.get("typeOrgane") == "GP" and m.get("dateDebut") is not None:
                for body in ref.values_of(ref.get(m, "organes", "organeRef")):
                    terms[ref.text(m.get("acteurRef"))].add((body, ref.text(m["dateDebut"])[:10],
                                                             (ref.text(m.get("dateFin")) or "9999")[:10]))
    want = collections.Counter()
    for _, doc in ref.latest_docs(folder, "ballot_files", "json/").values():
        day = ref.text(ref.get(doc, "scrutin", "dateScrutin"))
        for uid, group, position, person, *_ in ref.votes_of(doc):
            if None in (day, group, person):
                continue
            own = {body for body, first, last in terms[person] if body is not None and first <= day[:10] <= last}
            if group not in own:
                want[(uid, day, person, group, position, max(own, default=None))] += 1
    assert collections.Counter(map(tuple, register.votes_outside_own_group(spark, folder).collect())) == want


def test_dangling_references(spark, sf001):
    people = {ref.text(ref.get(d, "acteur", "uid", "#text")) for _, d in ref.latest_docs(sf001, "register_files", "acteur/").values()}
    bodies = {ref.text(ref.get(d, "organe", "uid")): ref.text(ref.get(d, "organe", "organeParent"))
              for _, d in ref.latest_docs(sf001, "catalog_files", "organe/").values()}
    amendments = {a[0] for a in ref.amendments(sf001)}
    links = [("vote_actor", v[0], v[3], people) for v in ref.ballot_votes(sf001)]
    links += [("vote_group", v[0], v[1], bodies) for v in ref.ballot_votes(sf001)]
    links += [("body_parent", uid, parent, bodies) for uid, parent in bodies.items()]
    links += [("amendment_author", a[0], a[5], people) for a in ref.amendments(sf001)]
    links += [("amendment_parent", a[0], a[3], amendments) for a in ref.amendments(sf001)]
    links += [("cosigner_actor", uid, person, people) for uid, person in ref.amendment_cosigners(sf001)]
    want = {(kind, source, key) for kind, source, key, known in links if key is not None and key not in known}
    got = [tuple(r) for r in register.dangling_references(spark, sf001).collect() if r.kind != "mandate_body"]
    assert len(got) == len(set(got)) and set(got) == want


def test_stopped_run_stays_hidden(spark, sf001):
    root = tempfile.mkdtemp(prefix="parlake-runs-")
    runs.run_incremental(spark, sf001, ["countries", "bodies"], runs.DEFAULT_CUTOFFS[:1], root)
    before = runs.read_model(spark, root, "countries").count()
    table = ManagedTable(spark, f"{root}/countries")
    table.append(table.read(), "run-0002")  # as left by a run that stopped before its other models
    assert runs.read_model(spark, root, "countries").count() == before
