"""Reports that join people, groups and votes, estimates, and refreshes, against plain-Python statements."""

import collections
import csv
import io
import json

import reference as ref
from parlake.plans import agenda, documents, ingest, models, register, runs, votes

CAST = ("pour", "contre", "abstention")
DAY = "2025-01-15"


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def people(folder):
    """(uid, first name, last name) of every person document."""
    return [tuple(ref.text(ref.get(doc, "acteur", *path)) for path in (("uid", "#text"), ("etatCivil", "ident", "prenom"),
                                                                      ("etatCivil", "ident", "nom")))
            for _, doc in ref.latest_docs(folder, "register_files", "acteur/").values()]


def bodies(folder):
    return [(ref.text(ref.get(doc, "organe", "uid")), ref.text(ref.get(doc, "organe", "libelle")))
            for _, doc in ref.latest_docs(folder, "catalog_files", "organe/").values()]


def test_mandate_bodies(spark, sf001):
    want = collections.Counter()
    for _, doc in ref.latest_docs(sf001, "register_files", "acteur/").values():
        for mandate in ref.as_list(ref.get(doc, "acteur", "mandats", "mandat")):
            for body in ref.values_of(ref.get(mandate, "organes", "organeRef")):
                want[ref.text(mandate.get("uid")), ref.text(mandate.get("acteurRef")), body] += 1
    assert want and bag(models.mandate_bodies(spark, sf001)) == want


def test_current_group_membership(spark, sf001):
    groups = {}
    for _, person, _, kind, start, end, _, _, _, body in ref.mandates(sf001):
        if kind == "GP" and person and start and start[:10] <= DAY and (end is None or end[:10] >= DAY):
            groups[person] = max(groups.get(person, (start, body)), (start, body))
    labels = {}
    for uid, label in bodies(sf001):
        if uid is not None and label is not None:
            labels[uid] = max(labels.get(uid, label), label)
    want = collections.Counter()
    for uid, first, last in people(sf001):
        group = groups.get(uid, (None, None))[1]
        want[uid, first, last, group, labels.get(group)] += 1
    assert any(row[3] for row in want) and bag(register.current_group_membership(spark, sf001, DAY)) == want


def test_votes_with_names(spark, sf001):
    persons, labels = collections.defaultdict(list), collections.defaultdict(list)
    for uid, first, last in people(sf001):
        persons[uid].append((first, last))
    for uid, label in bodies(sf001):
        labels[uid].append(label)
    none = [(None, None)]
    want = collections.Counter(
        (uid, person, group, position, *name, label)
        for uid, group, position, person, *_ in ref.ballot_votes(sf001)
        for name in (persons.get(person, none) if person is not None else none)
        for label in (labels.get(group, [None]) if group is not None else [None]))
    assert bag(votes.votes_with_names(spark, sf001)) == want


def test_member_list_reconciliation(spark, sf001):
    newest = max((r for r in ref.rows(sf001, "csv_files") if r["path"].startswith("deputes/")),
                 key=lambda r: (r["landed_at"], r["path"]))
    listed = {"PA" + r["identifiant"] for r in csv.DictReader(io.StringIO(newest["content"])) if r["identifiant"]}
    registered = {uid for uid, *_ in people(sf001)} - {None}
    want = {(uid, uid in listed, uid in registered) for uid in listed | registered}
    assert listed and set(map(tuple, agenda.member_list_reconciliation(spark, sf001).collect())) == want


def test_document_versions(spark, sf001):
    landings, versions = collections.defaultdict(set), collections.defaultdict(set)
    tables = ("ballot_files", "meeting_files", "amendment_files", "register_files", "catalog_files")
    for table in tables:
        for r in ref.rows(sf001, table):
            if r["member"].endswith(".json"):
                try:
                    version = "json", json.dumps(json.loads(r["content"].removeprefix(ref.BOM)), sort_keys=True)
                except ValueError:
                    version = "text", r["content"]
                landings[table, r["member"]].add(r["landed_at"].replace(tzinfo=None))
                versions[table, r["member"]].add(version)
    want = {(*key, len(at), len(versions[key]), min(at), max(at), len(versions[key]) > 1) for key, at in landings.items()}
    assert set(map(tuple, documents.document_versions(spark, sf001).collect())) == want


def test_cosigner_node_presence(spark, sf001):
    kinds = {list: "array", dict: "object", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    want = collections.Counter()
    for _, doc in ref.latest_docs(sf001, "amendment_files", "json/").values():
        node = ref.get(doc, "amendement", "signataires", "cosignataires")
        present = isinstance(node, dict) and "acteurRef" in node
        want[ref.text(ref.get(doc, "amendement", "uid")), present, kinds[type(node["acteurRef"])] if present else "missing"] += 1
    assert bag(documents.cosigner_node_presence(spark, sf001)) == want


def test_merged_download_log(spark, sf001):
    newest = {}
    for r in ref.rows(sf001, "feed_checks"):
        key = r["checked_at"], r["check_id"]
        newest[r["file_url"]] = max(newest.get(r["file_url"], (key, None)), (key, r["published_md5"]), key=lambda x: x[0])
    updates = {url: (md5, at.replace(tzinfo=None)) for url, ((at, _), md5) in newest.items()}
    want, logged = collections.Counter(), set()
    for r in ref.rows(sf001, "download_log"):
        logged.add(r["file_url"])
        want[r["file_url"], *updates.get(r["file_url"], (r["file_md5"], r["date_T_download"]))] += 1
    want.update((url, *update) for url, update in updates.items() if url not in logged)
    assert bag(ingest.upsert_download_log(spark, sf001)) == want


def test_appended_raw_loads_keep_earlier_rows(spark, sf001):
    want = collections.Counter((member, cutoff.replace(tzinfo=None)) for cutoff in runs.DEFAULT_CUTOFFS
                               for member in ref.latest_docs(sf001, "ballot_files", "json/", cutoff=cutoff))
    assert bag(ingest.append_raw_load(spark, sf001).select("filename", "date_T_insert")) == want


def test_refreshed_models_and_audit(spark, sf001):
    counts = {r.model: r.rows for r in runs.full_refresh_models(spark, sf001).collect()}
    assert counts["actors"] == len(people(sf001)) and counts["bodies"] == len(bodies(sf001))
    assert counts["mandates"] == len(ref.mandates(sf001)) and counts["ballot_votes"] == len(ref.ballot_votes(sf001))
    assert counts["amendments"] == len(ref.amendments(sf001))
    assert counts["amendment_cosigners"] == len(ref.amendment_cosigners(sf001))
    assert counts["agenda"] == agenda.agenda_current(spark, sf001).count() and len(counts) == 10

    report = {(r.model, r.run_no): (r.rows_added, r.rows_total) for r in runs.transform_all_models(spark, sf001).collect()}
    seen, total, audited = set(), 0, set()
    for number, cutoff in enumerate(runs.DEFAULT_CUTOFFS, start=1):
        uids = [ref.text(ref.get(doc, "amendement", "uid"))
                for _, doc in ref.latest_docs(sf001, "amendment_files", "json/", cutoff=cutoff).values()]
        added = sum(uid is None or uid not in seen for uid in uids)
        seen |= set(uids) - {None}
        total += added
        assert report["amendments", number] == (added, total)
        if added:
            audited.add(("amendements", cutoff.replace(tzinfo=None)))
    assert len(report) == 27
    audit = set(map(tuple, runs.load_audit(spark, sf001).collect()))
    assert {row for row in audit if row[0] == "amendements"} == audited
    assert {source for source, _ in audit} == {"acteurs", "organes", "pays", "reunions", "scrutins", "amendements", "agenda"}


def test_overlapping_meetings_and_equal_deputies_count_once(spark):
    meetings = spark.createDataFrame(
        [("a", "B", "d", 1, 3), ("b", "B", "d", 2, 6), ("c", "B", "d", 5, 7), ("d", "B", "d", 7, 8), ("e", "C", "d", 1, 9)],
        "uid string, organeReuniRef string, day string, starts_at int, ends_at int")
    assert {r.uid: r.session for r in register.sessions(meetings).collect()} == {"a": 1, "b": 1, "c": 1, "d": 2, "e": 1}
    terms = spark.createDataFrame(
        [("p", "B", "2024-01-01", None), ("q", "B", "2024-01-01T00:00", None), ("r", "B", "2024-01-02", None)],
        "acteurRef string, organeRef string, dateDebut string, dateFin string")
    assert {(r.like, r.deputies) for r in register.like_deputies(terms).collect()} == {("p", 2), ("r", 1)}
