"""Further models and reports against plain-Python statements over the landed tables."""

import collections
import datetime as dt

import reference as ref
from parlake.plans import documents, ingest, models, runs, votes

CAST = ("pour", "contre", "abstention")


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def texts(node, *paths):
    return tuple(ref.text(ref.get(node, *path.split("."))) for path in paths)


def test_recusals(spark, sf001):
    want = collections.Counter(
        texts(doc.get("deport"), "uid", "refActeur", "dateCreation", "datePublication", "portee.libelle", "instance.libelle",
              "cible.referenceTextuelle", "explication")
        for _, doc in ref.latest_docs(sf001, "register_files", "deport/").values())
    assert want and bag(models.recusals(spark, sf001).drop("date_T_insert")) == want


def meeting(doc):
    return texts(
        doc.get("reunion"), "uid", "timeStampDebut", "lieu.lieuRef", "lieu.libelleLong", "cycleDeVie.etat", "demandeur",
        "organeReuniRef", "visioConference", "sessionRef", "ouverturePresse", "captationVideo", "ODJ.convocationODJ.item",
        "ODJ.resumeODJ.item", "compteRenduRef", "identifiants.numSeanceJO", "identifiants.idJO", "identifiants.quantieme",
        "identifiants.DataSeance")


def test_meetings(spark, sf001):
    want = collections.Counter(meeting(doc) for _, doc in ref.latest_docs(sf001, "meeting_files", "json/reunion/").values())
    assert want and bag(models.meetings(spark, sf001).drop("date_T_insert")) == want


def test_append_new_meetings_keeps_first_versions(spark, sf001):
    want, known = collections.Counter(), set()
    for cutoff in runs.DEFAULT_CUTOFFS:
        docs = ref.latest_docs(sf001, "meeting_files", "json/reunion/", cutoff=cutoff).values()
        new = [row for row in (meeting(doc) for _, doc in docs) if row[0] is not None and row[0] not in known]
        known.update(row[0] for row in new)
        want.update((*row, cutoff.replace(tzinfo=None)) for row in new)
    assert want and bag(runs.append_new_meetings(spark, sf001).where("uid IS NOT NULL")) == want


def test_meeting_agenda_items(spark, sf001):
    want = collections.Counter()
    for _, doc in ref.latest_docs(sf001, "meeting_files", "json/reunion/").values():
        items = ref.values_of(ref.get(doc, "reunion", "ODJ", "convocationODJ", "item"))
        want.update((ref.text(ref.get(doc, "reunion", "uid")), n, item) for n, item in enumerate(items, start=1))
    assert want and bag(models.meeting_agenda_items(spark, sf001)) == want


def group_entries(folder):
    for _, doc in ref.latest_docs(folder, "ballot_files", "json/").values():
        for group in ref.as_list(ref.get(doc, "scrutin", "ventilationVotes", "organe", "groupes", "groupe")):
            yield ref.text(ref.get(doc, "scrutin", "uid")), group


def test_ballot_group_summaries(spark, sf001):
    want = collections.Counter(
        (uid, *texts(group, "organeRef", "nombreMembresGroupe", "vote.positionMajoritaire", "vote.decompteVoix.pour",
                     "vote.decompteVoix.contre", "vote.decompteVoix.abstentions", "vote.decompteVoix.nonVotants"))
        for uid, group in group_entries(sf001))
    assert want and bag(models.ballot_group_summaries(spark, sf001)) == want


def test_deputy_dissent(spark, sf001):
    published = {}
    for uid, group in group_entries(sf001):
        published.setdefault((uid, ref.text(group.get("organeRef"))), ref.text(ref.get(group, "vote", "positionMajoritaire")))
    counted, dissents = collections.Counter(), collections.Counter()
    for uid, group, position, person, *_ in ref.ballot_votes(sf001):
        majority = published.get((uid, group)) if None not in (uid, group) else None
        if person is not None and position in CAST and majority in CAST:
            counted[person] += 1
            dissents[person] += position != majority
    want = {(person, n, dissents[person], dissents[person] / n) for person, n in counted.items()}
    assert want and set(map(tuple, votes.deputy_dissent(spark, sf001).collect())) == want


def test_late_documents(spark, sf001):
    firsts = {}
    for r in ref.rows(sf001, "ballot_files"):
        doc = ref.strict_object(r["content"].removeprefix(ref.BOM)) if r["member"].endswith(".json") else None
        uid = ref.text(ref.get(doc, "scrutin", "uid")) if doc else None
        if uid is not None:
            landing = (r["landed_at"].replace(tzinfo=None), r["member"], ref.text(ref.get(doc, "scrutin", "dateScrutin")))
            firsts[uid] = min(firsts.get(uid, landing), landing, key=lambda x: x[:2])
    want = set()
    for uid, (landed, _, day) in firsts.items():
        try:
            lag = (landed - dt.datetime.strptime(day or "", "%Y-%m-%d")).days
        except ValueError:
            lag = None
        want.add((uid, day, landed, lag))
    assert want and set(map(tuple, votes.late_documents(spark, sf001).collect())) == want


def test_count_loaded_rows(spark, sf001):
    seen = [len(ref.latest_docs(sf001, "ballot_files", "json/", cutoff=cutoff)) for cutoff in runs.DEFAULT_CUTOFFS]
    want = [(n, cutoff.replace(tzinfo=None), seen[n - 1], sum(seen[:n])) for n, cutoff in enumerate(runs.DEFAULT_CUTOFFS, start=1)]
    assert sorted(map(tuple, ingest.count_loaded_rows(spark, sf001).collect())) == want


def test_json_shape_profile(spark, sf001):
    kinds = {list: "array", dict: "object", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    want = collections.Counter()
    for path, table, prefix in (("scrutin.ventilationVotes.organe.groupes.groupe", "ballot_files", ""),
                                ("amendement.signataires.cosignataires.acteurRef", "amendment_files", ""),
                                ("acteur.mandats.mandat", "register_files", "acteur/"),
                                ("reunion.ODJ.convocationODJ.item", "meeting_files", "")):
        *parents, leaf = path.split(".")
        for _, doc in ref.latest_docs(sf001, table, prefix).values():
            node = ref.get(doc, *parents)
            want[path, kinds[type(node[leaf])] if isinstance(node, dict) and leaf in node else "missing"] += 1
    assert {(r.path, r.kind): r.documents for r in documents.json_shape_profile(spark, sf001).collect()} == want
