import collections
import datetime as dt
import json

import pytest
from pyspark.sql import Row

import reference as ref
from parlake.plans import flatten as fl
from parlake.plans import models
from parlake.sources.landed import latest_landings

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 11, 4, 2, 15, tzinfo=UTC)


def docs_df(spark, contents, prefix="json/"):
    rows = [Row(archive="a.zip", member=f"{prefix}D{i}.json", landed_at=T0, content=c) for i, c in enumerate(contents)]
    raw = spark.createDataFrame(rows, "archive string, member string, landed_at timestamp, content string")
    return latest_landings(raw, prefix)


def json_equal(a, b):
    if a is None or b is None:
        return a is b
    try:
        return json.loads(a) == json.loads(b)
    except ValueError:
        return a == b


# Invented ballot document, made up for the test.
BALLOT = {"scrutin": {"uid": "V1", "numero": "1", "organeRef": "PO1", "legislature": "17",
          "dateScrutin": "2024-10-08", "titre": "l'article premier", "lieuVote": "Hémicycle",
          "sort": {"code": "adopté", "libelle": "Texte adopté"},
          "syntheseVote": {"nombreVotants": "4", "suffragesExprimes": "3", "nbrSuffragesRequis": "2"},
          "ventilationVotes": {"organe": {"groupes": {"groupe": [
              {"organeRef": "PO10", "vote": {"decompteNominatif": {
                  "pours": {"votant": [
                      {"acteurRef": "PA1", "mandatRef": "PM1", "parDelegation": "false", "numPlace": "001"},
                      {"acteurRef": "PA2", "mandatRef": "PM2", "parDelegation": True, "numPlace": "002"}]},
                  "contres": {"votant": {"acteurRef": "PA3", "mandatRef": "PM3", "parDelegation": "false",
                                         "numPlace": "003"}},
                  "abstentions": None}}},
              {"organeRef": "PO20", "vote": {"decompteNominatif": {
                  "pours": {"votant": []},
                  "contres": {"votant": None},
                  "abstentions": {"votant": [{"acteurRef": "PA4", "mandatRef": "PM4"}]},
                  "nonVotants": {"votant": {"acteurRef": "PA5", "mandatRef": "PM5",
                                            "causePositionVote": "PSE"}}}}}]}}}}}


def test_ballot_votes_shapes(spark):
    lone_group = {"scrutin": {"uid": "V2", "ventilationVotes": {"organe": {"groupes": {"groupe": {
        "organeRef": "PO30", "vote": {"decompteNominatif": {"pours": {"votant": {"acteurRef": "PA9"}}}}}}}}}}
    # Made up for the test: a byte-order mark, a truncated document, an empty file and trailing junk.
    df = docs_df(spark, [json.dumps(BALLOT), "﻿" + json.dumps(lone_group, indent=2), '{"scrutin": {"uid": "V3"',
                         "", json.dumps(BALLOT) + " junk"])
    got = sorted((r.uid, r.groupe_organe, r.type_vote, r.acteurRef, r.parDelegation, r.numPlace, r.cause)
                 for r in fl.flatten_ballot_votes(df).collect())
    assert got == sorted([
        ("V1", "PO10", "pour", "PA1", "false", "001", None),
        ("V1", "PO10", "pour", "PA2", "true", "002", None),
        ("V1", "PO10", "contre", "PA3", "false", "003", None),
        ("V1", "PO20", "abstention", "PA4", None, None, None),
        ("V1", "PO20", "nonVotant", "PA5", None, None, "PSE"),
        ("V2", "PO30", "pour", "PA9", None, None, None),
    ])


def test_ballots_columns_and_load_time(spark):
    when = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    out = fl.flatten_ballots(docs_df(spark, [json.dumps(BALLOT)]), when)
    assert out.columns == fl.BALLOT_COLUMNS
    r = out.collect()[0]
    assert r.date_T_insert == when.replace(tzinfo=None)
    assert (r.uid, r.resultat_code, r.nb_votants, r.seuil, r.lieu_vote) == ("V1", "adopté", "4", "2", "Hémicycle")


def test_cosigner_node_shapes(spark):
    nil = {"@xmlns:xsi": "http://www.w3.org/2001/XMLSchema-instance", "@xsi:nil": "true"}
    nodes = [["PA2", "PA2"], ["PA2"], ["PA2", None], [], "PA2", "[1]", nil, None]
    contents = [json.dumps({"amendement": {"uid": f"A{i}", "signataires": {"cosignataires": {"acteurRef": n}}}})
                for i, n in enumerate(nodes)]
    contents.append(json.dumps({"amendement": {"uid": "A9", "signataires": {"cosignataires": {}}}}))
    got = collections.Counter((r.uid, r.acteurRef) for r in fl.flatten_amendment_cosigners(docs_df(spark, contents)).collect())
    nil_rows = [k for k in got if k[0] == "A6"]
    assert len(nil_rows) == 1 and json.loads(nil_rows[0][1]) == nil
    del got[nil_rows[0]]
    assert got == collections.Counter([("A0", "PA2"), ("A0", "PA2"), ("A1", "PA2"), ("A2", "PA2"), ("A2", None),
                                       ("A4", "PA2"), ("A5", "[1]")])


def test_actor_and_mandates(spark):
    nil = {"@xmlns:xsi": "http://www.w3.org/2001/XMLSchema-instance", "@xsi:nil": "true"}
    # Invented person record, made up for the test.
    person = {"acteur": {"uid": {"#text": "PA1"}, "uri_hatvp": "https://example.org/pa1",
              "etatCivil": {"ident": {"civ": "Mme", "prenom": "Zoé", "nom": "D'Exemple", "trigramme": "ZDE"},
                            "infoNaissance": {"dateNais": "1970-01-02", "villeNais": "Nîmes"}, "dateDeces": nil},
              "profession": {"libelleCourant": "Architecte", "socProcINSEE": {"catSocPro": "C1"}},
              "mandats": {"mandat": [
                  {"uid": "PM1", "acteurRef": "PA1", "dateFin": None, "infosQualite": {"codeQualite": "Membre"},
                   "organes": {"organeRef": "PO10"}},
                  {"uid": "PM9", "acteurRef": "PA1", "organes": {"organeRef": ["PO1", "PO20"]}}]}}}
    lone = {"acteur": {"uid": {"#text": "PA2"}, "mandats": {"mandat": {"uid": "PM5", "organes": {"organeRef": None}}}}}
    df = docs_df(spark, [json.dumps(person), json.dumps(lone)], prefix="acteur/")
    a = {r.uid: r for r in fl.flatten_actors(df).collect()}
    assert json.loads(a["PA1"].dateDeces) == nil and a["PA1"].prenom == "Zoé"
    assert fl.flatten_actors(df, nil_aware=True).where("uid = 'PA1'").collect()[0].dateDeces is None
    m = {r.uid: r for r in fl.flatten_mandates(df).collect()}
    assert set(m) == {"PM1", "PM9", "PM5"}
    assert json.loads(m["PM9"].organeRef) == ["PO1", "PO20"] and m["PM1"].codeQualite == "Membre"
    mb = sorted(tuple(r) for r in fl.flatten_mandate_bodies(df).collect())
    assert mb == [("PM1", "PA1", "PO10"), ("PM9", "PA1", "PO1"), ("PM9", "PA1", "PO20")]


@pytest.mark.parametrize("path,decoded", [
    ("json/DL1/PIONANR5L17BTC0042/AMANR5L17PO123BTC0042P0D1N000007.json",
     ["PION", "AN", "BTC", "0042", "PO123", "0", "1", "000007"]),
    ("json/DL2/PRJLSNR5L17B0324/AMANR5L17SEAB0324P2D1N12.json", ["PRJL", "SN", "B", "0324", "SEA", "2", "1", "12"]),
    ("json/DL3/ABCDANB77/PODN.json", ["ABCD", "AN", "B", "", "PO", "", "", ""]),
    ("json/DL4/xy/z.json", ["xy", "", "", "", "", "", "", ""]),
    ("shallow.json", ["", "", "", "", "", "", "", ""]),
])
def test_amendment_path_decoding(spark, path, decoded):
    row = Row(archive="a", member=path, landed_at=T0, content='{"amendement": {"uid": "A"}}')
    df = spark.createDataFrame([row], "archive string, member string, landed_at timestamp, content string")
    r = fl.flatten_amendments(df).collect()[0]
    assert [r.nature_texte, r.source_texte, r.prefix_bibard, r.numero_bibard, r.code_organe, r.numero_partie,
            r.numero_deliberation, r.numero_court] == decoded


def test_models_match_reference_on_odd_tables(spark, odd_dir):
    votes = models.ballot_votes(spark, odd_dir).drop("date_T_insert").collect()
    assert ref.counter(votes) == ref.counter(ref.ballot_votes(odd_dir))
    cos = models.amendment_cosigners(spark, odd_dir).drop("date_T_insert").collect()
    got = ref.counter((u, json.dumps(json.loads(a), sort_keys=True) if a and a.startswith("{") else a) for u, a in cos)
    want = ref.counter((u, json.dumps(json.loads(a), sort_keys=True) if a and a.startswith("{") else a)
                       for u, a in ref.amendment_cosigners(odd_dir))
    assert got == want
    mand = models.mandates(spark, odd_dir).drop("date_T_insert").collect()
    assert ref.counter(mand) == ref.counter(ref.mandates(odd_dir))
    am = models.amendments(spark, odd_dir).drop("date_T_insert").collect()
    assert ref.counter(am) == ref.counter(ref.amendments(odd_dir))
