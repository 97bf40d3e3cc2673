"""Flattening of landed documents into the model tables.

Each ``flatten_*`` function takes documents (``member``, ``landed_at``, ``content``), keeps the
valid JSON objects, parses each once and returns the model's rows with ``date_T_insert`` set to
``load_time`` (a timestamp, or a column such as the landing time). They never write. The models that are
kept incrementally also take ``keep``: columns of the documents that each of their rows gets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import (STRICT_JSON, at_path, parse_valid, project, struct_from_paths, unless_nil,
                                    variant_values)
from parlake.functions.paths import amendment_path_columns

# Default load time stamped on rows when a caller gives none.
DEFAULT_LOAD_TIME = dt.datetime(2025, 7, 4, tzinfo=dt.timezone.utc)


def stamp(load_time: dt.datetime | Column | None) -> Column:
    """The ``date_T_insert`` column for a load."""
    if load_time is None:
        load_time = DEFAULT_LOAD_TIME
    if isinstance(load_time, Column):
        return load_time.cast("timestamp").alias("date_T_insert")
    return F.lit(load_time).cast("timestamp").alias("date_T_insert")


# ---------------------------------------------------------------- field mappings
# (output column, key path in the document). Column order is the model's column order.

ACTOR_FIELDS = [
    ("uid", ("acteur", "uid", "#text")),
    ("civ", ("acteur", "etatCivil", "ident", "civ")),
    ("prenom", ("acteur", "etatCivil", "ident", "prenom")),
    ("nom", ("acteur", "etatCivil", "ident", "nom")),
    ("trigramme", ("acteur", "etatCivil", "ident", "trigramme")),
    ("dateNais", ("acteur", "etatCivil", "infoNaissance", "dateNais")),
    ("villeNais", ("acteur", "etatCivil", "infoNaissance", "villeNais")),
    ("depNais", ("acteur", "etatCivil", "infoNaissance", "depNais")),
    ("paysNais", ("acteur", "etatCivil", "infoNaissance", "paysNais")),
    ("dateDeces", ("acteur", "etatCivil", "dateDeces")),
    ("libelleCourant", ("acteur", "profession", "libelleCourant")),
    ("catSocPro", ("acteur", "profession", "socProcINSEE", "catSocPro")),
    ("famSocPro", ("acteur", "profession", "socProcINSEE", "famSocPro")),
    ("uri_hatvp", ("acteur", "uri_hatvp")),
]
MANDATE_LIST = ("acteur", "mandats", "mandat")
MANDATE_FIELDS = [
    ("uid", ("uid",)),
    ("acteurRef", ("acteurRef",)),
    ("legislature", ("legislature",)),
    ("typeOrgane", ("typeOrgane",)),
    ("dateDebut", ("dateDebut",)),
    ("dateFin", ("dateFin",)),
    ("preseance", ("preseance",)),
    ("nominPrincipale", ("nominPrincipale",)),
    ("codeQualite", ("infosQualite", "codeQualite")),
    ("organeRef", ("organes", "organeRef")),
]
BODY_FIELDS = [
    ("uid", ("organe", "uid")),
    ("codeType", ("organe", "codeType")),
    ("libelle", ("organe", "libelle")),
    ("libelleEdition", ("organe", "libelleEdition")),
    ("libelleAbrege", ("organe", "libelleAbrege")),
    ("libelleAbrev", ("organe", "libelleAbrev")),
    ("dateDebut", ("organe", "viMoDe", "dateDebut")),
    ("dateAgrement", ("organe", "viMoDe", "dateAgrement")),
    ("dateFin", ("organe", "viMoDe", "dateFin")),
    ("organeParent", ("organe", "organeParent")),
    ("chambre", ("organe", "chambre")),
    ("regime", ("organe", "regime")),
    ("legislature", ("organe", "legislature")),
]
COUNTRY_FIELDS = [(name, ("pays", name)) for name in (
    "uid", "code_insee", "libelleInsee", "nomCourant", "code_iso2A", "code_iso3A", "code_iso3N",
    "libelleIso", "libelleANCourt", "libelleANLong", "sourceJuridique", "activ")]
MEETING_FIELDS = [
    ("uid", ("reunion", "uid")),
    ("timeStampDebut", ("reunion", "timeStampDebut")),
    ("lieuRef", ("reunion", "lieu", "lieuRef")),
    ("lieuLibelle", ("reunion", "lieu", "libelleLong")),
    ("cycleDeVieEtat", ("reunion", "cycleDeVie", "etat")),
    ("demandeur", ("reunion", "demandeur")),
    ("organeReuniRef", ("reunion", "organeReuniRef")),
    ("visioConference", ("reunion", "visioConference")),
    ("sessionRef", ("reunion", "sessionRef")),
    ("ouverturePresse", ("reunion", "ouverturePresse")),
    ("captationVideo", ("reunion", "captationVideo")),
    ("convocationODJ", ("reunion", "ODJ", "convocationODJ", "item")),
    ("resumeODJ", ("reunion", "ODJ", "resumeODJ", "item")),
    ("compteRenduRef", ("reunion", "compteRenduRef")),
    ("numSeanceJO", ("reunion", "identifiants", "numSeanceJO")),
    ("idJO", ("reunion", "identifiants", "idJO")),
    ("quantieme", ("reunion", "identifiants", "quantieme")),
    ("DataSeance", ("reunion", "identifiants", "DataSeance")),
]
BALLOT_FIELDS = [
    ("uid", ("scrutin", "uid")),
    ("numero", ("scrutin", "numero")),
    ("organeRef", ("scrutin", "organeRef")),
    ("legislature", ("scrutin", "legislature")),
    ("date_scrutin", ("scrutin", "dateScrutin")),
    ("titre", ("scrutin", "titre")),
    ("resultat_code", ("scrutin", "sort", "code")),
    ("resultat_libelle", ("scrutin", "sort", "libelle")),
    ("nb_votants", ("scrutin", "syntheseVote", "nombreVotants")),
    ("suffrages_exprimes", ("scrutin", "syntheseVote", "suffragesExprimes")),
    ("seuil", ("scrutin", "syntheseVote", "nbrSuffragesRequis")),
    ("lieu_vote", ("scrutin", "lieuVote")),
]
GROUP_LIST = ("scrutin", "ventilationVotes", "organe", "groupes", "groupe")
# Named-vote buckets of a group and the position each stands for.
VOTE_BUCKETS = [("pour", "pours"), ("contre", "contres"), ("abstention", "abstentions"), ("nonVotant", "nonVotants")]
VOTER_FIELDS = [
    ("acteurRef", ("acteurRef",)),
    ("mandatRef", ("mandatRef",)),
    ("parDelegation", ("parDelegation",)),
    ("numPlace", ("numPlace",)),
    ("cause", ("causePositionVote",)),
]
GROUP_SUMMARY_FIELDS = [
    ("groupe_organe", ("organeRef",)),
    ("members", ("nombreMembresGroupe",)),
    ("position_majoritaire", ("vote", "positionMajoritaire")),
    ("pour", ("vote", "decompteVoix", "pour")),
    ("contre", ("vote", "decompteVoix", "contre")),
    ("abstentions", ("vote", "decompteVoix", "abstentions")),
    ("non_votants", ("vote", "decompteVoix", "nonVotants")),
]
AMENDMENT_FIELDS = [
    ("uid", ("amendement", "uid")),
    ("chronotag", ("amendement", "chronotag")),
    ("examenRef", ("amendement", "examenRef")),
    ("amendementParentRef", ("amendement", "amendementParentRef")),
    ("typeAuteur", ("amendement", "signataires", "auteur", "typeAuteur")),
    ("refAuteur", ("amendement", "signataires", "auteur", "acteurRef")),
    ("groupePolitiqueAuteur", ("amendement", "signataires", "auteur", "groupePolitique")),
    ("dateDepot", ("amendement", "cycleDeVie", "dateDepot")),
    ("datePublication", ("amendement", "cycleDeVie", "datePublication")),
    ("soumisArticle40", ("amendement", "cycleDeVie", "soumisArticle40")),
    ("codeEtat", ("amendement", "cycleDeVie", "etatDesTraitements", "etat", "code")),
    ("libelleEtat", ("amendement", "cycleDeVie", "etatDesTraitements", "etat", "libelle")),
    ("codeSousEtat", ("amendement", "cycleDeVie", "etatDesTraitements", "sousEtat", "code")),
    ("libelleSousEtat", ("amendement", "cycleDeVie", "etatDesTraitements", "sousEtat", "libelle")),
    ("dateSort", ("amendement", "cycleDeVie", "dateSort")),
    ("sort", ("amendement", "cycleDeVie", "sort")),
]
COSIGNERS_NODE = ("amendement", "signataires", "cosignataires")
EXPOSE_NODE = ("amendement", "corps", "contenuAuteur", "exposeSommaire")
RECUSAL_FIELDS = [
    ("uid", ("deport", "uid")),
    ("refActeur", ("deport", "refActeur")),
    ("dateCreation", ("deport", "dateCreation")),
    ("datePublication", ("deport", "datePublication")),
    ("portee", ("deport", "portee", "libelle")),
    ("instance", ("deport", "instance", "libelle")),
    ("cible", ("deport", "cible", "referenceTextuelle")),
    ("explication", ("deport", "explication")),
]
AGENDA_ITEM_NODE = ("reunion", "ODJ", "convocationODJ", "item")


def _paths(fields):
    return [path for _, path in fields]


ACTOR_SCHEMA = struct_from_paths(_paths(ACTOR_FIELDS))
ACTOR_MANDATES_SCHEMA = struct_from_paths([MANDATE_LIST, ("acteur", "uid", "#text")])
MANDATE_SCHEMA = struct_from_paths(_paths(MANDATE_FIELDS))
# The actor's leaves with their kind of node, to tell an object from a string with the same text.
ACTOR_NODES_SCHEMA = struct_from_paths(_paths(ACTOR_FIELDS), {path: T.VariantType() for path in _paths(ACTOR_FIELDS)})
MANDATE_BODY_SCHEMA = struct_from_paths([("uid",), ("acteurRef",), ("typeOrgane",), ("dateDebut",), ("dateFin",),
                                         ("organes", "organeRef")],
                                        {("organes", "organeRef"): T.VariantType()})
BODY_SCHEMA = struct_from_paths(_paths(BODY_FIELDS))
COUNTRY_SCHEMA = struct_from_paths(_paths(COUNTRY_FIELDS))
MEETING_SCHEMA = struct_from_paths(_paths(MEETING_FIELDS))
MEETING_ITEMS_SCHEMA = struct_from_paths([("reunion", "uid"), AGENDA_ITEM_NODE], {AGENDA_ITEM_NODE: T.VariantType()})
BALLOT_SCHEMA = struct_from_paths(_paths(BALLOT_FIELDS) + [GROUP_LIST])
GROUP_SCHEMA = struct_from_paths(
    _paths(GROUP_SUMMARY_FIELDS) + [("vote", "decompteNominatif", bucket, "votant") for _, bucket in VOTE_BUCKETS])
VOTER_SCHEMA = struct_from_paths(_paths(VOTER_FIELDS))
AMENDMENT_SCHEMA = struct_from_paths(_paths(AMENDMENT_FIELDS) + [COSIGNERS_NODE])
AMENDMENT_TEXT_SCHEMA = struct_from_paths([("amendement", "uid"), EXPOSE_NODE])
RECUSAL_SCHEMA = struct_from_paths(_paths(RECUSAL_FIELDS))

ACTOR_COLUMNS = [name for name, _ in ACTOR_FIELDS] + ["date_T_insert"]
MANDATE_COLUMNS = [name for name, _ in MANDATE_FIELDS] + ["date_T_insert"]
BODY_COLUMNS = [name for name, _ in BODY_FIELDS] + ["date_T_insert"]
COUNTRY_COLUMNS = [name for name, _ in COUNTRY_FIELDS] + ["date_T_insert"]
MEETING_COLUMNS = [name for name, _ in MEETING_FIELDS] + ["date_T_insert"]
BALLOT_COLUMNS = ["date_T_insert"] + [name for name, _ in BALLOT_FIELDS]
VOTE_COLUMNS = ["uid", "groupe_organe", "type_vote"] + [name for name, _ in VOTER_FIELDS] + ["date_T_insert"]
AMENDMENT_COLUMNS = ([name for name, _ in AMENDMENT_FIELDS]
                     + ["id_amendement", "id_texte", "id_dossier_legislatif", "nature_texte", "source_texte",
                        "prefix_bibard", "numero_bibard", "code_organe", "numero_partie", "numero_deliberation",
                        "numero_court", "date_T_insert"])
COSIGNER_COLUMNS = ["uid", "acteurRef", "date_T_insert"]



# ---------------------------------------------------------------- entity models

def flatten_actors(docs: DataFrame, load_time=None, nil_aware: bool = False, keep=()) -> DataFrame:
    """One row per person document; with ``nil_aware`` nil-marker objects become NULL."""
    cols = project(F.col("doc"), ACTOR_FIELDS)
    if not nil_aware:
        return parse_valid(docs, ACTOR_SCHEMA, keep=["landed_at", *keep]).select(*keep, *cols, stamp(load_time))
    nodes = F.from_json("content", ACTOR_NODES_SCHEMA, STRICT_JSON)
    parsed = (parse_valid(docs, ACTOR_SCHEMA, keep=["landed_at", "content", *keep])
              .select("landed_at", *keep, "doc", F.explode(F.array(nodes)).alias("nodes")))
    return parsed.select(*keep, *[unless_nil(c, at_path(F.col("nodes"), path)).alias(name)
                           for c, (name, path) in zip(cols, ACTOR_FIELDS)], stamp(load_time))


def mandate_elements(docs: DataFrame, element_schema: T.StructType, keep=()) -> DataFrame:
    """One row ``m`` per mandate of each valid person document, a list or one lone object."""
    parsed = parse_valid(docs, ACTOR_MANDATES_SCHEMA, keep=["member", "landed_at", *keep])
    mandates = F.from_json(at_path(F.col("doc"), MANDATE_LIST), T.ArrayType(element_schema))
    return parsed.select("member", "landed_at", *keep, F.explode(mandates).alias("m"))


def flatten_mandates(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per mandate nested in a person document."""
    return mandate_elements(docs, MANDATE_SCHEMA, keep).select(*keep, *project(F.col("m"), MANDATE_FIELDS), stamp(load_time))


def flatten_mandate_bodies(docs: DataFrame) -> DataFrame:
    """One row per mandate and body it names, whether one body or a list is given."""
    m = mandate_elements(docs, MANDATE_BODY_SCHEMA)
    return m.select(F.col("m.uid").alias("mandate_uid"), F.col("m.acteurRef").alias("acteurRef"),
                    F.explode(variant_values(F.col("m.organes.organeRef"))).alias("organeRef"))


def flatten_group_terms(docs: DataFrame) -> DataFrame:
    """One row per political-group mandate and body it names, with its first and last day as written."""
    return flatten_terms(docs, F.col("m.typeOrgane") == "GP")


def flatten_terms(docs: DataFrame, wanted: Column | None = None) -> DataFrame:
    """One row per mandate (those ``wanted``, or all) and body it names, with its first and last day as written."""
    m = mandate_elements(docs, MANDATE_BODY_SCHEMA)
    return (m if wanted is None else m.where(wanted)).select("m.acteurRef", "m.dateDebut", "m.dateFin",
                    F.explode(variant_values(F.col("m.organes.organeRef"))).alias("organeRef"))


def flatten_bodies(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per body document."""
    return parse_valid(docs, BODY_SCHEMA, keep=["landed_at", *keep]).select(*keep, *project(F.col("doc"), BODY_FIELDS),
                                                                            stamp(load_time))


def flatten_countries(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per country document; codes stay text so leading zeros are kept."""
    return parse_valid(docs, COUNTRY_SCHEMA, keep=["landed_at", *keep]).select(*keep, *project(F.col("doc"), COUNTRY_FIELDS),
                                                                               stamp(load_time))


def flatten_meetings(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per meeting document; agenda items stay as text (a list as JSON text)."""
    return parse_valid(docs, MEETING_SCHEMA, keep=["landed_at", *keep]).select(*keep, *project(F.col("doc"), MEETING_FIELDS),
                                                                               stamp(load_time))


def flatten_meeting_agenda_items(docs: DataFrame) -> DataFrame:
    """One row per convened agenda item of each meeting, numbered from 1 in document order."""
    parsed = parse_valid(docs, MEETING_ITEMS_SCHEMA, keep=[])
    return parsed.select(at_path(F.col("doc"), ("reunion", "uid")).alias("uid"),
                         F.posexplode(variant_values(at_path(F.col("doc"), AGENDA_ITEM_NODE))).alias("pos", "item")) \
                 .select("uid", (F.col("pos") + 1).cast("int").alias("item_no"), "item")


def flatten_recusals(docs: DataFrame, load_time=None) -> DataFrame:
    """One row per recusal document."""
    return parse_valid(docs, RECUSAL_SCHEMA, keep=["landed_at"]).select(*project(F.col("doc"), RECUSAL_FIELDS),
                                                                         stamp(load_time))


# ---------------------------------------------------------------- ballots and votes

def parse_ballots(docs: DataFrame, keep=("member", "landed_at")) -> DataFrame:
    """Valid ballot documents with the fields every ballot model reads, parsed once."""
    return parse_valid(docs, BALLOT_SCHEMA, keep=list(keep))


def ballot_rows(parsed: DataFrame, load_time=None, keep=()) -> DataFrame:
    return parsed.select(*keep, stamp(load_time), *project(F.col("doc"), BALLOT_FIELDS))


def flatten_ballots(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per ballot document, ``date_T_insert`` first."""
    return ballot_rows(parse_ballots(docs, keep=["landed_at", *keep]), load_time, keep)


def ballot_groups(parsed: DataFrame, keep=()) -> DataFrame:
    """One row per group entry ``g`` of each ballot (a list of groups or one lone group), numbered."""
    groups = F.from_json(at_path(F.col("doc"), GROUP_LIST), T.ArrayType(GROUP_SCHEMA))
    return parsed.select(*keep, at_path(F.col("doc"), ("scrutin", "uid")).alias("uid"),
                         F.posexplode(groups).alias("group_no", "g"))


def vote_rows(groups: DataFrame, load_time=None, keep=()) -> DataFrame:
    """Named votes of group entries: the four position buckets unpivoted, then each bucket's voters.

    A bucket's ``votant`` node is a list of voters or one lone voter object; a lone object is
    parsed as a one-element list, while null, an empty list or a missing node gives no row.
    """
    buckets = F.array(*[
        F.struct(F.lit(label).alias("type_vote"),
                 at_path(F.col("g"), ("vote", "decompteNominatif", bucket, "votant")).alias("votant"))
        for label, bucket in VOTE_BUCKETS])
    unpivoted = groups.select(*keep, "uid", F.col("g.organeRef").alias("groupe_organe"),
                              F.inline(buckets))
    voters = unpivoted.select(*keep, "uid", "groupe_organe", "type_vote",
                              F.explode(F.from_json("votant", T.ArrayType(VOTER_SCHEMA))).alias("v"))
    return voters.select(*keep, "uid", "groupe_organe", "type_vote", *project(F.col("v"), VOTER_FIELDS),
                         stamp(load_time))


def flatten_ballot_votes(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per ballot, political group, vote position and named voter."""
    kept = ["landed_at", *keep]
    return vote_rows(ballot_groups(parse_ballots(docs, keep=kept), keep=kept), load_time, keep=kept).drop("landed_at")


def dated_votes(docs: DataFrame) -> DataFrame:
    """The named votes of ballots with ``date_scrutin``, their ballot's date as written."""
    keep = ["landed_at", "date_scrutin"]
    parsed = parse_ballots(docs, keep=["landed_at"]).withColumn("date_scrutin", F.col("doc.scrutin.dateScrutin"))
    return vote_rows(ballot_groups(parsed, keep=keep), keep=keep)


def flatten_ballot_group_summaries(docs: DataFrame) -> DataFrame:
    """One row per ballot and group entry with the published tallies and majority position."""
    groups = ballot_groups(parse_ballots(docs, keep=[]))
    return groups.select("uid", *project(F.col("g"), GROUP_SUMMARY_FIELDS))


# ---------------------------------------------------------------- amendments

def parse_amendments(docs: DataFrame, keep=("member", "landed_at")) -> DataFrame:
    """Valid amendment documents with every field the amendment models read, parsed once."""
    return parse_valid(docs, AMENDMENT_SCHEMA, keep=list(keep))


def amendment_rows(parsed: DataFrame, load_time=None, keep=()) -> DataFrame:
    return parsed.select(*keep, *project(F.col("doc"), AMENDMENT_FIELDS), *amendment_path_columns(F.col("member")),
                         stamp(load_time))


def flatten_amendments(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per amendment: author, life cycle, state and the identifiers in its path."""
    return amendment_rows(parse_amendments(docs, keep=["member", "landed_at", *keep]), load_time, keep)


def cosigner_values(doc: Column) -> Column:
    """The co-signers of a parsed amendment as an array of text; empty if there are none.

    VARIANT tells a list from a string that looks like one, but can't hold an object that repeats a key; where
    that happens, the node is read as text.
    """
    def read_as(kind: str) -> Column:
        return F.from_json(at_path(doc, COSIGNERS_NODE), f"acteurRef {kind}", STRICT_JSON).getField("acteurRef")

    text = read_as("string")
    return (F.when(read_as("variant").isNotNull(), variant_values(read_as("variant")))
            .when(text.isNotNull(), F.coalesce(read_as("array<string>"), F.array(text)))
            .otherwise(F.array().cast("array<string>")))


def cosigner_rows(parsed: DataFrame, load_time=None, keep=()) -> DataFrame:
    """One row per amendment and co-signer: a list gives its elements (repeats and nulls kept),
    a lone value one row (an object as JSON text), JSON null or a missing node none."""
    return parsed.select(*keep, at_path(F.col("doc"), ("amendement", "uid")).alias("uid"),
                         F.explode(cosigner_values(F.col("doc"))).alias("acteurRef"),
                         stamp(load_time))


def flatten_amendment_cosigners(docs: DataFrame, load_time=None, keep=()) -> DataFrame:
    return cosigner_rows(parse_amendments(docs, keep=["landed_at", *keep]), load_time, keep)


def flatten_signatures(docs: DataFrame) -> DataFrame:
    """One row per amendment and signature: uid, sort, acteurRef, and whether it is the author's or a co-signer's."""
    def signed(acteur: Column, as_author: bool) -> Column:
        return F.struct(acteur.alias("acteurRef"), F.lit(as_author).alias("as_author"))

    doc, fields = F.col("doc"), dict(AMENDMENT_FIELDS)
    author = F.array(signed(at_path(doc, fields["refAuteur"]), True))
    cosigners = F.transform(cosigner_values(doc), lambda acteur: signed(acteur, False))
    return parse_amendments(docs, keep=[]).select(
        *project(doc, [(name, fields[name]) for name in ("uid", "sort")]),
        F.inline(F.concat(author, F.coalesce(cosigners, F.array().cast(T.ArrayType(T.StructType([
            T.StructField("acteurRef", T.StringType()), T.StructField("as_author", T.BooleanType())])))))))
