"""Incremental runs across snapshot cut-offs against a plain-Python replay."""

import collections
import datetime as dt
import json
import tempfile

import reference as ref
from parlake.plans import models, runs


def test_append_new_ballots_replay(spark, sf001):
    root = tempfile.mkdtemp(prefix="parlake-runs-")
    targets, report = runs.run_incremental(spark, sf001, ["ballots", "ballot_votes"], target_root=root)
    seen, expected = set(), collections.Counter()
    vote_parents, expected_votes = set(), collections.Counter()
    for cutoff in runs.DEFAULT_CUTOFFS:
        docs = ref.latest_docs(sf001, "ballot_files", "json/", cutoff=cutoff)
        batch = [(ref.text(ref.get(d, "scrutin", "uid")), ref.text(ref.get(d, "scrutin", "titre")))
                 for _, (_, d) in docs.items()]
        fresh = [(u, t) for u, t in batch if u is None or u not in seen]
        expected.update((u, t, cutoff.replace(tzinfo=None)) for u, t in fresh)
        seen.update(u for u, _ in batch if u is not None)
    got = collections.Counter((r.uid, r.titre, r.date_T_insert) for r in targets["ballots"].read().collect())
    assert got == expected
    totals = [r for r in report if r[0] == "ballots"]
    assert [t[3] for t in totals] == [sum(x[2] for x in totals[:i + 1]) for i in range(len(totals))]


def test_rerun_at_same_cutoff_adds_only_null_keys(spark, sf001):
    root = tempfile.mkdtemp(prefix="parlake-runs-")
    cut = runs.DEFAULT_CUTOFFS
    targets, _ = runs.run_incremental(spark, sf001, ["actors"], cut, root)
    before = targets["actors"].read().collect()
    again, report = runs.run_incremental(spark, sf001, ["actors"], list(cut) + [cut[-1]], root)
    after = again["actors"].read().collect()
    added = collections.Counter(map(tuple, after)) - collections.Counter(map(tuple, before))
    assert all(row[0] is None for row in added.elements())


def _bodies(spark, landings):
    """A folder whose catalog holds made-up body documents: (day landed, archive, member, text)."""
    folder = tempfile.mkdtemp(prefix="parlake-landed-")
    rows = [(archive, f"organe/{member}.json", text, dt.datetime(2024, 1, day)) for day, archive, member, text in landings]
    spark.createDataFrame(rows, "archive string, member string, content string, landed_at timestamp").write.parquet(
        f"{folder}/catalog_files.parquet")
    return folder


def _body(uid, label):
    return json.dumps({"organe": {"uid": uid, "libelle": label}})


LANDINGS = [
    (1, "a", "same", _body("S", "x")), (3, "a", "same", "\ufeff" + _body("S", "x")), (5, "a", "same", _body("S", "x")),
    (1, "a", "back", _body("B1", "x")), (3, "a", "back", _body("B2", "y")), (5, "a", "back", _body("B1", "x")),
    (1, "a", "no-key", _body(None, "n")), (1, "a", "no-key-at-first", _body(None, "m")), (4, "a", "no-key-at-first", _body("M", "m")),
    (1, "a", "broken-later", _body(None, "k")), (3, "a", "broken-later", '{"organe": '), (3, "a", "emptied", _body(None, "e")),
    (5, "a", "emptied", None), (5, "a", "late", _body("L", "z")), (5, "b", "late", _body("L2", "z")), (5, "b", "late", _body("L2", "z")),
    (9, "a", "same", _body("after all runs", "x")), (1, "a", "twin", _body("S", "twin")),
]
CUTS = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (2, 4, 6)]


def test_landings_at_several_cutoffs_are_those_at_each(spark):
    folder = _bodies(spark, LANDINGS)
    for cuts in (CUTS, [CUTS[2], CUTS[0], CUTS[2]], CUTS[1:2]):
        found = models.documents(spark, folder, "organes", cuts).collect()
        assert len({(r.member, r.content) for r in found}) == len(found)
        for i, cut in enumerate(cuts):
            one = models.documents(spark, folder, "organes", cut).where("content IS NOT NULL").collect()
            assert sorted((r.member, r.content) for r in found if r.current[i]) == sorted((r.member, r.content) for r in one)


def test_runs_in_one_call_read_once_and_add_what_single_runs_add(spark, monkeypatch):
    folder, read = _bodies(spark, LANDINGS), []
    whole = models.documents
    monkeypatch.setattr(models, "documents", lambda spark, tables_dir, dataset, *a: read.append(dataset) or whole(spark, tables_dir, dataset, *a))
    together, report = runs.run_incremental(spark, folder, ["bodies", "countries"], CUTS, tempfile.mkdtemp(prefix="parlake-runs-"))
    assert sorted(read) == ["organes", "pays"]
    root = tempfile.mkdtemp(prefix="parlake-runs-")
    for n in range(1, len(CUTS) + 1):
        apart, report_apart = runs.run_incremental(spark, folder, ["bodies", "countries"], CUTS[:n], root)
    assert [row[:3] for row in report] == [row[:3] for row in report_apart]

    def rows(tables):
        return collections.Counter((r.uid, r.libelle, r.date_T_insert.day) for r in tables["bodies"].read().collect())

    assert rows(together) == rows(apart) == collections.Counter(
        [("S", "x", 2), ("S", "twin", 2), ("B1", "x", 2), (None, "n", 2), (None, "m", 2), (None, "k", 2),
         ("B2", "y", 4), (None, "n", 4), ("M", "m", 4), (None, "e", 4), (None, "n", 6), ("L2", "z", 6)])
