"""Reports against plain-Python statements of the same counts over the landed tables."""

import collections
import datetime as dt

import reference as ref
from parlake.plans import feeds, register, votes

CAST = ("pour", "contre", "abstention")


def test_group_position_counts_and_law(spark, sf001):
    rows = ref.ballot_votes(sf001)
    want = collections.Counter((u, g, t) for u, g, t, *_ in rows)
    got = {(r.uid, r.groupe_organe, r.type_vote): r.votes for r in votes.group_position_counts(spark, sf001).collect()}
    assert got == dict(want)
    per_ballot = collections.Counter(u for u, *_ in rows)
    sums = collections.Counter()
    for (u, _, _), n in got.items():
        sums[u] += n
    assert sums == per_ballot


def test_ballot_total_reconciliation(spark, sf001):
    docs = ref.latest_docs(sf001, "ballot_files", "json/")
    counted = collections.Counter(u for u, g, t, *_ in ref.ballot_votes(sf001) if t in CAST)
    exprimes = collections.Counter(u for u, g, t, *_ in ref.ballot_votes(sf001) if t in ("pour", "contre"))
    want = []
    for _, (_, doc) in docs.items():
        uid = ref.text(ref.get(doc, "scrutin", "uid"))
        pv = ref.text(ref.get(doc, "scrutin", "syntheseVote", "nombreVotants"))
        pe = ref.text(ref.get(doc, "scrutin", "syntheseVote", "suffragesExprimes"))
        pv = int(pv) if pv is not None and pv.isascii() and pv.isdigit() else None
        pe = int(pe) if pe is not None and pe.isascii() and pe.isdigit() else None
        cv, ce = counted.get(uid, 0), exprimes.get(uid, 0)
        want.append((uid, pv, cv, pe, ce, pv is not None and pe is not None and pv == cv and pe == ce))
    got = [tuple(r) for r in votes.ballot_total_reconciliation(spark, sf001).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_deputy_participation(spark, sf001):
    rows = ref.ballot_votes(sf001)
    total = len({ref.text(ref.get(d, "scrutin", "uid")) for _, (_, d) in ref.latest_docs(sf001, "ballot_files", "json/").items()} - {None})
    named, cast = collections.defaultdict(set), collections.defaultdict(set)
    for u, g, t, a, *_ in rows:
        if a is None:
            continue
        if u is not None:
            named[a].add(u)
            if t in CAST:
                cast[a].add(u)
        else:
            named.setdefault(a, set())
    got = {r.acteurRef: (r.ballots_named, r.ballots_cast, r.participation) for r in votes.deputy_participation(spark, sf001).collect()}
    assert got == {a: (len(named[a]), len(cast[a]), len(cast[a]) / total) for a in named}


def test_detect_changed_sources_rules(spark, sf001):
    checks = ref.rows(sf001, "feed_checks")
    log = ref.rows(sf001, "download_log")
    latest = {}
    for c in checks:
        k = (c["checked_at"], c["check_id"])
        if c["file_url"] not in latest or k > latest[c["file_url"]][0]:
            latest[c["file_url"]] = (k, c)
    got = {r.file_url: (r.changed, r.due) for r in feeds.detect_changed_sources(spark, sf001).collect()}
    for url, (_, c) in latest.items():
        logged = [l for l in log if l["file_url"] == url]
        top = max((l["date_T_download"] for l in logged), default=None)
        md5s = [l["file_md5"] for l in logged if l["date_T_download"] == top]
        changed = (not md5s) or any(m != c["published_md5"] for m in md5s)
        assert got[url] == (changed, changed or not c["is_cached"])


def test_active_mandates_text_rule(spark, sf001):
    rows = ref.mandates(sf001)
    want = collections.Counter(
        (m[0], m[1], m[3], m[9], m[4], m[5]) for m in rows
        if m[4] is not None and m[4][:10] <= "2025-01-15" and (m[5] is None or m[5][:10] >= "2025-01-15"))
    got = collections.Counter(tuple(r) for r in register.active_mandates_on_date(spark, sf001).collect())
    assert got == want


def test_validate_documents_writes_quarantine(spark, odd_dir):
    import tempfile
    from parlake.operators.tables import ManagedTable
    from parlake.plans import documents
    root = tempfile.mkdtemp(prefix="parlake-validate-")
    checked = documents.validate_documents(spark, odd_dir, target_root=root).collect()
    bad = [r for r in checked if not r.valid]
    assert bad and all(r.reason for r in bad) and all(r.reason is None for r in checked if r.valid)
    quarantined = ManagedTable(spark, f"{root}/quarantine").read().collect()
    assert sorted((r.source_table, r.member) for r in quarantined) == sorted((r.source_table, r.member) for r in bad)
