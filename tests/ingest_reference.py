"""A plain-Python statement of the ingest rules, used to check the Spark plans.

It loads the landed tables with pyarrow and applies the rules entry by entry,
the slow, obvious way.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

INT64_MAX = 2 ** 63 - 1
KEY_RE = re.compile(r"[ \t\n\x0b\f\r]*([0-9]+)[ \t\n\x0b\f\r]*")
INT_TEXT_RE = re.compile(r"-?[0-9]+")


class _Obj(list):
    """A JSON object as its ordered (key, value) pairs, repeated keys kept."""


def _load(text):
    return json.loads(text, object_pairs_hook=_Obj)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _int64(v):
    return v if -INT64_MAX - 1 <= v <= INT64_MAX else None


def parse_docs(tables_dir):
    """run_id -> (started_at, status, entries or None) with entries as (pos, raw_key, value)."""
    out = {}
    for r in _rows(f"{tables_dir}/listing_docs.parquet"):
        if r["run_id"] in out:
            continue
        try:
            doc = _load(r["body"])
        except ValueError:
            out[r["run_id"]] = (r["started_at"], "invalid_json", None)
            continue
        games = None
        if isinstance(doc, _Obj):
            for k, v in doc:
                if k == "games":
                    games = v
        if not isinstance(games, _Obj):
            out[r["run_id"]] = (r["started_at"], "no_games", None)
            continue
        out[r["run_id"]] = (r["started_at"], "ok", [(i, k, v) for i, (k, v) in enumerate(games)])
    return out


def entry_outcome(raw_key, value):
    """(place_id, name, players, reason)."""
    m = KEY_RE.fullmatch(raw_key)
    place = _int64(int(m.group(1))) if m else None
    if place is None:
        return None, None, None, "bad_key"
    if not isinstance(value, list) or isinstance(value, _Obj):
        return place, None, None, "not_array"
    if len(value) < 2:
        return place, None, None, "short"
    if not isinstance(value[0], str):
        return place, None, None, "bad_name"
    p = value[1]
    players = None
    if isinstance(p, int) and not isinstance(p, bool):
        players = _int64(p)
    elif isinstance(p, str) and INT_TEXT_RE.fullmatch(p):
        players = _int64(int(p))
    if players is None:
        return place, value[0], None, "bad_players"
    return place, value[0], players, None


def listing(tables_dir):
    """(valid entries, quarantine rows, docs)."""
    docs = parse_docs(tables_dir)
    valid, bad = [], []
    for run, (started, status, entries) in docs.items():
        if status != "ok":
            bad.append(dict(run_id=run, src_pos=None, raw_key=None, reason=status))
            continue
        for pos, key, value in entries:
            place, name, players, reason = entry_outcome(key, value)
            if reason:
                bad.append(dict(run_id=run, src_pos=pos, raw_key=key, reason=reason))
            else:
                valid.append(dict(run_id=run, started_at=started, src_pos=pos, place_id=place,
                                  name=name, players=players))
    return valid, bad, docs


def rules(tables_dir):
    out = []
    for r in _rows(f"{tables_dir}/category_rules.parquet"):
        out.append(dict(category=r["category"], label=r["label"],
                        min_players=5000 if r["min_players"] is None else r["min_players"],
                        keywords=list(r["keywords"] or [])))
    return out


def classify(valid, rule_rows):
    out = []
    for e in valid:
        low = e["name"].lower()
        for r in rule_rows:
            if e["players"] >= r["min_players"] and any(k in low for k in r["keywords"]):
                out.append(dict(e, category=r["category"]))
    return out


def top(classified, k=200):
    groups = {}
    for m in classified:
        groups.setdefault((m["run_id"], m["category"]), []).append(m)
    out = []
    for ms in groups.values():
        ms.sort(key=lambda m: (-m["players"], m["src_pos"]))
        for i, m in enumerate(ms[:k]):
            out.append(dict(m, rank=i + 1))
    return out


def universes(tables_dir):
    """(run_id, place_id) -> universe id or None, for every requested pair."""
    best = {}
    for r in _rows(f"{tables_dir}/universe_responses.parquet"):
        key = (r["run_id"], r["place_id"])
        best.setdefault(key, None)
        uid = None
        if r["status"] == 200 and r["body"] is not None:
            try:
                doc = json.loads(r["body"])
            except ValueError:
                doc = None
            if isinstance(doc, dict):
                v = doc.get("universeId")
                if isinstance(v, int) and not isinstance(v, bool) and 0 < v <= INT64_MAX:
                    uid = v
        if uid is not None and (best[key] is None or r["requested_at"] > best[key][0]):
            best[key] = (r["requested_at"], uid)
    return {k: (v[1] if v else None) for k, v in best.items()}


def details(tables_dir):
    """(run_id, universe_id) -> record dict, the greatest (batch, position) winning."""
    best = {}
    for r in _rows(f"{tables_dir}/detail_responses.parquet"):
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, list):
            continue
        for pos, rec in enumerate(data):
            if not isinstance(rec, dict):
                continue
            uid = rec.get("id")
            if not isinstance(uid, int) or isinstance(uid, bool):
                continue
            key = (r["run_id"], uid)
            order = (r["batch"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, dict(name=rec.get("name"), playing=rec.get("playing"),
                                         visits=rec.get("visits"), favorites=rec.get("favoritedCount"),
                                         root_place_id=rec.get("rootPlaceId")))
    return {k: v[1] for k, v in best.items()}


def tag(cands, unis, dets):
    out = []
    for c in cands:
        uid = unis.get((c["run_id"], c["place_id"]))
        d = dets.get((c["run_id"], uid)) if uid is not None else None
        playing = d["playing"] if d else None
        if playing is not None and playing > 0:
            source, count = "enriched", playing
        elif c["players"] > 0:
            source, count = "fallback", c["players"]
        else:
            source, count = "skipped", None
        out.append(dict(c, universe_id=uid, detail=d, source=source, player_count=count,
                        responded=(c["run_id"], c["place_id"]) in unis))
    return out


def best_rank(cands):
    best = {}
    for c in cands:
        key = (c["run_id"], c["category"], c["place_id"])
        if key not in best or c["rank"] < best[key]["rank"]:
            best[key] = c
    return list(best.values())


def snapshots(tagged_best):
    out = []
    for t in tagged_best:
        if t["source"] == "skipped":
            continue
        d = t["detail"]
        out.append(dict(run_id=t["run_id"], category=t["category"], place_id=t["place_id"],
                        universe_id=t["universe_id"],
                        name=d["name"] if d and d["name"] is not None else t["name"],
                        player_count=t["player_count"], visits=d["visits"] if d else None,
                        favorites=d["favorites"] if d else None, up_votes=None, down_votes=None,
                        ts=t["started_at"]))
    return out


def funnel(docs, valid, classified, tagged_all, rule_rows):
    out = []
    for run, (_, status, entries) in docs.items():
        n_valid = sum(1 for e in valid if e["run_id"] == run)
        for r in rule_rows:
            cat = r["category"]
            ts = [t for t in tagged_all if t["run_id"] == run and t["category"] == cat]
            enriched = sum(t["source"] == "enriched" for t in ts)
            fallback = sum(t["source"] == "fallback" for t in ts)
            out.append(dict(run_id=run, category=cat, listed=len(entries) if entries else 0, valid=n_valid,
                            matched=sum(1 for m in classified if m["run_id"] == run and m["category"] == cat),
                            candidates=len(ts), resolved=sum(t["universe_id"] is not None for t in ts),
                            unresolved=sum(t["universe_id"] is None for t in ts), enriched=enriched,
                            fallback=fallback, skipped=sum(t["source"] == "skipped" for t in ts),
                            saved=enriched + fallback))
    return out
