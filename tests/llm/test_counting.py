"""Mixing, phrases and the conversation trie against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dinerlens.llm.mixing import mix_documents
from dinerlens.llm.phrases import frequent_windows, mine_phrases
from dinerlens.llm.prefix_trie import prefix_trie
from dinerlens.llm.ranks import running_totals
from dinerlens.llm.text import words


def test_running_totals_of_a_key_that_holds_most_rows(spark):
    pick = random.Random(1)
    rows = [("hot" if i % 5 else f"k{i % 7}", pick.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, amount long, i long").repartition(7)
    want, held = {}, Counter()
    for k, amount, i in sorted(rows, key=lambda r: r[2]):
        held[k] += amount
        want[i] = held[k]
    assert {r["i"]: r["total"] for r in running_totals(df, ["k"], [F.col("i")], "amount").collect()} == want
    assert sorted(r["total"] for r in running_totals(df, [], [F.col("i")]).collect()) == list(range(1, 2001))


def filled(sizes: dict, weights: dict, budget: float, epochs: float) -> dict:
    """Targets by clamping one source after the other."""
    full: set = set()
    while True:
        rest = budget - sum(epochs * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and rest * weights[s] / weight > epochs * sizes[s]}
        if not over:
            return {s: epochs * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        full |= over


@pytest.mark.parametrize("share,epochs", [(1.5, 2.0), (0.3, 1.0), (2.5, 3.0)])
def test_mix_meets_its_targets(spark, share, epochs):
    pick = random.Random(2)
    sources = {"big": 400, "small": 6, "été": 30, None: 25, "blank": 3}
    rows = [(i, "" if s == "blank" else " ".join(["w"] * pick.randint(0, 40)), s, -1, "x")
            for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(None, "a b c", "small", -1, "x"), (0, None, "big", -1, "x"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, key string").repartition(5)
    weights = {"big": 1, "small": 3, "été": 2, None: 3, "blank": 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mix_documents(docs, F.size(words(F.col("text"))), table, share, epochs, seed=5)
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got.collect():
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= epochs * r["size"]
    assert sizes == Counter({s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in sources})
    want = filled(sizes, weights, share * sizes.total(), epochs)
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sources)
    again = mix_documents(docs.repartition(2), F.size(words(F.col("text"))), table, share, epochs, seed=5)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_documents(docs, F.length("text"), weights).count() == 0


def phrases_by_hand(rows: list, least: int, top: int) -> list:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    found = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in able.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * able[p[i : i + k]]}
        best = []
        for p in able.keys() - inside:
            score, cut = min((2_000_000 * able[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -able[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


def test_phrases_match_plain_counts(spark):
    pick = random.Random(3)
    vocabulary = ["new", "York", "city", "É", "é", "the", "a\x1cb", "of", "x" * 300, "to"]
    rows = [(pick.choice(["en", None, "und", "fr"]), "".join(
        pick.choice(["New york city ", "the ", "of the ", *(f"{w} " for w in vocabulary), ". ", "\t", "\x0b", "!", "\n"])
        for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", " \t"), ("en", "so it goes " * 5000), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    for least, top in ((3, 50), (30, 2000)):
        assert sorted(map(tuple, mine_phrases(docs, least, top).collect())) == phrases_by_hand(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_windows_end_where_runs_get_rare(spark):
    """All pairs of the first twelve letters are frequent, but few longer runs are. Each text ends with a word of its own."""
    pick = random.Random(5)
    texts = [[pick.choice("abcdefghijkl") for _ in range(100)] + ["m", "n", "o", "p", f"own{i}"] for i in range(100)]
    f = Counter(tuple(t[i : i + k]) for t in texts for k in range(1, 5) for i in range(len(t) - k + 1))
    docs = spark.createDataFrame([("en", " ".join(t)) for t in texts], "lang string, text string")
    found = Counter()
    for lang, *window, n in frequent_windows(docs, 30).collect():
        found[tuple(w.decode() for w in window if w is not None)] += n
    want = Counter(max((tuple(t[i : i + k]) for k in range(1, 5) if f[tuple(t[i : i + k])] >= 30), key=len, default=())
                   for t in texts for i in range(len(t)))
    assert found == want


def trie_by_hand(rows: list, more: list) -> list:
    found = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in sorted(found.items())}
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in found.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    totals: dict = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        totals[p] = (sum(totals[c][0] for c in below[p]) or 1, own + sum(totals[c][1] for c in below[p]))
        if p:
            below[p[:-1]].append(p)
    return sorted((m[0], len(p), str(members[p[:-1]][0] if p else None), len(m), len(below[p]), *totals[p], hashlib.sha256(
        ",".join(str(c) for c in m if found[c] == p).encode()).hexdigest()) for p, m in members.items())


def test_trie_matches_plain_recursion(spark):
    pick = random.Random(4)
    start = [(pick.choice(["user", None]), pick.choice(["hi", "", None, "é" * 9])) for _ in range(75)]
    rows = [(c, t if t != 2 or c % 3 else None, *(start[t] if t < cut else ("user", pick.choice(["a", "b"]))))
            for c in range(90) for cut in [pick.choice([0, 1, 2, 3, 40, 75])]
            for t in range(pick.choice([1, 3, 4, 9, 75]) if c % 4 == 0 else 3)]
    rows += [rows[0], rows[0], (7, 1, "user", "tie"), (7, 1, "user", "tia"), (None, 1, "user", "lost"), (95, 0, None, None)]
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    more = spark.createDataFrame([(3,), (200,), (201,), (200,), (None,)], "conv_id long")
    got = sorted((r[0], r[1], str(r[2]), *r[3:]) for r in prefix_trie(turns.repartition(5), more).collect())
    assert got == trie_by_hand(rows, [3, 200, 201])
    assert prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie(turns.limit(0), more).select("conv_id", "n_convs", "n_leaves").collect() == [(3, 3, 1)]
