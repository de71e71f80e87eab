"""Corpus operators on small rows that the tests build, against brute force, exact round trips and held-out text."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dinerlens.llm import (decontaminate, html_extract, jaccard, packing, ppm, quality, secrets, substrings, token_files,
                           url_filter)
from dinerlens.llm.queries import scan_documents
from dinerlens.llm.tokens import Encoder, tokenizer_file, tokenizer_json

DOCS = "doc_id long, text string, lang string, words string"


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ren", "tu", "sha"], k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, a shared passage, odd white space, nulls, an empty text and a column with a clashing name."""
    passage, first = prose(1, 40), prose(2, 200)
    texts = [first, first, first.replace("ka", "KA", 1) + " end", f"{prose(3, 30)} {passage}", f"{passage}\n{prose(4, 90)}.",
             "", None, "one two", "ONE\x0btwo", " \t\n", prose(5, 3000), "é ü 　 ß\x1c x", "a a a a"]
    rows = [(i + 10, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS).repartition(3)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = {}
    for doc_id, text in rows:
        w = [x.lower() for x in split(text)]
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = jaccard.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(sets[d]), least[d]) for d, _ in rows)


def test_repeats_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    first: dict[tuple, int] = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for i in range(len(split(text)) - 12):
            first.setdefault(tuple(split(text)[i : i + 13]), doc_id)
    want = []
    for doc_id, text in rows:
        w = split(text)
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc_id for k in range(13)}
        want.append((doc_id, len(w), len(gone), hashlib.sha256(" ".join(
            x for i, x in enumerate(w) if i not in gone).encode()).hexdigest()))
    got = [(r[0], r[1], r[2], hashlib.sha256(r[3]).hexdigest()) for r in substrings.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = Encoder(tokenizer_json(tokenizer_file(name)), limit=2000)
    pick = random.Random(7)
    texts = ["".join(pick.choices("ab Z9.,'s\n\t \r 　́é\x1c\x0bß", k=60)) for _ in range(300)]
    texts += ["", None, " ", "x", None]
    for part in (texts[:150], texts[150:], texts[-2:], [None], []):
        for text, ids in zip(part, encoder.batch(pa.array(["cut off", *part], pa.string())[1:], 2), strict=True):
            assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_new_pieces_are_encoded_together_unless_they_hold_special_names():
    encoder = Encoder(tokenizer_json(tokenizer_file("word_bpe_49k.json")))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def __setattr__(self, name, value):
            setattr(tokenizer, name, value)

        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Made-up texts; the second one spells special tokens out.
    plain = " ".join(f"word{i}x" for i in range(500))
    special = "1<|endoftext|> and 2<|startoftext|>, no end"
    found = [encoder.batch(pa.array([text]), 2)[0].tolist() for text in (plain, special)]
    assert given[0] < 20
    tokenizer.encode_special_tokens = True
    assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in (plain, special)]


def test_pieces_cover_every_document_once(docs):
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), tokenizer_file("word_bpe_49k.json"), 256).collect()
    encoder = Encoder(tokenizer_json(tokenizer_file("word_bpe_49k.json")))
    texts = dict(docs.select("doc_id", "text").collect())
    at, filled = dict.fromkeys(texts, 0), {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = encoder.batch(pa.array([texts[p["doc_id"]]], pa.string()), 2)[0]
        assert (p["start"], p["doc_tokens"]) == (at[p["doc_id"]], len(ids))
        at[p["doc_id"]] += p["length"]
        assert zlib.crc32(ids[p["start"] : at[p["doc_id"]]].tobytes()) == p["ids_crc32"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 256
    assert at == {d: len(encoder.batch(pa.array([t], pa.string()), 2)[0]) for d, t in texts.items()}


@pytest.mark.parametrize("width", [8, 13, 16, 17])
def test_bit_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(0).integers(0, 1 << width, 1001).astype("<u4")
    payload = token_files.pack_bits(ids, width)
    assert len(payload) == -(-1001 * width // 8)
    assert (token_files.unpack_bits(payload, width, 0, 1001) == ids).all()
    assert (token_files.unpack_bits(payload, width, 333, 77) == ids[333:410]).all()


def test_token_files_hold_documents_in_order(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_files.read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(r[0] for r in docs.select("doc_id").collect())
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]


def test_text_checks_and_empty_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, labels).collect()}
    assert (got[22]["n_words"], got[22]["n_repeat_words"], got[22]["kept"]) == (4, 4, False)
    assert (got[16]["n_words"], got[16]["word_chars"], got[16]["base_failed"]) == (0, 0, True)
    assert got[10]["kept"] and got[10]["n_words"] == 200


def test_secrets_are_scanned_once_per_text_and_rule(spark):
    # Made up for the test: none of these is a real credential.
    text = "é password = 'abcdefgh12' token=secret: abcdefghij AKIA" + "Q" * 12 + " " + "0a" * 16
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (None, "x")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_documents(docs).withColumn("s", secrets.span_text("spans")).collect()}
    key, run = text.index("AKIA"), text.index("0a0a")
    assert found[1]["s"] == found[2]["s"] == f"assign:2:24,access:{key}:{key + 16},hex:{run}:{run + 32}"
    assert found[3]["s"] == found[None]["s"] == ""
    versions = docs.selectExpr("doc_id AS path", "text")
    digests = versions.select("path", secrets.content_digest(versions["text"]).alias("blob"))
    ledger = secrets.scan_new_blobs(versions, digests, None)
    assert ledger.count() == 3
    assert secrets.scan_new_blobs(versions, digests, ledger).count() == 0


def test_changed_numbers_and_names_are_still_leaks(spark):
    item = "a train leaves the old station with 12 cars and 12 drivers while Anna counts 30 km of track before the next stop"
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    changed = item.replace("12", "57").replace("Anna", "Boris")
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 30)} {item} {prose(2, 9)}"), (2, f"{prose(3, 5)} {changed}"), (3, item.replace("12", "57", 1)),
         (4, prose(4, 99)), (5, None), (6, "")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in decontaminate.find_leaks(docs, benchmark).collect()) == [1, 2]


def test_url_rules(spark):
    urls = ["http://A.example.net/en/1", "http://example.net/fr", "https://x.example.com/de/?q", "http://b.org/fr/", "x", None,
            "http://casino-win.example.org/", "http://b.org/fr"]
    rules = spark.createDataFrame([("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
                                   ("allow", "org/fr/")], "verdict string, rule string")
    host_words = spark.createDataFrame([("block", "casino")], "verdict string, word string")
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, host_words)
    assert [(r["rule"], r["verdict"]) for r in got.orderBy("page_id").collect()] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow")]


def test_urls_meet_rules_on_short_digests_alone(spark, monkeypatch):
    urls = ["http://a.org/x", "http://b.org/y", "http://c.net/"]
    rules = spark.createDataFrame([("block", "b.org/"), ("allow", "org/"), ("block", "net/")], "verdict string, rule string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def verdicts():
        return [(r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]

    want = [("org/", "allow"), ("b.org/", "block"), ("net/", "block")]
    assert verdicts() == want
    # With equal short digests everything meets everything, and the full digests decide.
    full = url_filter._digests
    monkeypatch.setattr(url_filter, "_digests", lambda x: (F.lit(1).cast("long").alias("short"), full(x)[1]))
    assert verdicts() == want


def test_page_text(spark):
    article = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>one <b>two\n x<br><p>three</article><footer>f</footer>"
    plain = [f"<body><div>Same words</div><div class=t>{prose(i, 5)}</div></body>" for i in range(6)]
    pages = [(i, "http://h/", h) for i, h in enumerate([*plain, article, None])]
    got = [r["text"] for r in html_extract.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == [*(prose(i, 5) for i in range(6)), "A & B\none two x\nthree", ""]


def test_byte_model_is_a_distribution_and_beats_word_counts_on_two_languages(spark):
    runs = np.array([int.from_bytes(x, "big") for x in (b"e a ba", b"e a bb", b"o a bc", b"xxa bd", b"xxxxxa")])
    model = ppm.levels(runs, np.array([3, 1, 2, 2, 0]), ppm.ORDER, [])
    for context in (b"e a b", b"u a b", b"zzz b", b"zzzzz"):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** ppm.log10_bytes(model, after)).sum() == pytest.approx(1)
    docs = spark.createDataFrame([(i, prose(i, 120)[:: 1 - 2 * (i % 2)], "ab"[i % 2]) for i in range(300)] + [(None, None, None)],
                                 "doc_id long, text string, lang string")
    held = [r for r in ppm.score_documents(docs).collect() if r["held_out"]]
    assert len(held) > 20 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_own_steps_sort_scrambled_keys_without_their_places(monkeypatch):
    rng, sorts = np.random.default_rng(1), []
    own, text = rng.integers(0, 50, 5000).astype(np.uint64), np.repeat(np.arange(5), 1000)
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or argsort(*a, **k))
    new, chance = ppm.own_steps(own, text)
    assert not sorts
    # Keys that agree in their upper bits are told apart all the same.
    monkeypatch.setattr(ppm, "mixed", lambda values: values)
    slow = ppm.own_steps(own, text * 0)
    assert sorts and slow[0].sum() == 50
    assert new.sum() == len({*zip(own.tolist(), text.tolist(), strict=True)}) and np.isfinite(chance).all()


def test_own_steps_look_closer_only_at_contexts_that_come_again(monkeypatch):
    sizes, sort = [], np.sort
    monkeypatch.setattr(np, "sort", lambda keys: sizes.append(len(keys)) or sort(keys))
    found = ppm.Texts(["abcdefghijklmnopqrstuvwxyz", "abcdefghi abcdefghx abcdefghi"])
    new, logs = ppm.own_steps(found.own, found.run_text)
    # Contexts that come again: "abcdefg" and "bcdefgh" three times, " abcdef" and "cdefghi" twice.
    assert sizes == [len(found.own), 10]
    again = np.flatnonzero(logs)
    assert bytes((found.own[again] & np.uint64(255)).astype(np.uint8)) == b"hxghi\n"
    assert new[again].tolist() == [False, True, False, False, False, True]
    assert 10 ** logs[again] == pytest.approx([1 / 2, 1 / 2, 1 / 2, 3 / 4, 1 / 4, 1 / 2])


def test_equal_words_alone_share_a_key():
    # Made-up words: lengths around multiples of eight, long ones with equal ends, and NUL characters in front.
    made = ["a" * n for n in (*range(1, 26), 5000)]
    made += ["\0" * n + "a" for n in range(1, 18)] + ["b" + "a" * 16, "a" * 16 + "b", "é", "É"]
    found = ppm.Texts([" ".join(made), None, "", "\n".join(reversed(made)).upper()])
    n = len(made)
    assert found.n_words.tolist() == [n + 1, 1, 1, n + 1] and found.word_text[-4:].tolist() == [0, 1, 2, 3]
    keys, ends = found.words[:-4], found.words[-4:]
    assert len({*keys.tolist(), *ends.tolist()}) == n + 1 and len(set(ends.tolist())) == 1 and (found.words < 0).all()
    # Only A-Z are lower-cased, so the accented pair changes places.
    assert keys[: n - 2].tolist() == keys[n:][::-1][: n - 2].tolist()


def test_word_order_and_rare_contexts_count(spark, monkeypatch):
    phrase = "the old mill stands by the river where two roads meet and carts wait for grain".split()
    mixed_up = random.Random(4).sample(phrase, len(phrase))
    learned, held = ([i for i in range(400) if ppm.is_held_out(i) == x] for x in (False, True))
    rows = [(i, " ".join(phrase)) for i in learned[:30]] + [(held[0], " ".join(phrase)), (held[1], " ".join(mixed_up))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in ppm.score_documents(docs).collect()}
    assert got[held[0]]["base_score"] == pytest.approx(got[held[1]]["base_score"])
    assert got[held[0]]["score"] > got[held[1]]["score"] / 2
    monkeypatch.setattr(ppm, "SLOTS", 16)
    for r in ppm.score_documents(docs).collect():
        assert tuple(r) == pytest.approx(tuple(got[r["doc_id"]]))


def test_stages_tell_documents_apart_without_ids(spark, scratch):
    question = prose(90, 20)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [prose(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[2]), (3, texts[2]), (None, texts[2]),
            (None, f"{texts[4]} {question}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    alone = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (7, texts[3])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*alone, rows[-1]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(alone, key=str)


def test_few_insults_in_a_long_text_are_toxic(spark):
    # Made-up texts with mild insults.
    insults = " You stupid clown, pathetic loser! "
    rows = [(i, prose(i, 300) + (insults if i % 2 else " ") + prose(i + 500, 300)) for i in range(60)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == set(range(1, 60, 2))


def page_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    found = html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_constant_text_inside_articles_is_template(spark):
    pages = [("a", f"<article><p>{prose(i, 9)}</p><p>Read our terms</p><p>{prose(i + 50, 9)}</p></article>") for i in range(6)]
    assert page_texts(spark, pages) == [f"{prose(i, 9)}\n{prose(i + 50, 9)}" for i in range(6)]


def test_copies_and_equal_siblings_are_no_template(spark):
    copies = [("a", f"<div>{prose(1, 9)}</div>")] * 19 + [("a", f"<div>{prose(2, 9)}</div>")]
    assert page_texts(spark, [*copies, ("b", "<p>again</p>" * 5)]) == [prose(1, 9)] * 19 + [prose(2, 9), "\n".join(["again"] * 5)]


def test_inline_adverts_go_and_scripts_split_no_paragraph(spark):
    assert page_texts(spark, [
        ("a", "<article><p>one <span class='advert'>buy <b>now</b></span>two<script>x()</script> three<noscript>y</noscript>.</p>"
              "<p>four <span class=ad>unclosed</p><p>five</p></article>")]) == ["one two three.\nfour\nfive"]


def test_deeply_nested_pages(spark):
    pages = [("a", "<div>" * 3000 + prose(i, 9)) for i in range(6)]
    assert page_texts(spark, pages) == [prose(i, 9) for i in range(6)]


def test_tree_matching_pairs_as_many_nodes_as_possible():
    def size(a, b) -> int:
        """Nodes that can be paired in two trees of equal labels, by trying every choice."""
        def below(left, right) -> int:
            if not left or not right:
                return 0
            both = size(left[0], right[0]) + below(left[1:], right[1:]) if left[0][0] == right[0][0] else 0
            return max(both, below(left[1:], right), below(left, right[1:]))
        return 1 + below(a[1], b[1])

    def flat(tree) -> str:
        rows, todo = ["-1 "], [(0, x) for x in tree[1]]
        for parent, (label, children) in todo:
            rows.append(f"{parent} {label}")
            todo += [(len(rows) - 1, x) for x in children]
        return "\n".join(rows)

    def grow(pick: random.Random, depth: int):
        return pick.choice("ab"), [grow(pick, depth - 1) for _ in range(pick.randint(0, 3) if depth else 0)]

    for seed in range(200):
        pick = random.Random(seed)
        left, right = ("", grow(pick, 3)[1]), ("", grow(pick, 3)[1])
        pairs = html_extract.match_trees(flat(left), flat(right))
        assert len(pairs) == len(set(pairs.values())) == size(left, right)


def test_names_drop_whole_tokens_and_never_the_page(spark):
    assert page_texts(spark, [
        ("a", "<body class='has-sidebar'><article class='no-comments sidebar'><h1 class='article-header'>Head</h1><p>one</p>"
              "<div class='big ad'>buy</div></article></body>")]) == ["Head\none"]


def test_short_questions_and_names_that_start_sentences_are_leaks(spark):
    story = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have now?"
    benchmark = spark.createDataFrame([(1, "What is 12 times 15?"), (2, story), (3, "12 34 56")], "item_id long, text string")
    changed = story.replace("Tom", "Anna").replace("3", "5").replace("4", "9")
    texts = [f"{prose(1, 20)}. What is 12 times 15? {prose(2, 20)}", f"{prose(3, 20)}. {changed}", changed.replace("Anna", "Eve", 1),
             f"{prose(4, 60)} 1 2 3", f"{prose(5, 20)}. {changed.replace('9', '5')}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()) == [(0, 1), (1, 2), (4, 2)]


def test_leaks_in_long_documents_need_little_memory(spark):
    """A question found at thousands of places, and one that begins near the end of the words worked on at once."""
    question = "how many apples does the old farmer sell when he opens his shop at noon"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{question}\n" * 3000), (2, "word " * 10 + question), (3, "word " * 250 + question)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: (r["matched_windows"], r["item_windows"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {1: (8, 8), 2: (8, 8), 3: (8, 8)}
