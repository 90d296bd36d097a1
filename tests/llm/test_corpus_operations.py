"""Each corpus operation against a plain statement of its rule, on small rows made up here."""

from __future__ import annotations

import hashlib
import html
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendlens.llm import (decontaminate, html_text, language, line_dedup, mixing, near_duplicates, passages, quality,
                           url_filter)

DOCS = "doc_id long, text string, lang string, source string, row string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def corpus() -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages and lines, runs of one word and odd rows."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(300))]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, texts = prose(35), []
    for _ in range(40):
        text = prose(rng.randint(1, 150))
        texts.append(" ".join(text))
        if rng.random() < 0.4:
            near = list(text)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\t".join(near))
        if rng.random() < 0.4:
            at = rng.randrange(len(text))
            texts.append(" ".join(text[:at] + passage + text[at:]))
    texts += [None, "", " \n ", "one", "ONE", "a b c", "A b  c", "word " * 70, "word " * 25 + "x", texts[0], texts[0],
              "é" * 9000, " ".join(prose(6000)), "*** ### 123", "Shared Line\n" + texts[1], *([" shared line \r\nown %d" % i for i in range(11)])]
    rows = [(i, t, "xx", f"s{i % 4}", "extra") for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[3], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5).persist()


@pytest.fixture(scope="module")
def unique(docs):
    """One row per document id, as the plain statements expect."""
    return docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).persist()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def plain(unique) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in unique.orderBy("doc_id").collect()}


def test_repeated_passages(unique):
    found, seen = by_id(passages.remove_repeated_passages(unique)), set()
    for i, text in plain(unique).items():
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), sum(gone))
        assert found[i]["text"] == " ".join(x for x, g in zip(w, gone, strict=True) if not g)
    with pytest.raises(ValueError):
        passages.remove_repeated_passages(unique, window=5)


def test_texts_of_one_id_lose_only_their_own_repeats(spark):
    shared, own, other, last = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, shared), (5, own), (5, f"{other} {shared}"), (5, own), (5, None), (6, own), (7, last), (None, own)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in found if r.doc_id not in (5, 6)) == [(0, own, 0), (1, shared, 0), (7, last, 0)]
    assert sorted((r.text, r.n_removed) for r in found if r.doc_id == 5 and r.text not in ("", own)) == [(other, 40)]
    # equal rows keep the same words, and a text found under two ids stays under one of them
    copies = [{r.text for r in found if r.doc_id == i and r.n_words == 40} for i in (5, 6)]
    assert sorted(copies, key=str) == sorted([{own}, {""}], key=str)


def test_near_duplicates(unique):
    found = by_id(near_duplicates.near_duplicate_groups(unique))
    sets = {}
    for i, text in plain(unique).items():
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and lowest[j] < lowest[i] and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i], changed = lowest[j], True
                    # links work both ways
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and lowest[j] > lowest[i] and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[j], changed = lowest[i], True
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(unique).count() == len(set(lowest.values()))


def test_repeated_ids_are_dropped_text_by_text(spark):
    """Id 2 has a copy of text 1 and a text of its own; id 3 has equal rows, and id 4 two near copies."""
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    rows = [(1, text["a"]), (2, text["a"]), (2, text["b"]), (3, text["c"]), (3, text["c"]), (4, text["d"]), (4, text["d"] + " end"), (5, ""), (None, text["a"])]
    for some in (rows, rows[:4]):
        kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(some, "doc_id long, text string")).collect()
        found = Counter((r["doc_id"], (r["text"] or " ")[:1]) for r in kept)
        assert found == Counter([(1, "a"), (2, "b"), (3, "c"), *([(4, "d"), (5, " "), (None, "a")] if some is rows else [])])


def test_similar_short_texts_always_meet():
    """Texts of 8 words and the same without the last, and texts of 11 words that differ in the last."""
    texts = []
    for i in range(20_000):
        words_of = [f"w{i}x{k}" for k in range(11)]
        texts += [" ".join(words_of[:8]), " ".join(words_of[:7])] if i % 2 else [" ".join(words_of), " ".join([*words_of[:10], "end"])]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts, "h": range(len(texts))})
    keys = near_duplicates._sign(batch).column("bands").to_pylist()
    assert all(set(a) & set(b) for a, b in zip(keys[::2], keys[1::2], strict=True))


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(100, 101)], "a long, b long")
    labels = {r["node"]: r["label"] for r in near_duplicates.connect(links).collect()}
    assert labels == {**{i: 0 for i in range(31)}, 100: 100, 101: 100}


def test_common_lines(unique):
    found, texts = by_id(line_dedup.drop_common_lines(unique)), plain(unique)

    def key(line: str) -> str:
        return line.strip("\t\n\x0b\x0c\r ").translate(LOWER)

    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    counts = Counter(k for ls in lines.values() for k in {key(x) for x in ls})
    assert counts["shared line"] == 12
    for i, ls in lines.items():
        kept = [x for x in ls if not key(x) or counts[key(x)] < 10]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["text"] or "") == (len(ls), len(ls) - len(kept), "\n".join(kept))


def test_repetition_measures(unique):
    found = by_id(quality.judge_quality(unique))
    for i, text in plain(unique).items():
        w, r = words(text), found[i]
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = (text or "").split("\n")
        repeated = sum(bool(words(x)) and x in lines[:k] for k, x in enumerate(lines))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
        assert not (r["base_failed"] and r["kept"])
    assert any(r["kept"] for r in found.values())


@pytest.mark.parametrize("block_chars", [60, 250_000])
def test_contamination(spark, unique, block_chars):
    texts = plain(unique)
    long = next(t for t in texts.values() if t and len(words(t)) > 60)
    items = [(1, " ".join(words(long)[5:30])), (2, "One!"), (3, "a-B"), (10, None), (4, "?!"), (None, "x"), (2, "word " * 14)]
    found = by_id(decontaminate.find_contamination(unique, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars))

    def split(text: str | None) -> list[str]:
        return [x for x in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if x]

    for i, text in texts.items():
        w, hit, ids = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for window in {tuple(p[k:k + 13]) for k in range(max(1, len(p) - 12))} if p else ():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        ids |= {str(item)} if item else set()
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (
            len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w))
    assert decontaminate.hit_texts("No: ONE, two!", [(1, 3)]) == ["ONE, two"]


def test_mix_reaches_targets(unique):
    mixed = mixing.mix_sources(unique, [5, 2, 1]).collect()
    texts = plain(unique)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r["size"] == len(words(texts[r["doc_id"]])) and r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = [target[s] / w for s, w in zip(sorted(sizes), [5, 2, 1, 5], strict=True) if target[s] < 2 * sizes[s] - 1e-6]
    assert free and max(free) == pytest.approx(min(free))
    for s in sizes:
        assert target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= max(r["size"] for r in mixed if r["source"] == s) / 2 + 1
    again = mixing.mix_sources(unique.repartition(3), [5, 2, 1])
    assert {(r["doc_id"], r["taken"]) for r in again.collect()} == {(r["doc_id"], r["taken"]) for r in mixed}
    assert mixing.repeated(again).count() == sum(r["copies"] for r in mixed)


def test_languages_held_out(spark):
    """Two families of two invented languages each; half of the texts are held out."""
    rng = random.Random(1)
    syllables = {"en": "the ing ed th er", "de": "sch ung ein er ß", "es": "ción os ado la ñ", "fr": "eaux ment é la ou"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(syllables[lang].split(), k=rng.randint(1, 3))) for _ in range(40))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 30)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "en"), (902, "ab", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter("doc_id < 60 or doc_id >= 900"), max_rows=100)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    found = by_id(language.identify_languages(table, model))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[60:])
    assert [found[i]["lang_pred"] for i in (900, 901)] == ["und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = language.fit_languages(table.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(table, empty).collect()} == {"und"}


def test_copies_take_no_place_in_the_language_sample(spark):
    rows = [(f"text number {i}", lang) for lang in ("en", "de") for i in range(20) for _ in range(30)]
    sample = language.training_sample(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    assert Counter(r["lang"] for r in sample) == {"en": 10, "de": 10}
    assert len({(r["lang"], r["text"]) for r in sample}) == 20


def test_texts_in_other_languages_are_dropped(spark):
    """Made-up prose in two languages to learn, and texts in languages and a script that are not among them."""
    rng = random.Random(2)
    vocabulary = {"en": "the house was not on that old road and they had never seen what it looked like before".split(),
                  "es": "la casa no estaba en el camino viejo y ellos nunca habían visto cómo era antes de eso".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=40)), lang) for i, lang in enumerate(["en", "es"] * 30)]
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."]
    docs = spark.createDataFrame([*rows, *((100 + i, text, None) for i, text in enumerate(foreign))], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))


def test_url_rules(spark):
    urls = ["https://Sub.Example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2", "http://example.org", "http://notexample.org/es/",
            "http://a.com/fr/", "http://a.com/de/x#y", "http://a.net/best-CASINO/", "http://a.net/casinos", "no url", None, "", "x://org/", "http://a.net/?casino"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, verdict string")
    rules = [*url_filter.EXAMPLE_RULES, url_filter.word_rule("casino")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert list(dict(sorted(found.items())).values()) == [
        ("sub.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("example.org", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow"),
        ("a.com", "/fr/", "com/fr/", "allow"), ("a.com", "/de/x", "com/de/", "block"), ("a.net", "/best-CASINO/", None, "block"),
        ("a.net", "/casinos", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("org", "/", "org/", "allow"), ("a.net", "/", None, "allow"), ("sub.example.org", "/es/1", "example.org/es/", "block")]


def test_page_text(spark):
    """Pages of one made-up host with an unmarked slogan, which only its template shows."""
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='top'>Our slogan</div><div class='main'><h1>Title {0}</h1>"
            "<p>First &amp; <b>bold\n {0}<br><p>Second&nbsp;{0}</div><div class='comments'>reader {0}</div><script>x('<p>')</script><footer>f</footer></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)]
    odd = [(100, None, None), (101, "http://h.example/x", ""), (102, "http://one.example/", "plain <p>text</p><aside>no</aside>"),
           (103, "http://one.example/", "<article><p>in</article><p>out"), (104, "http://h.example/y", "<p>" * 30 + "deep" + "<li>" * 30)]
    pages = spark.createDataFrame([*rows, *odd], "page_id int, url string, html string")
    found = {r["page_id"]: r for r in html_text.extract_text(pages).collect()}
    for i in range(12):
        assert found[i]["text"] == html.unescape(f"Title {i}\nFirst & bold {i}\nSecond {i}")
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert [found[i]["text"] for i in range(100, 105)] == ["", "", "plain\ntext", "in", "deep"]


def test_tree_matching_counts_the_largest_ordered_match():
    a = ["body", [["p", []], ["div", [["ul", []], ["p", []]]], ["p", []]]]
    b = ["body", [["div", [["p", []]]], ["h1", []], ["p", []]]]
    assert html_text.match(a, b) == (4, [(1, 0), (2, 2)])


OPERATIONS = {
    "passages": lambda d: passages.remove_repeated_passages(d),
    "lines": lambda d: line_dedup.drop_common_lines(d),
    "quality": lambda d: quality.judge_quality(d),
    "mix": lambda d: mixing.mix_sources(d, [2, 1]),
    "near": lambda d: near_duplicates.drop_near_duplicates(d),
    "language": lambda d: language.identify_languages(d, language.fit_languages(d)),
    "benchmark": lambda d: decontaminate.find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(3)),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_odd_and_empty_tables(docs, name):
    """Null ids, repeated rows and a column called ``row`` pass through; so does a table without rows."""
    result = OPERATIONS[name](docs)
    assert result.columns[:5] == docs.columns
    rows = result.collect()
    assert len(rows) == docs.count() or name == "near"
    assert sum(r["doc_id"] is None for r in rows) == 2
    assert Counter(r["row"] for r in rows)[None] == 2
    assert OPERATIONS[name](docs.limit(0)).count() == 0


def test_digest_of_nothing(spark):
    empty = spark.createDataFrame([(None,)], "text string").select(line_dedup.sha256_of(F.col("text"))).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()
