"""Operations that look across rows: copies, shards, mixing, pages and their archive."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest

from storeledger.llm import capture_archive, domain_mix, jobs, near_copies, page_text
from storeledger.llm.byte_shards import byte_shards
from storeledger.llm.link_groups import linked_groups

SCHEMA = "doc_id long, text string, key string, node int, shard string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, text, "k", 1, "old") for i, text in enumerate(texts)], SCHEMA)


def test_groups_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    random.Random(3).shuffle(links)
    found = linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    roots = {row.node: row.root for row in found}
    assert roots == {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(101, 160), 100), 201: 200, 202: 200}
    assert linked_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(7)
    long = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(12)]
    texts = [" ".join(words) for words in long]
    expected = list(range(12))
    for i in range(6):  # one word changed in each near copy, and one exact copy
        for _ in range(5):
            changed = list(long[i])
            changed[rng.randrange(200)] = "other"
            texts.append(" ".join(changed))
            expected.append(i)
        texts.append(" ".join(long[i]))
        expected.append(i)
    half = long[7][:100] + long[8][:100]  # half alike to two texts: no copy of either
    texts += [" ".join(half), None, "", None, "tiny text", "tiny text"]
    expected += [len(expected), *range(len(expected) + 1, len(expected) + 5), len(expected) + 4]
    found = {row.doc_id: row for row in near_copies.near_copy_classes(docs_of(spark, texts)).collect()}
    assert [found[i].class_id for i in range(len(texts))] == expected
    kept = near_copies.without_copies(docs_of(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected))
    twice = docs_of(spark, texts[:3]).unionByName(docs_of(spark, texts[:3]))
    assert near_copies.without_copies(twice).count() == 3
    assert near_copies.without_copies(docs_of(spark, [])).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    texts = ["same text"] * 700 + ["x" * rng.randrange(100) for _ in range(1400)] + [None]
    rows = docs_of(spark, texts).selectExpr("*", "octet_length(text) AS size")
    found = byte_shards(rows, 7, "size", ("text", "doc_id")).toPandas()
    assert len(found) == len(texts) and found.doc_id.is_unique
    sizes = found.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 300
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert byte_shards(rows.limit(0), 7, "size", ("text", "doc_id")).count() == 0
    assert byte_shards(rows.where("text IS NULL"), 7, "size", ("text", "doc_id")).count() == 1


def test_whole_documents_are_put_into_shards(spark, scratch, monkeypatch):
    docs_of(spark, ["one", "two", None]).write.parquet(f"{scratch}/documents.parquet")
    dealt = []
    monkeypatch.setattr(jobs, "byte_shards", lambda rows, *more: dealt.append(rows.columns) or byte_shards(rows, *more))
    found = {row.doc_id: (row["size"], row.text_crc32) for row in jobs.document_shards(spark, scratch).collect()}
    assert found == {0: (11, zlib.crc32(b"one")), 1: (11, zlib.crc32(b"two")), 2: (8, 0)}
    assert {"doc_id", "text", "key", "node"} <= set(dealt[0])


def test_mix_reaches_its_weights(spark):
    texts = ["plain words here " * 9] * 300 + ["loud!! words!! here!! " * 9] * 100 + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, "plain" if i < 300 else "loud") for i in range(0, 400, 2)] + [(1, None)], "doc_id long, domain string")
    domain_mix.shared_dir(spark)
    rows = domain_mix.measured(docs).checkpoint()
    mix = domain_mix.fit_mix(rows, labels, {"plain": 0.9, "loud": 0.1}, {"plain"})
    found = domain_mix.with_rates(rows, mix).toPandas()
    assert (found.rate >= 0).all()
    wanted = dict(zip([row["domain"] for row in mix.domains], range(2), strict=True))
    tokens = [(found.rate * found.tokens * found.membership.str[wanted[name]]).sum() for name in ("plain", "loud")]
    assert tokens[0] / sum(tokens) == pytest.approx(0.9, abs=0.01)
    mixed = domain_mix.mixed(docs, mix).toPandas()
    assert set(range(300)) <= set(mixed.doc_id) and 15 <= (mixed.doc_id.between(300, 399)).sum() <= 55
    unlabelled = domain_mix.fit_mix(rows, labels.limit(0), {"plain": 1.0}, set())
    assert domain_mix.mixed(docs, unlabelled).count() == len(texts)
    assert domain_mix.mixed(docs.limit(0), mix).count() == 0


def test_mix_keeps_every_text_of_a_whole_domain(spark):
    rng = random.Random(9)
    marks = [rng.randrange(0, 7) for _ in range(600)] + [rng.randrange(4, 16) for _ in range(200)]
    docs = docs_of(spark, ["plain words here " * 9 + "so!! " * n for n in marks])
    labels = spark.createDataFrame([(i, "plain" if i < 600 else "loud") for i in range(800)], "doc_id long, domain string")
    domain_mix.shared_dir(spark)
    rows = domain_mix.measured(docs).checkpoint()
    mix = domain_mix.fit_mix(rows, labels, {"plain": 0.85, "loud": 0.15}, {"plain"})
    found = domain_mix.with_rates(rows, mix).toPandas()
    plain = found.membership.str[[row["domain"] for row in mix.domains].index("plain")]
    assert ((plain > 0.5) & (plain < 0.99)).any() and (found.rate[plain >= 0.5] >= 1).all()
    assert (found.rate * found.tokens * plain).sum() / (found.rate * found.tokens).sum() == pytest.approx(0.85, abs=0.01)
    assert set(found.doc_id[plain >= 0.5]) <= {row.doc_id for row in domain_mix.mixed(docs, mix).collect()}


def test_equal_rows_without_a_key_have_chances_of_their_own(spark):
    texts = ["plain words here " * 9] * 300 + ["loud!! words!! here!! " * 9] * 300
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, "plain" if i < 300 else "loud") for i in range(600)], "doc_id long, domain string")
    domain_mix.shared_dir(spark)
    rows = domain_mix.measured(docs).checkpoint()
    mix = domain_mix.fit_mix(rows, labels, {"plain": 0.7, "loud": 0.3}, {"plain"})
    rate = domain_mix.with_rates(rows, mix).where("doc_id = 599").first().rate
    unnamed = docs.where("doc_id >= 300").selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert 0.2 < rate < 0.8 and domain_mix.mixed(unnamed, mix).count() == pytest.approx(300 * rate, abs=40)


def longest_common(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        found = sorted(page_text.shared_lines(a, b))
        rest = iter(b)
        assert len(found) == longest_common(a, b) and all(a[i] in rest for i in found)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header>Site</header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One<br>two <b>three</b>&nbsp;four<p>5 &lt; 6<aside>See also</aside>
<form>Mail <input></form><script>var a = "</p>";</script><p hidden>gone</p><p title="a > b">last</p></article>
<section id="comments"><article><p>First!</p></article></section><footer>&copy; us</footer>"""


def test_article_text_without_page_furniture():
    assert page_text._main_text(*page_text.page_lines(PAGE), None) == "A & B\nOne two three four\n5 < 6\nlast"
    assert page_text.page_lines("") == ([], [])


def test_pages_without_markup_lose_what_neighbours_share(spark):
    pages = [(i, f"http://a.example/p/{i}", f"<div>Menu line</div><div>Story {i}</div><div>All rights</div>") for i in range(3)]
    pages += [(10, "http://b.example/x", "<div>Menu line</div><div>Alone</div>"), (11, None, None), (12, "http://[", ""), (13, None, "a\tb")]
    found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        texts = {row.page_id: row.text for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert texts == {0: "Story 0", 1: "Story 1", 2: "Story 2", 10: "Menu line\nAlone", 11: "", 12: "", 13: "a b"}


def test_repeated_pages_without_markup_keep_their_text(spark):
    story = "".join(f"<p>Sentence {i} of a story that was captured more than once.</p>" for i in range(20))
    menu, other = "<div>Menu line</div>", "<p>Quite another story stands here.</p>"
    pages = [(0, "http://a.example/p/1", menu + story), (1, "http://a.example/p/1", menu + story)]
    pages += [(2, "http://a.example/p/1-print", menu + story + "<p>Printed</p>"), (3, "http://a.example/p/2", menu + other)]
    pages += [(4, "http://b.example/", f"<main>{story}</main>"), (5, "http://b.example/", f"<main>{story}</main>")]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
        texts = {row.page_id: row.text for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    lines = "\n".join(f"Sentence {i} of a story that was captured more than once." for i in range(20))
    assert texts == {0: lines, 1: lines, 2: lines + "\nPrinted", 3: "Quite another story stands here.", 4: lines, 5: lines}


def test_archive_round_trip(spark):
    # Made-up pages: equal payloads, one that imitates record ends, nulls, a broken URL.
    pages = [(1, "http://x.example/a", "same"), (5, "http://x.example/b", "same"), (3, None, "same"), (7, "http://[", "WARC/1.1\r\n\r\nö\r\n\r\n")]
    pages += [(8, "http://y.example/\nz", None), (9, "http://y.example/", ""), (None, "http://n.example/", "unnamed")]
    archive = capture_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {row.page_id: row for row in capture_archive.read_archive(archive).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        original = {1: 5, 3: 5, 8: 9}.get(page_id)
        assert (row.record_type, row.refers_to) == (("revisit", original) if original else ("response", None))
        assert original or row.payload == (html or "")
    urls = spark.createDataFrame([("http://x.example/b",), ("http://none.example/",), ("http://x.example/b",), (None,)], "url string")
    assert sorted(row.page_id for row in capture_archive.find_captures(archive, urls).collect()) == [3, 5]
    empty = capture_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert capture_archive.read_archive(empty).count() == capture_archive.find_captures(empty, urls).count() == 0


def test_captures_are_found_across_blocks(spark, monkeypatch):
    # Made-up pages; a third of them share one URL, which then fills several blocks.
    monkeypatch.setattr(capture_archive, "BLOCK_ENTRIES", 7)
    urls = [f"http://h{i % 5}.example/{i // 2}" if i % 3 else "http://hot.example/" for i in range(300)]
    pages = spark.createDataFrame([(i, url, f"page {i}" * (5000 if i == 9 else 1), "x") for i, url in enumerate(urls)], "page_id long, url string, html string, file string")
    archive = capture_archive.write_archive(pages)
    for most in (1 << 20, 500):
        monkeypatch.setattr(capture_archive, "DIRECTORY_BYTES", most)
        for wanted in (set(urls), set(urls[:40:3]), set(urls[1:90:4])):
            asked = spark.createDataFrame([(url,) for url in [*wanted, "http://h1.example/none"]], "url string")
            found = sorted((row.page_id, row.url) for row in capture_archive.find_captures(archive, asked).collect())
            assert found == [(i, url) for i, url in enumerate(urls) if url in wanted]


def test_near_copies_are_found_among_many_texts_with_one_long_passage(spark):
    passage = " ".join(f"shared{n}" for n in range(60))
    rows = []
    for n in range(80):
        own = " ".join(f"own{n}x{k}" for k in range(40))
        rows += [(2 * n, f"{passage} {own}"), (2 * n + 1, f"{passage} {own} end{n}")]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == {n: n - n % 2 for n in range(160)}


def test_near_copies_around_a_common_passage(spark):
    """Every two similar texts end in one class, also where many others share a passage with them."""
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    texts = [passage + [f"w{rng.randrange(10**6)}" for _ in range(40)] for _ in range(60)]
    for i in range(0, 60, 6):  # a near copy of every sixth text
        changed = list(texts[i])
        changed[70] = changed[90] = "other"
        texts.append(changed)
    found = near_copies.near_copy_classes(docs_of(spark, [" ".join(words) for words in texts])).collect()
    classes = {row.doc_id: row.class_id for row in found}

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(words) for words in texts]
    for i, one in enumerate(sets):
        for j in range(i):
            alike = len(one & sets[j]) / len(one | sets[j])
            if not 0.7 < alike < 0.9:  # rare words weigh more, so the plain share is only near the measure
                assert (classes[i] == classes[j]) == (alike >= 0.9), (i, j, alike)
