"""Per-document operations against plain re-computation, on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeledger.llm import adaptive_rules, ngram_filter, phrase_leaks, severity, token_lengths
from storeledger.llm.word_index import WordIndex
from storeledger.llm.words import SPACED, words_of

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: null, empty, blank, one very long, repeats, many scripts.
ODD = [None, "", " \n\t ", "one", "Ünï 東京 word", "a b c a b c a b c", "same same same same", "x\n\nx\nx y\n" * 3, "w " * 30_000]
SCHEMA = "doc_id long, text string, lang string, source string, key string, node int"


def table(spark, texts):
    """Documents with extra columns whose names operations use themselves."""
    rows = [(i, text, "en" if i % 2 else None, "s", "k", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_are_found_and_hashed_across_rows():
    texts = [*ODD, "Word", "word", "wo", "rd"]
    words = words_of(pa.array(texts), SPACED)
    expected = [WORDS.findall(text or "") for text in texts]
    assert list(words.counts) == [len(x) for x in expected]
    keys = {}
    for word, key in zip((w.lower() if w.isascii() else w for x in expected for w in x), words.key, strict=True):
        assert keys.setdefault(word, key) == key
    assert len(set(keys.values())) == len(keys)


def test_length_totals_match_direct_sums(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    histogram = token_lengths.length_histogram(table(spark, [*ODD, "one", "one"]), rank_file)
    lengths = [row.n_tokens for row in histogram.collect() for _ in range(row.n_docs)]
    assert len(lengths) == len(ODD) + 2 and max(lengths) >= 30_000
    for row in token_lengths.context_totals(histogram).collect():
        assert row.docs_over == sum(x > row.n_tokens for x in lengths)
        assert row.tokens_over == sum(x for x in lengths if x > row.n_tokens)
        assert row.tokens_kept == sum(min(x, row.n_tokens) for x in lengths)
        assert row.group_tokens == sum(lengths)
    assert token_lengths.context_totals(token_lengths.length_histogram(table(spark, []), rank_file)).count() == 0


def test_long_white_space_is_counted_like_short(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        encoding = token_lengths.encoding_of([line.split() for line in lines if line.strip()])
    long = " \n" * 600_000
    assert token_lengths.token_count(encoding, f"a{long}b") > token_lengths.token_count(encoding, "a b")
    monkeypatch.setattr(token_lengths, "LONG_SPACE", re.compile(token_lengths.LONG_SPACE.pattern.replace("10000", "2")))
    rng = np.random.default_rng(3)
    for _ in range(2000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "\u3000", "\x1c", "a", "'s", "7", "!", "é"], 12))
        assert token_lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))


def test_measures_match_direct_counts(spark):
    texts = [*ODD, "p q r s p q r", "# b $ c #\n# b $ c #", " ".join(f"w{i}" for i in range(60))]
    found = adaptive_rules.with_verdicts(adaptive_rules.text_measures(table(spark, texts)))
    rows = {row.doc_id: row for row in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j, x in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[x] > 1 for k in range(3)}
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row.kept == (not row.base_failed)
    assert adaptive_rules.with_verdicts(adaptive_rules.text_measures(table(spark, []))).count() == 0


def test_fences_follow_each_source(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"#wo{i}#" for i in range(60))
    rows = [(i, plain, "en", "prose", "", 0) for i in range(400)] + [(i, marked, "en", "code", "", 0) for i in range(400, 800)]
    rows.append((800, marked, "en", "prose", "", 0))
    found = adaptive_rules.with_verdicts(adaptive_rules.text_measures(spark.createDataFrame(rows, SCHEMA)))
    assert [row.doc_id for row in found.where("NOT kept").collect()] == [800]


def test_a_small_unusual_source_is_judged_alike_at_every_size(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"#wo{i}#" for i in range(60))
    broken = " ".join(f"#######{i}" for i in range(60))
    sizes = [1, 5, 40, 299, 300]
    rows = [(0, plain, "en", "prose", "", 0)] * 400
    rows += [(1, marked, "en", f"code {size}", "", 0) for size in sizes for _ in range(size)]
    rows += [(2, broken, "en", f"code {size}", "", 0) for size in sizes[1:]]
    found = adaptive_rules.with_verdicts(adaptive_rules.text_measures(spark.createDataFrame(rows, SCHEMA)))
    gone = found.where("NOT kept").select("doc_id", "source").collect()
    assert sorted(map(tuple, gone)) == sorted((2, f"code {size}") for size in sizes[1:])


def test_scores_use_exact_training_counts(spark, monkeypatch):
    texts = [*ODD, "the cat sat", "the cat ran", "The dog sat", "unseen words here"]
    docs = table(spark, texts)
    held_out = len(texts) - 1
    tokens = [[w.lower() if w.isascii() else w for w in WORDS.findall(text or "")] + [None] for text in texts]
    counts = Counter(w for i, x in enumerate(tokens) if i != held_out for w in x)
    total, kinds = sum(counts.values()), len(counts)
    for most in (2_000_000, 2):  # with most words in the travelling table, and with most in the join
        monkeypatch.setattr(ngram_filter, "MOST_WORDS", most)
        for row in ngram_filter.score_texts(docs, docs["doc_id"] != held_out).collect():
            own = tokens[row.doc_id]
            assert (row.n_tokens, row.train_tokens) == (len(own), total)
            assert row.n_known == sum(counts[w] > 0 for w in own)
            assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
            assert row.score < 0
    assert ngram_filter.score_texts(table(spark, []), F.lit(True)).count() == 0


def test_filter_never_forgets_and_rarely_invents():
    keys = ngram_filter.mix(np.arange(1, 20_001, dtype=np.uint64))
    counts = np.maximum(1, 20_000 // np.arange(1, 20_001))
    cells = ngram_filter._filled(keys, counts)
    starts = np.array([0, len(cells)])
    assert (ngram_filter._count_of(keys, cells, starts) >= 0.7 * counts).all()
    others = ngram_filter.mix(np.arange(10**6, 10**6 + 50_000, dtype=np.uint64))
    assert (ngram_filter._count_of(others, cells, starts) > 0).mean() < 0.06


def test_scores_do_not_depend_on_the_size_that_travels(spark, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [*ODD, *(" ".join(f"w{x}" for x in rng.integers(0, 3000, 80)) for _ in range(300))]
    docs = table(spark, texts)
    monkeypatch.setattr(ngram_filter, "SEGMENT_TEXT", 10_000)
    monkeypatch.setattr(ngram_filter, "PART_TEXT", 5_000)
    found = []
    for most in (128 << 20, 1000):
        monkeypatch.setattr(ngram_filter, "MOST_BYTES", most)
        rows = ngram_filter.score_texts(docs, docs["doc_id"] % 7 != 2).collect()
        found.append({row.doc_id: (row.score, row.base_score, row.n_known) for row in rows})
    assert len(found[0]) == len(texts) and found[1].keys() == found[0].keys()
    assert all(found[1][i] == pytest.approx(found[0][i]) for i in found[0])


def test_index_finds_every_phrase():
    rng = np.random.default_rng(1)
    for _ in range(60):
        words = np.append(rng.integers(0, 4, rng.integers(1, 80)), 0)
        sizes = rng.integers(1, 5, 12)
        phrases = rng.integers(1, 4, (12, 4)) * (np.arange(4) >= 4 - sizes[:, None])
        phrase, place = WordIndex(words, 3).search(phrases, sizes)
        expected = {
            (p, i)
            for p, size in enumerate(sizes)
            for i in range(len(words) - size + 1)
            if (words[i : i + size] == phrases[p, 4 - size :]).all()
        }
        assert set(zip(phrase.tolist(), place.tolist(), strict=True)) == expected and len(phrase) == len(expected)


def test_leaks_are_reported_and_cut(spark):
    passage = " ".join(f"Item{i}" for i in range(12))
    items = spark.createDataFrame([(1, passage), (2, "short one"), (3, None), (None, "no name"), (1, "again")], "item_id long, text string")
    texts = [*ODD, f"before, {passage.upper()}! after", "a SHORT\none b", "item0 item1", passage, "no name, short one"]
    phrases = phrase_leaks.item_phrases(items)
    rows = {row.doc_id: row for row in phrase_leaks.phrase_leaks(table(spark, texts), phrases).collect()}
    first = len(ODD)
    assert [(rows[i].n_hit, rows[i].items) for i in range(first, len(texts))] == [(12, ["1"]), (2, ["2"]), (0, []), (12, ["1"]), (4, ["2"])]
    assert all(rows[i].n_hit == 0 and rows[i].spans == [] for i in range(first))
    left = {row.doc_id: row.text for row in phrase_leaks.without_leaks(table(spark, texts), phrases).collect()}
    assert left[first] == "before, ! after" and left[first + 1] == "a  b" and left[first + 2] == "item0 item1"
    assert first + 3 not in left and first + 4 not in left
    assert [left[i] for i in range(first)] == ODD
    nothing = phrase_leaks.item_phrases(items.limit(0))
    assert phrase_leaks.phrase_leaks(table(spark, texts), nothing).where("n_hit > 0").count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_severity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    # Made-up insults, each with endings that the fitted texts do not all show.
    insults = ["zorkel", "brimfo", "quaxil"]
    texts, toxic = [], []
    for i in range(900):
        words = [f"w{x}" for x in rng.integers(0, 400, 40)]
        if i % 3 == 0:
            for _ in range(4):
                words[rng.integers(0, 40)] = insults[rng.integers(0, 3)] + "abcdefgh"[rng.integers(0, 8)]
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(600)] + [(0, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = severity.fit_severity(docs, labels)
    rows = {row.doc_id: row for row in severity.grade_severity(docs, model).collect()}
    assert len(rows) == len(texts) + len(ODD)
    assert np.mean([rows[i].abusive == bool(toxic[i]) for i in range(600, 900)]) > 0.97
    assert all(row.p_heavy <= row.p_abusive and 0 <= row.severity <= 2 for row in rows.values())
    assert not any(rows[i].abusive for i in range(900, len(rows)))
    kept = {row.doc_id for row in severity.without_abuse(docs, model).collect()}
    assert kept == {i for i, row in rows.items() if not row.abusive}
    unfitted = severity.fit_severity(docs, labels.limit(0))
    assert severity.without_abuse(docs, unfitted).count() == docs.count()
