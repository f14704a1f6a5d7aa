"""Corpus operators on small invented texts: brute-force answers, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from storeline.llm import (exact, html, language, license_texts, licenses, mixing, outliers, packing, paragraphs, quality,
                           simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, epoch long, n_tokens long, component string"
SPACE = "[\x20\x09-\x0D]+"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", 2, 3, "y") for r in rows], SCHEMA)


def _texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(400)]
    base = [" ".join(pick.choices(words, k=120)) for _ in range(12)]
    near = [b.replace(b.split()[60], "changed") for b in base[:6]]
    return base + near + base[:3] + [base[0].replace(" ", "\n", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and near copies, and odd rows: null, empty, blank, short, repeated and without an id."""
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}") for i, t in enumerate(_texts())]
    rows += [(100, None, None, None), (101, "", "en", None), (102, " \n\t ", None, "s1"), (103, "one", "en", "s1"),
             (104, "x" * 300_000 + " é ß \U0001f600", "en", "s1"), (103, "one", "en", "s1"), (None, "no id", "en", "s1")]
    return _docs(spark, rows).repartition(3, "text").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return _docs(spark, [])


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        if r.doc_id is not None:
            groups[re.sub(SPACE, "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = Counter((i, min(g)[1], len(g), at == 0, hashlib.sha256(t.encode()).hexdigest())
                   for t, g in groups.items() for at, (_, i) in enumerate(sorted(g)))
    got = exact.exact_duplicates(docs)
    assert Counter(tuple(r) for r in got.collect() if r.doc_id is not None) == want and got.count() == docs.count()
    assert exact.exact_duplicates(empty).count() == 0
    kept = exact.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*{w[1] for w in want}, None])


@pytest.mark.parametrize("stage", [exact.keep_one_copy, simhash.keep_one_of_each_group])
def test_copies_take_no_other_text_along(spark, stage):
    clean = "a clean text of its own that nobody else in this table ever wrote down"
    rows = [(1, "aaa", "en", "s"), (2, "aaa", "en", "s"), (2, clean, "en", "s"), (3, clean, "en", "s"), (3, clean, "en", "s"),
            (None, clean, "en", "s"), (None, "quite another text without an id but with words", "en", "s"), (4, "b c d", "en", "s"),
            (4, "b c d", "en", "s")]
    kept = stage(_docs(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(rows[i][:2] for i in (0, 2, 6, 7))


def test_filters_merge_across_partitions(spark):
    values = spark.range(2000).select((F.col("id") % 1500 - 700).alias("fingerprint")).repartition(7)
    assert {tuple(r) for r in exact.repeated_fingerprints(values, 6).collect()} == {(i - 700, 2) for i in range(500)}


def _plain_fingerprint(text):
    words = [w for w in re.split(SPACE, (text or "").translate({i: i + 32 for i in range(65, 91)})) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates(docs, empty):
    got = simhash.near_duplicates(docs).collect()
    assert all(r.fingerprint % (1 << 64) == _plain_fingerprint(t) for r in got
               for t in [next(d.text for d in docs.collect() if d.doc_id == r.doc_id)])
    assert len(got) == docs.count()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in got if r.doc_id is not None}
    reach = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            reach[i] = min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == reach
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each_group(docs).columns == docs.columns


def test_crowded_buckets_lose_no_link(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(63) for _ in range(20)}
    values |= {v ^ (1 << pick.randrange(60)) ^ (1 << pick.randrange(60)) for v in list(values)[:5] for _ in range(40)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for block in (7, 4096):
        label = {v: v for v in values}
        links = simhash.fingerprint_links(prints, block_items=block).collect()
        assert all((a ^ b).bit_count() <= 60 for a, b in links)
        for _ in range(12):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        want = {v: v for v in values}
        for _ in range(6):
            for v in values:
                want[v] = min(want[u] for u in values if (u ^ v).bit_count() <= 4)
        assert label == want


def test_packing_is_an_exact_round_trip(docs, empty):
    path = packing.tokenizer_file()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=256, window_docs=9).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, t in text.items():
        ids = plain.encode(t, add_special_tokens=False).ids + [1]
        copies = 2 if doc_id == 103 else 1
        joined = b"".join(bytes(p.ids) for p in sorted(by_doc[doc_id], key=lambda p: p.start))
        assert len(joined) == 4 * len(ids) * copies
        if copies == 1:
            assert np.frombuffer(joined, "<u4").tolist() == ids
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_words_encode_like_whole_texts():
    cache = packing.WordCache(packing.tokenizer_file(), limit=5)
    for text in ["ΑΣ. ΟΣ, don't I'LL <|endoftext|>a x_y 12ab, ... \x1c z", "Café café!", "", "a\n\tb"] * 2:
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == cache._encode(text).tolist()


def test_words_of_many_scripts_encode_like_the_tokenizer():
    cache = packing.WordCache(packing.tokenizer_file())
    pick = random.Random(12)
    letters = "aZéÉßŞİIıñœŒΑΣσςДжЯעبتहि가힣日本ǅﬁᏣ"
    words = ["".join(pick.choices(letters, k=pick.randint(1, 7))) + "".join(pick.choices(",.!?;'\"-()", k=pick.randint(0, 3)))
             for _ in range(4000)] + ["CUMHURİYETİ,", "SERGİ.", "İ"]
    for at in range(0, len(words), 50):
        text = " ".join(words[at:at + 50])
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == cache._encode(text).tolist()


def test_repeated_passages(spark, docs, empty):
    items = [(r.doc_id, n, frozenset(zip(*[line.lower().split()[i:] for i in range(5)])))
             for r in docs.collect() for n, line in enumerate((r.text or "").split("\n")) if len(line.split()) >= 50]
    label = {(i, n): (i, n) for i, n, _ in items}
    for _ in range(3):
        for a, m, x in items:
            for b, n, y in items:
                if len(x & y) >= 0.8 * len(x | y):
                    label[a, m] = label[b, n] = min(label[a, m], label[b, n])
    sizes = Counter(label.values())
    want = {(*k, v == k) for k, v in label.items() if sizes[v] > 1}
    got = paragraphs.repeated_paragraphs(docs)
    assert {(r.doc_id, r.paragraph, r.kept) for r in got.collect()} == want and want
    assert paragraphs.repeated_paragraphs(empty).count() == 0


def test_passages_inside_longer_lines_and_over_short_ones(spark):
    pick = random.Random(8)

    def prose(n):
        return ["".join(pick.choices("abcdefghij", k=7)) for _ in range(n)]
    inside, broken, whole = prose(50), prose(155), prose(80)
    texts = {1: " ".join(prose(300) + inside + prose(200)), 2: " ".join(prose(90) + inside + prose(400)),
             3: "\n".join(" ".join(broken[i:i + 14]) for i in range(0, 155, 14)), 4: "short\n" + "\n".join(broken),
             5: " ".join(prose(100) + whole + prose(100)), 6: " ".join(whole), 7: " ".join(whole),
             8: " ".join(prose(60) + inside[:49] + prose(60))}
    got = paragraphs.repeated_paragraphs(_docs(spark, [(i, t, "en", "s") for i, t in texts.items()])).collect()
    found = {(r.doc_id, r.kept): texts[r.doc_id][r.start:r.start + r.n_chars].split() for r in got}
    assert found == {(1, True): inside, (2, False): inside, (3, True): broken, (4, False): broken,
                     (5, False): whole, (6, True): whole, (7, False): whole}
    assert len(got) == 7 and len({r.component_id for r in got}) == 3


def test_text_counts():
    text = "a b c a b c\n x | y\n x | y\n\n \n" + "q " * 3 + "&&"
    assert outliers.text_counts(text) == (16, 17, 4, 1, 12)
    assert outliers.text_counts(None) == (0, 0, 0, 0, 0)


def test_outliers_are_rejected_and_clean_rows_kept(spark, empty):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(3000)]
    clean = [(i, " ".join(pick.choices(words, k=pick.randint(80, 400))), "en", "s") for i in range(300)]
    bad = [(1000 + i, " ".join(w + "&&&" for w in pick.choices(words, k=200)), "en", "s") for i in range(20)]
    got = outliers.judge_documents(_docs(spark, [*clean, *bad, (2000, None, None, None), (2001, "few", "en", "s")]))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert kept == set(range(300)) and got.count() == 322
    assert outliers.judge_documents(empty).count() == 0


def test_one_odd_trait_is_enough_to_reject(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(3000)]
    clean = [(i, " ".join(pick.choices(words, k=pick.randint(80, 400))), "en", "s") for i in range(300)]
    phrase = pick.choices(words, k=7)
    repeats = " ".join(pick.choices(words, k=102) + phrase * 14)
    symbols = " ".join(w + "&" * (i % 100 < 36) for i, w in enumerate(pick.choices(words, k=200)))
    got = outliers.judge_documents(_docs(spark, [*clean, (1000, repeats, "en", "s"), (1001, symbols, "en", "s")]))
    assert {r.doc_id for r in got.where("NOT kept AND NOT base_failed").collect()} == {1000, 1001}


def test_small_pools_lose_no_document(spark):
    pick = random.Random(4)

    def prose(n, letters):
        return ["".join(pick.choices("abcdefghijklmnop", k=letters[i % len(letters)])) for i in range(n)]
    window = prose(3, [5])
    other = prose(193, [5])
    texts = [" ".join(prose(600, [5, 6])), " ".join([*window, *other[:90], "%", *window, *other[90:]])]
    got = outliers.judge_documents(_docs(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id for r in got if r.distance is not None and r.kept is not None} == {0, 1}


def test_languages(spark, docs, empty):
    en, de = "the house and the garden are there with them ", "das haus und der garten sind dort bei ihnen "
    rows = [(i, (en if i % 2 else de) * (1 + i % 4), "en" if i % 2 else "de", "s") for i in range(40)]
    got = {r.doc_id: r for r in language.identify_documents(
        _docs(spark, [*rows, (50, None, "en", "s"), (51, "123 !", None, "s"), (None, en, None, None)])).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "de") for i in range(40))
    assert got[50].lang_pred == got[51].lang_pred == "und" and got[None].lang_pred == "en"
    assert {r.held_out for r in got.values()} == {True, False}
    assert language.identify_documents(empty).count() == 0


def test_licenses(spark, docs, empty):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and " \
             "associated documentation files (the Software), to deal in the Software without restriction"
    rows = [(1, "Under the MIT License. under the-mit license", None, None), (2, "CC BY-NC 4.0", None, None),
            (3, "under the mit no license apache license", None, None), (4, "so: " + notice, None, None),
            (5, None, None, None), (6, "Apache License, Version 2.0", None, None)]
    got = {r.doc_id: tuple(r)[1:-1] for r in licenses.scan_licenses(_docs(spark, rows)).collect()}
    assert got == {1: (8, 2, 0, 4, "mit", "mit"), 2: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), 3: (7, 0, None, None, "", ""),
                   4: (31, 0, None, None, "", "mit"), 5: (0, 0, None, None, "", ""), 6: (5, 1, 0, 0, "apache-2", "apache-2")}
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0


def _phrase_starts(text, phrase):
    words, wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]


def test_license_phrases_like_a_search_at_every_word(spark):
    pick = random.Random(8)
    pool = "under the mit license apache version 2 cc by nc é - ,".split()
    texts = [" ".join(pick.choices(pool, k=300)) + " Under the MIT license" * (i % 3) for i in range(40)]
    want = {}
    for i, text in enumerate(texts):
        found = [(at, label) for label, phrase in licenses.PHRASES for at in _phrase_starts(text, phrase)]
        want[i] = (len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                   ",".join(sorted({label for _, label in found})))
    got = licenses.scan_licenses(_docs(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    assert want == {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels) for r in got.collect()}


def test_whole_licenses_are_verified_as_spans(spark):
    texts = {label: text for label, text in license_texts.FULL_TEXTS}
    isc = texts["isc"].split()
    changed = [w for i, w in enumerate(isc) if i % 40 != 7]
    # The same groups of three words in another order are no licence.
    mixed = [" ".join(isc[i:i + 3]) for i in range(len(isc) - 3)]
    random.Random(2).shuffle(mixed)
    rows = [("isc", "Copyright me. " + texts["isc"] + " Code follows."), ("isc", " ".join(changed)), ("zlib", texts["zlib"]),
            ("bsd", texts["bsd"]), ("mit", texts["mit"]), ("", " ".join(mixed)), ("", " ".join(isc[:60])),
            ("isc,mit", texts["mit"] + " and " + texts["isc"])]
    got = licenses.scan_licenses(_docs(spark, [(i, t, None, None) for i, (_, t) in enumerate(rows)])).collect()
    assert {r.doc_id: r.labels for r in got} == {i: labels for i, (labels, _) in enumerate(rows)}
    assert {r.doc_id: r.score for r in got}[0] == 1.0


def test_page_text(spark):
    page = "<html><head><title>No</title></head><nav><a href='/'>Home</a></nav><div class='ad'>Buy this now</div><article>" \
           "<h1>A &amp; B</h1><p>First <b>bold\n text.<br><p>It&#39;s 1 &lt; 2</p><script>var t='</p>';</script>" \
           "<div class='comments'>Nice</div></article><footer>&copy; me</footer>"
    got = {r.page_id: (r.text, r.n_chars) for r in html.extract_pages(spark.createDataFrame(
        [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article><p>cut &am")],
        "page_id long, url string, html string")).collect()}
    assert got == {1: ("A & B First bold text. It's 1 < 2", 33), 2: ("", 0), 3: ("", 0), 4: ("cut &am", 7)}


def test_names_of_parts():
    tree = html.trained_tree()
    prose = "The ferry leaves the harbour every morning at eight and comes back before it gets dark."
    article = f"<h1><a href='/x'>Ferry</a></h1><p>{prose}</p><ul><li><a href='/a'>Timetable</a></li></ul>"
    whole = f"Ferry {prose} Timetable"
    for page in (f"<body class='single no-sidebar'><article>{article}</article>", f"<main class='has-menu'>{article}</main>",
                 f"<html class='nav'><article><div class='social-science'>{article}</div></article>",
                 f"<article>{article}<div class='post-comments'>I like it.</div></article>",
                 f"<div id='cookieNotice'>{prose}</div><article><header class='entry-header'></header>{article}</article>",
                 f"<header>{prose}</header><article>{article}</article><div class='sidebar left'><p>{prose}</p></div>"):
        assert html.main_text(page, tree) == whole


def _columns_of(tree):
    return {tree[0]} | _columns_of(tree[2]) | _columns_of(tree[3]) if isinstance(tree, tuple) else set()


def test_neighbours_decide_about_short_blocks():
    assert _columns_of(html.trained_tree()) & {2, 3, 4, 5}
    right = total = 0
    for left_out in html.EXAMPLE_PAGES:
        rows, labels = zip(*[html.labelled_blocks(p) for p in html.EXAMPLE_PAGES if p is not left_out])
        tree = html.grow_tree(np.vstack(rows), np.concatenate(labels))
        features, truth = html.labelled_blocks(left_out)
        right, total = right + ((html.tree_shares(tree, features) > 0.5) == truth).sum(), total + len(truth)
    assert right >= 0.88 * total, (right, total)


def test_pages_with_many_open_tags_take_linear_time():
    started = time.process_time()
    page = "<div>" * 100_000 + "<article>text" + "</section>" * 100_000
    assert html.text_blocks(page) == [("text", 1, 0.0, 1, 0)]
    assert time.process_time() - started < 10


def test_odd_pages(spark):
    rows = [(1, "u", "<article><p>" + "word " * 200_000 + "</article>", 5), (2, "u", "<p>" * 50_000 + "end", 5),
            (3, "u", "<article>a</article>", 5), (3, "u", "<article>a</article>", 5), (None, None, "<article>b", 5)]
    schema = "page_id long, url string, html string, n_chars long"
    got = Counter((r.page_id, r.n_chars) for r in html.extract_pages(spark.createDataFrame(rows, schema)).collect())
    assert got[1, 999_999] == 1 and got[3, 1] == 2 and got[None, 1] == 1 and got.total() == 5
    assert html.extract_pages(spark.createDataFrame([], schema)).count() == 0


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)],
                                   "domain string, source string, tokens long")
    got = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(
        leaves, ["domain", "source"], {"domain": {"a": 1.0, "b": 3.0}}, 400, 2).collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 80, ("b", "x"): 150, ("b", None): 150}
    short = mixing.leaf_budgets(leaves.where("domain = 'b' OR source = 'x'"), ["domain", "source"], {}, 400, 1)
    assert {(r.domain, r.source): r.budget for r in short.collect()} == {("a", "x"): 10, ("b", "x"): 195, ("b", None): 195}


def test_mix_fills_the_leaves(spark, docs, empty):
    rows = [(i, "w" * 40, "en" if i < 900 else "de", "s") for i in range(1000)]
    mixed = mixing.mix(_docs(spark, rows).select("doc_id", "text", "lang"), ["lang"], {}, 4000, 2).collect()
    taken = Counter((r.lang, r.epoch) for r in mixed)
    assert taken == {("en", 0): 200, ("de", 0): 100, ("de", 1): 100}
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns and out.count() > 0 and mixing.mix_documents(empty).count() == 0


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality.quality_query(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in got) >= 0.93 * len(got)


def test_a_window_handed_on_in_parts_stays_gapless(spark):
    """One window with more pieces than are handed on at a time; texts made up for the test."""
    n = 2 * packing.BATCH_PIECES + 5
    docs = _docs(spark, [(i, "word " * (i % 7), "en", "s") for i in range(n)]).coalesce(1)
    by_sequence = defaultdict(list)
    pieces = packing.pack_documents(docs, packing.tokenizer_file(), capacity=64).collect()
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {p.doc_id for p in pieces} == set(range(n))
    for parts in by_sequence.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_pipeline_packs_every_text_once(spark, tmp_path):
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(500)]
    texts = [" ".join(pick.choices(words, k=90)) for _ in range(30)]
    rows = [*enumerate(texts), (0, texts[0]), (31, texts[1]), (2, texts[1]), (32, None), (33, "")]
    docs = _docs(spark, [(i, t, "en", "s") for i, t in rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    assert Counter(r.text for r in docs.collect() if r.text) == Counter(texts)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() >= 0


def test_quality_without_labels_or_texts(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int")
    constant = quality.learn_quality(docs, none)
    scores = {r.score for r in quality.score_documents(docs, constant).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1
    assert quality.keep_good(empty, constant).count() == 0
