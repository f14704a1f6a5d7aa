"""Search, clustering and byte-level tokens against plain versions of the same rules, on small rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm import bytepair, clusters, search

DOCS = "doc_id long, text string, n long, terms string, ids string, query int"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 7, "x", "y", 3) for r in rows], DOCS).repartition(3)


def _plain_ranking(docs, items, top=10):
    """Every document scored for every item, one after the other."""
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    def words(text):
        return pattern.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total = sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c, n in counted:
            m = 25 + 75 * n * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if t in c)
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out |= {(item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:top], 1)}
    return out


def test_search_equals_scoring_every_document(spark):
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdéß9", k=3)) for _ in range(60)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(1, 40)))) for i in range(150)]
    docs += [(200 + i, docs[3][1].upper().replace("É", "é")) for i in range(14)]
    docs += [(300, None), (301, ""), (302, "., !"), (303, "x " * 200_000 + words[0]), (None, docs[3][1]), docs[5], docs[5]]
    items = [(i, " ".join(pick.choices(words[:25], k=12)) + ", " + words[0]) for i in range(12)]
    items += [(50, docs[3][1]), (51, None), (52, ""), (53, "?!"), (54, "unheard"), (None, words[1])]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = _plain_ranking(docs, items)
    for chars in (1 << 20, 300):
        got = [tuple(r) for r in search.rank_documents(_docs(spark, docs), asked, block_chars=chars).collect()]
        assert len(got) == len(want) and set(got) == want
    assert search.rank_documents(_docs(spark, []), asked).count() == 0
    assert search.rank_documents(_docs(spark, docs), asked.where("item_id = 51")).count() == 0


def test_shared_sums_hold_the_terms_of_every_query():
    queries = [s.encode().split() for s in ("a b c d e", "a b c d f", "a b c g", "a a b", "h")]
    shared = search.share_terms(queries)
    names = {i: [t] for t, i in shared.vocabulary.items()}
    for pairs in shared.levels:
        for left, right in pairs.tolist():
            names[len(names)] = names[left] + names[right]
    assert [sorted(t for node in q for t in names[node]) for q in shared.queries] == [sorted(q) for q in queries]
    assert shared.levels and sum(map(len, shared.queries)) < sum(map(len, queries))


def _plain_clusters(rows, k, rounds):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("n, rounds", [(700, 3), (700, 9), (5, 3)])
def test_clusters_equal_full_scans(spark, n, rounds):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(9, 8))
    points = [(i, (centres[i % 9] + pick.normal(size=8) * 0.6).tolist()) for i in range(n)]
    points += [points[0], (None, points[1][1]), (n + 1, [0.0] * 8), (n + 2, [0.0] * 8)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [1.0] * 7 + [None]), (904, [float("nan")] * 8),
           (905, [float("-inf")] * 8)]
    table = spark.createDataFrame([(*p, 1, "x") for p in points + odd],
                                  "vec_id long, embedding array<double>, cluster int, key string").repartition(4)
    vectors = clusters.whole_vectors(table, 8)
    found, centroids = clusters.cluster_vectors(vectors, 16, rounds)
    want, plain = _plain_clusters([(i, [math.floor(64 * x) for x in v]) for i, v in points], 16, rounds)
    assert centroids.tolist() == plain
    got = clusters.cluster_distances(found, centroids).collect()
    assert Counter(tuple(r)[:3] for r in got) == want
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}


def test_no_vectors_make_no_clusters(spark):
    none = clusters.whole_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>"))
    assert clusters.cluster_distances(*clusters.cluster_vectors(none)).count() == 0


def test_only_expired_vectors_are_measured_again(spark, monkeypatch):
    rows = []
    measure = clusters.measured
    monkeypatch.setattr(clusters, "measured", lambda r, *a: rows.append(r.count()) or measure(r, *a))
    points = [(i, [10.0 * (i % 4) + 0.01 * i, 5.0 * (i % 4) - 0.01 * i]) for i in range(400)]
    vectors = clusters.whole_vectors(spark.createDataFrame(points, "vec_id long, embedding array<double>"), 2)
    clusters.cluster_vectors(vectors, 4, 8)
    assert rows[0] == 400 and rows[-1] < 20 and sum(rows[1:]) < 4 * 400


def test_tokens_are_an_exact_round_trip(spark):
    path = bytepair.ranks_file()
    plain = bytepair.encoding(path)
    pick = random.Random(6)
    long = " ".join("".join(pick.choices("abé9'.,日\n", k=pick.randint(1, 9))) for _ in range(30_000))
    texts = ["Don't stop, it's 12.5 %!", "", None, " \n\t x  y", "日本語 \U0001f600 Straße", long, long, "q" * 200_000,
             "a" + "　 " * 200_000 + "b", "<|endoftext|> x\x1cy"]
    docs = _docs(spark, [*enumerate(texts), (None, "no id")])
    got = bytepair.encode_documents(docs, path).withColumn("bytes", bytepair.decoded(F.col("ids"), path)).collect()
    texts_by_id = {**dict(enumerate(texts)), None: "no id"}
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts_by_id[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text) and bytes(r.bytes) == text.encode()
    assert bytepair.encode_documents(_docs(spark, []), path).count() == 0


def test_cuts_and_very_long_white_space_change_no_token():
    plain = bytepair.encoding(bytepair.ranks_file())
    pick = random.Random(9)
    for _ in range(300):
        text = "".join(pick.choices("ab' 9\n.sét ½", k=80))
        assert [i for p in bytepair.safe_pieces(text, 5) for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)
    spaces = " " * 3_000_000
    ids = bytepair.encode_text(plain, f"a{spaces}b{spaces}")
    assert plain.decode_bytes(ids.tolist()).decode() == f"a{spaces}b{spaces}" and ids[-1] == ids[5]
