"""Repeated lines, centroid clusters and spelling variants against plain Python on small tables with odd rows."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from benchscope.llm import centroid_clusters, repeated_lines, spelling_variants
from benchscope.session import new_work_dir

SCHEMA = "doc_id bigint, text string, lines string, dropped int, n_lines int, row int"  # all but two clash with inner names
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOOTER = "All rights reserved, 2024"

TEXTS = [
    (1, f"first line of one\n{FOOTER}\nshort"), (2, f"short\n \t{FOOTER.upper()}\r\nown words here"), (3, None), (4, ""),
    (5, f"{FOOTER}\n{FOOTER}"), (6, "twice in here\nTwice in here\n\n"), (7, "TWICE IN HERE\nÉcole du soir\n"),
    (8, "école du soir\n" + "\n".join(f"line number {i % 700}" for i in range(5000))), (9, "line number 12\nline number 999"),
    (10, "ten chars!\nnine char"), (11, "ten chars!\nnine char"), (11, "ten chars!\nnine char"), (None, f"{FOOTER}\nno id"),
]


def plain_lines(rows, seen=None):
    """What is left of each text, and how many lines it had and lost."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = dict(seen or {})
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    for one, doc_id in first.items():
        holders.setdefault(one, doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [one for one in lines if doc_id is None or len(key(one)) < 10 or holders[key(one)] == doc_id]
        found.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found, holders


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], SCHEMA).repartition(3)


def results(found):
    return Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect())


@pytest.mark.parametrize("batches", [1, 4])
def test_lines_stay_in_the_first_document_only(spark, batches):
    runs = repeated_lines.LineRuns(spark, new_work_dir(spark, "test-lines"))
    found = repeated_lines.drop_repeated_lines(documents(spark, TEXTS), runs, batches)
    assert found.columns == ["doc_id", "text", "lines", "dropped", "row", "n_lines", "n_dropped"]
    assert results(found) == Counter(plain_lines(TEXTS)[0])


def test_runs_remember_earlier_batches_and_stay_few(spark):
    folder, seen = new_work_dir(spark, "test-lines"), {}
    for turn in range(5):  # ids fall from batch to batch: who came first holds the line
        rows = [(100 - 10 * turn + i, f"{FOOTER}\nonly in batch {turn} ...\nshared by {turn // 2} and on") for i in range(3)]
        expected, seen = plain_lines(rows, seen)
        runs = repeated_lines.LineRuns(spark, folder, buckets=3)
        assert results(repeated_lines.drop_repeated_lines(documents(spark, rows), runs)) == Counter(expected)
    assert sorted(level for level, _ in runs.runs) == [0, 0, 1]
    again = repeated_lines.drop_repeated_lines(documents(spark, rows), repeated_lines.LineRuns(spark, folder))
    assert results(again) == Counter(expected)


def test_no_documents_have_no_lines(spark):
    runs = repeated_lines.LineRuns(spark, new_work_dir(spark, "test-lines"))
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA), runs, 4).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (5, 1)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = centroid_clusters.hilbert_keys(cells, bits)
    assert len(set(keys)) == len(keys)
    steps = np.diff(cells[sorted(range(len(keys)), key=keys.__getitem__)], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def test_a_box_keeps_the_nearest_centroid_of_each_vector_in_it():
    rng = np.random.default_rng(1)
    for _ in range(200):
        vectors, centroids = rng.integers(-9, 9, (20, 4)), rng.integers(-30, 30, (8, 4))
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        kept = centroid_clusters.candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
        assert set(distances.argmin(axis=1)) <= set(kept)


def plain_clusters(vectors, count, rounds):
    """Cluster and distance of each (id, whole vector), and the final centroids."""
    order = sorted(vectors, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    points, centroids = np.array([v for _, v in vectors]), np.array([v for _, v in order[:count]])
    for turn in range(rounds + 1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if turn < rounds:
            for number in set(cluster):
                centroids[number] = points[cluster == number].sum(axis=0) // np.count_nonzero(cluster == number)
    return cluster, distances.min(axis=1), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(i % 5, 0.3, 3)).tolist()) for i in range(700)] + [(1000 + i, [1.0, 1.0, 1.0]) for i in range(400)]
    odd = [(2000, None), (2001, [1.0, 2.0]), (2002, [1.0, None, 2.0]), (2003, [float("nan")] * 3), (2004, [float("inf"), 0.0, 0.0]),
           (2005, []), (2006, [1e300, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, "x") for row in good + odd], "vec_id bigint, embedding array<double>, cluster string")
    found = {r.vec_id: r for r in centroid_clusters.cluster_vectors(table.repartition(5), dimensions=3).collect()}
    whole = [(i, np.floor(1024 * np.array(v)).astype(int).tolist()) for i, v in good]
    cluster, distance, centroids = plain_clusters(whole, 8, 10)
    assert sorted(found) == sorted(i for i, _ in good)
    for (vec_id, _), number, far in zip(good, cluster, distance):
        row = found[vec_id]
        assert (row.cluster, row.distance) == (number, far)
        assert (row.cluster_inertia, row.inertia) == (distance[cluster == number].sum(), distance.sum())
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()


def test_few_or_no_vectors_cluster(spark):
    schema = "vec_id bigint, embedding array<float>"
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [2.0, 2.0])]
    found = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, schema), dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], schema), dimensions=2).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER)) if len(w) >= 7)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return found


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up words, with variants of variants, ties, anagrams and letters outside ASCII.
    words = {"letters": 400, "letterss": 40, "lettersss": 4, "lettres": 30, "leters": 3, "Lettèrs": 2, "lètters": 2, "lettérs": 2,
             "abcdefgh": 20, "abcdefgi": 20, "abcdefg": 2, "bcdefgh": 2, "aaaaaaa": 50, "aaaaaaaa": 5, "aaaaaaab": 5, "once": 90,
             "onceonly": 1, "ÀÀÀÀÀÀÀ": 2, "àààÀÀÀÀ": 2, "àÀÀÀÀÀÀ": 30}
    rng = np.random.default_rng(3)
    stems = ["".join(rng.choice(list("abcé"), 7)) for _ in range(150)]
    pool = [word for word, n in words.items() for _ in range(n)] + [w for i, w in enumerate(stems) for _ in range(2 + 30 * (i % 9 == 0))]
    rng.shuffle(pool)
    texts = [" ".join(pool[i::20]) for i in range(20)] + [None, "", "1234567 ......."]
    table = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(4)
    assert {tuple(row) for row in spelling_variants.spelling_variants(table).collect()} == plain_variants(texts)
    assert spelling_variants.spelling_variants(table.where(F.lit(False))).count() == 0


def test_blocks_of_bounded_size_find_the_same_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 7)
    monkeypatch.setattr(spelling_variants, "MOST_VISITORS", 20)
    rng = np.random.default_rng(4)
    words = sorted({"".join(rng.choice(list("ab"), 8)) for _ in range(90)} | {"".join(rng.choice(list("ab"), 7)) for _ in range(60)})
    texts = [" ".join(words), " ".join(words)]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {tuple(row) for row in spelling_variants.spelling_variants(table).collect()} == plain_variants(texts)
