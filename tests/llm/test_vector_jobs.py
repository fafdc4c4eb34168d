"""Vector operators against plain Python on small made-up rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import vectors as blocks
from marketframe.llm.hard_negatives import hard_negatives
from marketframe.llm.metric_tree import MetricTree
from marketframe.llm.neighbour_search import hadamard, nearest_neighbours
from marketframe.llm.vector_codes import Codebook, encode_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, cell string"


def table(spark, rows):
    """Rows (vec_id, vector, label) with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 3, "x") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keeps small partitions apart, so that keys dealt out differently would not meet."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


@pytest.fixture(scope="module")
def rows():
    """Clusters, a large group of copies, ties, other lengths, unusable vectors, one repeated row."""
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(9)]
    found = [(i, [x + draw.gauss(0, 0.2) for x in centres[i % 9]], i % 4) for i in range(400)]
    found += [(i, centres[0], i % 3) for i in range(400, 520)]
    bad = [None, [None] * 16, [math.nan] * 16, [math.inf] * 16]
    found += [(520 + i, x, 1) for i, x in enumerate(bad)] + [(600, centres[1], None), (601, [0.5], 2), (700, [0.0] * 16, 2)]
    return [*found, found[200]]


def sound(rows, scale=None):
    kept = [row for row in rows if row[1] and all(x is not None and math.isfinite(x) for x in row[1])]
    whole = lambda v: [math.floor(scale * x) if scale else x for x in v]
    return [(i, whole([*v, *[0.0] * (16 - len(v))]), label) for i, v, label in kept]


@pytest.mark.parametrize("leaf_rows, most", [(16_384, 16_384), (40, 50)])
def test_hard_negatives_match_brute_force(spark, rows, monkeypatch, leaf_rows, most):
    monkeypatch.setattr(blocks, "ROWS", most)
    monkeypatch.setattr(blocks, "QUERIES", most)
    known, want = [row for row in sound(rows, 256) if row[2] is not None], []
    for at, (anchor, query, label) in enumerate(known):
        if anchor % 20:
            continue
        scores = [(-sum(a * b for a, b in zip(query, v)), i, other) for place, (i, v, other) in enumerate(known) if place != at]
        positives = sorted(x for x in scores if x[2] == label)[:5]
        for positive, i, _ in positives:
            fits = sorted(x for x in scores if x[2] != label and -30 * positive <= -100 * x[0] <= -90 * positive)[:10]
            want += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fits, 1)]
    found = hard_negatives(table(spark, rows), every=20, leaf_rows=leaf_rows)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_tree_leaves_out_what_a_ring_cannot_meet():
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(10 * i, 1, (200, 4)) for i in range(8)])
    tree = MetricTree(points[::4], 10, ways=4, fewest=10)
    leaves = tree.leaves(points)
    tree.widen(tree.ranges(points, leaves))
    far = np.sqrt(((points[:50, None] - points) ** 2).sum(axis=2))
    reached = tree.reached(points[:50], np.full(50, 1.0), np.full(50, 3.0))
    for own, distances in zip(reached, far):
        assert own[leaves[(distances >= 1) & (distances <= 3)]].all()
    assert reached.mean() < 0.5


def test_the_nearest_entry_is_exact():
    draw = np.random.default_rng(4)
    for spread in (3, 40, 10**6):
        entries, points = draw.integers(-spread, spread, (64, 4)), draw.integers(-spread, spread, (500, 4))
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, least = Codebook(entries).nearest(points)
        assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_codes_match_plain_python(spark, rows):
    known = sorted(sound(rows, 256))
    books = [[[v[part]] for _, v, _ in known[:64]] for part in range(16)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))
    for _ in range(2):
        for part, book in enumerate(books):
            groups = [[] for _ in book]
            for _, v, _ in known:
                groups[nearest([v[part]], book)[1]].append(v[part])
            books[part] = [[sum(x) // len(x)] if x else old for x, old in zip(groups, book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(i, [nearest([x], book) for x, book in zip(v, books)], label) for i, v, label in known]
    errors = [(i, "".join(f"{at:02x}" for _, at in x), sum(far for far, _ in x), label) for i, x, label in coded]
    want = [(i, code, error, sum(x[2] for x in errors if x[3] == label), digest) for i, code, error, label in errors]
    assert sorted(map(tuple, encode_vectors(table(spark, rows)).collect())) == sorted(want)


def test_hadamard_keeps_lengths_and_undoes_itself():
    vectors = np.random.default_rng(5).normal(size=(20, 32))
    assert np.allclose(hadamard(hadamard(vectors)), vectors)
    assert np.allclose((hadamard(vectors) ** 2).sum(axis=1), (vectors**2).sum(axis=1))


@pytest.mark.parametrize("most", [16_384, 50])
def test_most_nearest_neighbours_are_found(spark, rows, monkeypatch, most):
    monkeypatch.setattr(blocks, "ROWS", most)
    known = [(i, np.array(v)) for i, v, _ in sound(rows) if any(v)]
    reach, copies = {}, Counter()
    for at, (i, query) in enumerate(known):
        if i % 10 == 0:
            reach[i] = sorted(np.linalg.norm(v - query) for place, (_, v) in enumerate(known) if place != at)[9]
            copies[i] += 10
    vectors, answers = dict(known), nearest_neighbours(table(spark, rows), every=10).collect()
    assert Counter(x.query_id for x in answers) == copies
    assert all(x.score == pytest.approx(np.linalg.norm(vectors[x.vec_id] - vectors[x.query_id])) for x in answers)
    assert sum(x.score <= reach[x.query_id] + 1e-9 for x in answers) >= 0.9 * len(answers)
    in_order = sorted(answers, key=lambda x: (x.query_id, x.rank))
    assert all(a.score <= b.score for a, b in zip(in_order, in_order[1:]) if a.query_id == b.query_id)


def test_few_or_no_vectors(spark, rows):
    assert nearest_neighbours(table(spark, rows[:3])).count() == 2
    none = table(spark, rows).limit(0)
    assert all(job(none).isEmpty() for job in (nearest_neighbours, hard_negatives, encode_vectors))
