import math

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_df, read_rows, with_conflicting_columns
from tillscope.llm import queries
from tillscope.llm.neighbours import search
from tillscope.llm.neighbours.kd_tree import KdTree
from tillscope.llm.neighbours.search import nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, rows, k):
    """Return recall@k against an exact search, also verifying the scores and their order."""
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = np.array([vector for _, vector in rows], float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    result_rows, hits = collect_sorted_rows(result), 0
    for start in range(0, len(result_rows), k):
        query_ids, ranks, neighbours, scores = zip(*result_rows[start : start + k])
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_ids[0])]))
        del cosines[query_ids[0]]
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours], abs=1e-12
        )
        hits += len(set(neighbours) & set(sorted(cosines, key=cosines.get)[-k:]))
    return hits / len(result_rows)


def test_recall_on_sample_data(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    rows = read_rows(tables_dir, "embeddings", "vec_id", "embedding")
    result = queries.similar_embeddings(spark, tables_dir)
    assert set(collect_sorted_rows(result, "query_id")) == {
        (n,) for n, _ in rows if n % 50 == 0
    }
    assert compute_recall(result, rows, 5) >= 0.92


def test_recall_across_multiple_blocks(spark):
    rng = np.random.default_rng(4)
    points = (
        rng.normal(size=(30, 48)).repeat(50, axis=0) + rng.normal(size=(1500, 48)) / 3
    )
    rows = list(enumerate(points.tolist()))
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 3 = 0"), 4, block_rows=400
    )
    assert result.count() == 2000 and compute_recall(result, rows, 4) >= 0.95


def test_queries_with_close_neighbours_probe_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = (
        rng.normal(size=(200, 32)).repeat(10, axis=0) + rng.normal(size=(2000, 32)) / 50
    )
    rows = list(enumerate(points.tolist()))
    probe_counts = []
    search_cells = search._search_cells

    def spy_search_cells(vectors, probes, *args):
        probe_counts.append(probes.count())
        return search_cells(vectors, probes, *args)

    monkeypatch.setattr(search, "_search_cells", spy_search_cells)
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 3, block_rows=64
    )
    assert compute_recall(result, rows, 3) >= 0.95
    assert probe_counts[0] == 200 and probe_counts[1] < 200 * 32 / 4


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 4))
    target = rng.normal(size=4)
    indices = np.concatenate([rows for _, rows in KdTree(points).nearest_first(target)])
    assert indices.tolist() == np.argsort(((points - target) ** 2).sum(axis=1)).tolist()


def test_breaks_ties_among_duplicates_by_lowest_id(spark):
    vectors = create_df(
        spark, [(n, [0.1, 0.7, -0.3]) for n in range(2000)], VECTORS_SCHEMA
    )
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, block_rows=900
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_breaks_ties_across_blocks_by_lowest_id(spark):
    rows = [
        (n, [math.ldexp(value, n - 300) for value in (0.1, 0.7, -0.3)])
        for n in range(600)
    ]
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, block_rows=200
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_caps_duplicate_vectors_before_search(spark, monkeypatch):
    points = np.random.default_rng(6).normal(size=(900, 16))
    points[::3] = points[0]
    vector_counts = []
    search_cells = search._search_cells

    def spy_search_cells(vectors, *args):
        vector_counts.append(vectors.count())
        return search_cells(vectors, *args)

    monkeypatch.setattr(search, "_search_cells", spy_search_cells)
    vectors = create_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    query_vectors = vectors.filter("vec_id % 2 = 0")
    result = nearest_neighbours(
        vectors, query_vectors, 4, confidence=1 - 1e-9, block_rows=200
    )
    assert vector_counts == [600 + 5] * 2

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = []
    for query_id in range(0, 900, 2):
        order = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        expected += [
            (query_id, *neighbour)
            for neighbour in enumerate(order[order != query_id][:4].tolist(), 1)
        ]
    assert collect_sorted_rows(result, "query_id", "rank", "vec_id") == expected


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        *[(3, [-1e-300, 0.0])] * 2,
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    result = collect_sorted_rows(nearest_neighbours(vectors, vectors, 5))
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert [row[:3] for row in result] == expected
    assert [row[3] for row in result[:2]] == pytest.approx([math.sqrt(0.5), -1])
