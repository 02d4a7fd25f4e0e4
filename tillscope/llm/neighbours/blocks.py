"""Nearest neighbour search over one block of vectors for one block of queries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillscope.llm.neighbours.kd_tree import KdTree, squared_norms

# Prevents rounding errors from stopping the search early when vectors tie.
ROUNDING_TOLERANCE = 1e-12


class Vectors:
    """Vectors of the same dimension, with their norms and the projections of their unit vectors."""

    def __init__(self, vectors: pa.Array, num_projections: int, seed: int):
        values = (
            vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(squared_norms(self.values))
        gaussian = np.random.default_rng(seed).standard_normal(
            (values.shape[1], num_projections)
        )
        self.projected = np.einsum(
            "ij,jk->ik", self.values / self.norms[:, None], gaussian
        )


@dataclass(frozen=True)
class SearchParams:
    """Parameters for a nearest neighbour search.

    ``stretch`` is a chi-squared quantile bounding how much projection inflates squared distances.
    """

    k: int
    projections: int
    stretch: float
    seed: int
    skip_own_id: bool

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Normalise and project each vector. The vectors may have different dimensions."""
        lengths = vectors.value_lengths().to_numpy()
        points = np.empty((len(vectors), self.projections))
        for length in np.unique(lengths):
            mask = lengths == length
            points[mask] = Vectors(
                vectors.filter(mask), self.projections, self.seed
            ).projected
        return points

    def reach(self, score: float) -> float:
        """Return the projected squared distance beyond which a better score is unlikely."""
        return self.stretch * (2 - 2 * score + ROUNDING_TOLERANCE)

    def in_block(self, vector_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        """Return each query's ``k`` nearest vectors among those scoring at least its ``floor``."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(vector_rows) and len(query_rows):
            block = Block(vector_rows, self)
            queries = Vectors(
                query_rows["vector"].combine_chunks(), self.projections, self.seed
            )
            thresholds = zip(
                query_rows["id"].to_pylist(), query_rows["floor"].to_pylist()
            )
            for query_index, (query_id, min_score) in enumerate(thresholds):
                ids, scores = block.nearest(queries, query_index, query_id, min_score)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )


class Block:
    """Vectors deduplicated and sorted by id, with a kd-tree over their projections."""

    def __init__(self, rows: pa.Table, params: SearchParams):
        rows = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
        self.ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
        vectors = rows["vector"].take(first_indices).combine_chunks()
        self.search = params
        self.vectors = Vectors(vectors, params.projections, params.seed)
        self.tree = KdTree(self.vectors.projected)

    def nearest(
        self, queries: Vectors, query_index: int, query_id: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` vectors for one query."""
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0)
        for distance, rows in self.tree.nearest_first(queries.projected[query_index]):
            if distance > self.search.reach(min_score):
                break
            products = np.einsum(
                "ij,j->i", self.vectors.values[rows], queries.values[query_index]
            )
            cosines = products / (self.vectors.norms[rows] * queries.norms[query_index])
            mask = cosines >= min_score
            if self.search.skip_own_id:
                mask &= self.ids[rows] != query_id
            if mask.any():
                top_rows = np.append(top_rows, rows[mask])
                scores = np.append(scores, cosines[mask])
                order = np.lexsort((top_rows, -scores))[: self.search.k]
                top_rows, scores = top_rows[order], scores[order]
                if len(top_rows) == self.search.k:
                    min_score = scores[-1]
        return self.ids[top_rows], scores
