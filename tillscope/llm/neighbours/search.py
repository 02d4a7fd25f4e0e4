"""Two-pass distributed search over the cells formed by the top levels of the kd-tree.

Each query first searches its own cell. The k-th best score there sets a stopping bound, and the
query is then routed only to the other cells that could still contain a better match.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillscope.llm.distributions import chi_square_quantile
from tillscope.llm.neighbours.blocks import SearchParams
from tillscope.llm.neighbours.kd_tree import box_distances, assign_leaves, split_points
from tillscope.llm.tasks import apply_to_rows
from tillscope.operators.joins import null_safe_join
from tillscope.workspace import Workspace, materialize

SAMPLES_PER_CELL = 8


def _select_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select rows with a non-null ``id`` and a finite, non-zero ``vector`` without nulls."""
    df = table.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    # Spark orders NaN above infinity.
    is_finite = (array_min("vector") > -math.inf) & (array_max("vector") < math.inf)
    is_non_zero = (array_min("vector") != 0) | (array_max("vector") != 0)
    has_no_nulls = isnotnull("id") & forall("vector", isnotnull)
    return df.filter(has_no_nulls & is_finite & is_non_zero)


def _with_projections(df: DataFrame, params: SearchParams) -> DataFrame:
    """Add ``point``, the projection of each ``vector``."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(params.project(vectors)), pa.list_(pa.float64()))

    return df.withColumn("point", project("vector"))


def _cap_duplicate_vectors(
    vectors: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Keep only the ``k + 1`` lowest ids in each group of duplicate vectors.

    No neighbour is lost: duplicates tie for every query, ties go to the lower id, and a query skips
    at most one id. Each task finds its own lowest ids first, so no task receives a whole group.
    """
    digest = struct(xxhash64("vector").alias("high"), F.hash("vector").alias("low"))
    vectors = vectors.withColumn("copy_of", digest)
    rank = row_number().over(Window.partitionBy("copy_of").orderBy("id"))
    ranked = vectors.select("copy_of", "id").distinct().withColumn("place", rank)
    cutoff_ids = ranked.filter(col("place") == k + 1).select(
        "copy_of", col("id").alias("last")
    )
    joined = null_safe_join(vectors, workspace.save(cutoff_ids), ["copy_of"], "left")
    return joined.filter(isnull("last") | (col("id") <= col("last"))).drop(
        "copy_of", "last"
    )


def _assign_cell(vectors: DataFrame, block_rows: int, sample_rows: int) -> Column:
    """Return the cell of each ``point``, using splits that divide a sample into equal cells."""
    row_count = vectors.count()
    is_sampled = xxhash64("id") / 2.0**64 + 0.5 <= sample_rows / max(row_count, 1)
    sample = (
        vectors.filter(is_sampled)
        .select("point")
        .distinct()
        .toArrow()["point"]
        .to_pylist()
    )
    num_cells = min(math.ceil(row_count / block_rows), len(sample) // SAMPLES_PER_CELL)
    _, axes, thresholds = split_points(
        np.array(sorted(sample)), max(num_cells - 1, 0).bit_length()
    )

    @arrow_udf("long")
    def find_cell(points: pa.Array) -> pa.Array:
        matrix = points.flatten().to_numpy().reshape(len(points), -1)
        return pa.array(assign_leaves(matrix, axes, thresholds))

    return find_cell("point")


def _find_candidate_cells(vectors: DataFrame, params: SearchParams) -> Column:
    """Return the cells, excluding a query's own, that may hold a match above its ``floor``."""
    coordinates = [col("point")[axis] for axis in range(params.projections)]
    corners = (array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max))
    boxes = vectors.groupBy("cell").agg(*corners).collect()
    cells, lows, highs = (np.array([box[field] for box in boxes]) for field in range(3))
    broadcast_boxes = vectors.sparkSession.sparkContext.broadcast((cells, lows, highs))

    def find_cells(point: list[float], own_cell: int, min_score: float) -> list[int]:
        cells, lows, highs = broadcast_boxes.value
        if not len(cells):
            return []
        in_range = box_distances(np.array(point), lows, highs) <= params.reach(
            min_score
        )
        return cells[in_range & (cells != own_cell)].tolist()

    return apply_to_rows(
        find_cells, "array<long>", col("point"), col("cell"), col("floor")
    )


def _search_cells(
    vectors: DataFrame, probes: DataFrame, params: SearchParams, block_rows: int
) -> DataFrame:
    """Search each cell for the queries routed to it.

    A skewed cell with too many vectors or queries, as when many share a direction, is split into
    blocks by id hash, and every vector block is paired with every query block.
    """

    def count_blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("cell").agg(ceil(count("*") / block_rows).alias(name))

    block_counts = count_blocks(vectors, "vector_block").join(
        count_blocks(probes, "query_block"), "cell"
    )
    block_counts = broadcast(
        materialize(block_counts)
    )  # Sample size bounds the number of cells

    def assign_blocks(
        table: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            table.drop("point")
            .join(block_counts, "cell")
            .withColumn(salt_column, pmod(xxhash64("id"), salt_column))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
            .withColumns({"length": size("vector"), "digest": xxhash64("vector")})
        )

    def search_block(vector_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return params.in_block(vector_rows, query_rows)

    group_keys = ["cell", "vector_block", "query_block", "length"]
    return (
        assign_blocks(vectors, "vector_block", "query_block")
        .groupBy(*group_keys)
        .cogroup(
            assign_blocks(probes, "query_block", "vector_block").groupBy(*group_keys)
        )
        .applyInArrow(search_block, "query_id long, id long, score double")
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.withColumn("rank", rank).filter(col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = 0.95,
    projections: int = 12,
    block_rows: int = 8192,
    sample_rows: int = 200_000,
    skip_own_id: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors: ``query_id``, 1-based ``rank``, id and ``score``.

    Both inputs need an integer id and a numeric array. The score is the exact cosine similarity in
    double precision, and ties go to the lower id. Each true neighbour is found with probability at
    least ``confidence``. With ``skip_own_id``, a query never matches the vector with the same id.

    The top levels of the tree are fitted on up to about ``sample_rows`` vectors, then used to
    partition all of them. Each task holds about ``block_rows`` vectors and as many queries. The
    less separated the neighbours are from other vectors, the more cells and vectors a query scans.
    A query scans at most ``k + 1`` vectors from a group of duplicates, regardless of its size.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Only vectors of the same dimension are compared, and rows with the same id
    count as one. A query with fewer than ``k`` candidates returns all of them.
    """
    if min(k, projections, block_rows) < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k, projections and block_rows must be positive, and confidence in (0, 1)"
        )
    params = SearchParams(
        k, projections, chi_square_quantile(confidence, projections), seed, skip_own_id
    )
    with Workspace(vectors.sparkSession, "neighbours") as workspace:
        vectors = _cap_duplicate_vectors(
            _select_valid_vectors(vectors, id_column, vector_column), k, workspace
        )
        vectors = workspace.save(_with_projections(vectors, params))
        queries = workspace.save(
            _with_projections(
                _select_valid_vectors(queries, id_column, vector_column), params
            )
        )
        cell = _assign_cell(vectors, block_rows, sample_rows)
        vectors, queries = vectors.withColumn("cell", cell), queries.withColumn(
            "cell", cell
        )

        probes = queries.withColumn("floor", lit(-math.inf))
        first_pass = workspace.save(
            _best(_search_cells(vectors, probes, params, block_rows), k)
        )
        min_scores = (
            first_pass.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        routed_queries = workspace.save(
            null_safe_join(queries, min_scores, ["id"], "left")
            .fillna({"floor": -math.inf})
            .withColumn("cell", _find_candidate_cells(vectors, params))
        )
        probes = routed_queries.withColumn("cell", explode("cell"))
        candidates = first_pass.drop("rank").union(
            _search_cells(vectors, probes, params, block_rows)
        )
        top_k = _best(candidates, k).select(
            "query_id", "rank", col("id").alias(id_column), "score"
        )
        return materialize(top_k)
