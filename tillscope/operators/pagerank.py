"""Product ranking by PageRank over view transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillscope.operators.joins import null_safe_join
from tillscope.operators.journeys import count_view_transitions
from tillscope.workspace import Workspace, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, num_dangling: int
) -> DataFrame:
    """Compute the ``share`` of its score that each ``source`` contributes to each ``target``.

    A dangling node (one without outgoing edges) distributes its score to all nodes. To avoid both
    those edges and a separate sum in every iteration, a virtual node with a null id is added. It
    receives a copy of every contribution to a dangling node, so it always holds their total score,
    and only this node needs an edge to every node.
    """
    virtual_node = lit(None).cast(edges.schema["source"].dataType)
    sources = nodes.toDF("source", "out_weight")
    targets = nodes.toDF("target", "onward_weight")
    normalized_edges = null_safe_join(
        null_safe_join(edges, sources, ["source"]), targets, ["target"]
    ).withColumn("share", col("weight") / col("out_weight"))
    virtual_in_edges = (
        normalized_edges.filter(col("onward_weight") == 0)
        .groupBy("source")
        .agg(virtual_node.alias("target"), F.sum("share").alias("share"))
    )
    virtual_out_edges = nodes.select(virtual_node, "node", lit(1 / num_nodes))
    virtual_self_loop = edges.sparkSession.range(1).select(
        virtual_node, virtual_node, lit(num_dangling / num_nodes)
    )
    direct_edges = normalized_edges.select("source", "target", "share")
    return (
        direct_edges.union(virtual_in_edges)
        .union(virtual_out_edges)
        .union(virtual_self_loop)
    )


def _run_power_iteration(
    transitions: DataFrame, iterations: int, damping: float, workspace: Workspace
) -> DataFrame:
    """Compute node scores by power iteration.

    Spark picks each join strategy from actual sizes, and shuffles transitions once per checkpoint.
    """
    # The virtual node's edges also supply the initial scores and the teleportation term.
    is_virtual_source = col("source").isNull()
    scores = (
        transitions.filter(is_virtual_source)
        .select("target", "share")
        .toDF("source", "score")
    )
    outgoing_score = damping * col("score") + when(
        is_virtual_source, 1 - damping
    ).otherwise(0)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = workspace.save(scores)
        scores = (
            null_safe_join(transitions, scores, ["source"])
            .groupBy("target")
            .agg(F.sum(col("share") * outgoing_score))
            .toDF("source", "score")
        )
    return materialize(scores.filter(~is_virtual_source).toDF("node", "score"))


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank per ``node`` over a fixed number of iterations; scores sum to 1.

    ``edges`` must have a non-null ``source`` and ``target``, and a positive ``weight``.
    """
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        edges = workspace.save(edges)
        nodes = workspace.save(
            edges.select(col("source").alias("node"), "weight")
            .union(edges.select("target", lit(0)))
            .groupBy("node")
            .agg(F.sum("weight").alias("out_weight"))
        )
        num_nodes, num_dangling = nodes.agg(
            count("*"), count_if(col("out_weight") == 0)
        ).first()
        transitions = workspace.save(
            _build_transition_weights(edges, nodes, max(num_nodes, 1), num_dangling)
        )
        return _run_power_iteration(transitions, iterations, damping, workspace)


def product_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank on the graph of consecutive views within sessions."""
    return pagerank(count_view_transitions(events), iterations, damping).toDF(
        "product_id", "score"
    )
