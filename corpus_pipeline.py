"""Build training shards from raw documents: ``python corpus_pipeline.py TABLES SHARDS``.

Each stage processes the full output of the previous stage. Its result is checkpointed as Parquet in
the shared checkpoint directory, so executor loss recomputes at most one stage's tasks.

Every stage passes extra columns through, regardless of their names, and returns an empty DataFrame
for empty input. No stage requires IDs to be non-null or unique.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillscope.llm.decontamination import drop_contaminated
from tillscope.llm.language import drop_unidentified, train_language_model
from tillscope.llm.mixing import assign_cyclic_weights, mix_sources
from tillscope.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from tillscope.llm.sharding import assign_shards, write_shards
from tillscope.llm.simhash import drop_near_duplicates
from tillscope.session import build_session
from tillscope.workspace import Workspace, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the labelled languages with probability above 0.5.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are classified but
    excluded from training. If no row has a label, all texts containing a letter are kept.
    Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates.

    Null texts and texts without words form one group. Null IDs sort last, and identical rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap.

    Null texts and texts without words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget, truncating at most one document per source.

    The null source sorts last. Null texts and texts without words are dropped, and ``n_chars`` is
    recomputed.
    """
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any with the same names.

    No rows are dropped. Null text is sized as empty text, and each duplicate row gets its own slot.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, storing at most two stage outputs at once."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        with scratch_scope(spark):
            docs = workspace.save(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        write_shards(run(spark, args.tables), args.shards)


if __name__ == "__main__":
    main()
