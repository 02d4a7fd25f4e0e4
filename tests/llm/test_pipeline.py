from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_doc_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillscope.llm import queries
from tillscope.queries.index import get_module_queries
from tillscope.workspace import materialize


def test_each_stage_produces_expected_output(spark, tmp_path):
    languages = enumerate(["north", "south"] * 30)
    clean_rows = [
        (n, generate_text(n, 400, language), language, "abc"[n % 3])
        for n, language in languages
    ]
    item_text = generate_text("item", 40, "south")
    bad_rows = [
        (100, "12 + 34 = 46", "north", "a"),
        (101, None, None, None),
        (102, clean_rows[0][1], "north", "b"),
        (103, clean_rows[2][1].upper().replace(" ", "\n"), None, "c"),
        (104, f"{generate_text(104, 100, 'south')} {item_text}", "south", "a"),
    ]
    tables_dir = write_tables(tmp_path, clean_rows + bad_rows, [(1, item_text)])
    docs, ids_by_stage = queries.read_table(spark, tables_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = materialize(stage(spark, docs, tables_dir))
        ids_by_stage.append(collect_doc_ids(docs))

    assert ids_by_stage[:3] == [
        [*range(60), 102, 103, 104],
        [*range(60), 104],
        list(range(60)),
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and len(set(ids_by_stage[3])) < 60
    word_counts = (
        docs.selectExpr("source", "size(split(text, ' ')) AS words")
        .groupBy("source")
        .sum()
    )
    assert collect_sorted_rows(word_counts) == [("a", 15_000), ("b", 6000), ("c", 3000)]
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert {shard for (shard,) in collect_sorted_rows(docs, "shard")} == set(range(8))


@pytest.mark.parametrize(
    "stage, lost",
    [
        (corpus_pipeline.keep_known_languages, [9001, 9002, 9003, 9004]),
        (corpus_pipeline.keep_one_per_group, [9002, 9003, 9008]),
        (corpus_pipeline.keep_uncontaminated, [9005]),
        (corpus_pipeline.mix_to_weights, [9001, 9002, 9003]),
        (corpus_pipeline.place_in_shards, []),
    ],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, stage, lost
):
    tables_dir = write_tables(tmp_path, make_edge_case_rows(), [(1, "one")])
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1L, string(X'61FF20C362'), 'north', NULL, NULL")
    docs = with_conflicting_columns(
        queries.read_table(spark, tables_dir, "documents").union(invalid_utf8_df)
    )
    result = materialize(stage(spark, docs, tables_dir))
    assert result.columns == docs.columns and set(
        collect_sorted_rows(result, "key")
    ) == {("mine",)}
    assert Counter(collect_doc_ids(result) + lost) == Counter(collect_doc_ids(docs))


def test_pipeline_handles_edge_case_rows_end_to_end(spark, tmp_path):
    rows = [(n, text, "north", None) for n, text in make_edge_case_rows()]
    result = corpus_pipeline.run(spark, write_tables(tmp_path, rows, [(None, None)]))
    assert collect_doc_ids(result) == [-5, 9005, 9006, 9007, 9008, None]


@pytest.fixture(scope="module")
def empty_corpus(corpus_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(f"{corpus_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query", [*get_module_queries(queries).values(), corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
