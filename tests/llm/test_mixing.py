import re
from collections import Counter

import pytest

from tests.compare import collect_as_dict, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillscope.llm import queries
from tillscope.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len((text or "").encode().split())


def count_words_by_source(pairs):
    totals = Counter()
    for source, n_words in pairs:
        totals[source] += n_words
    return totals


def test_meets_each_source_budget_on_sample_data(spark, corpus_tables):
    rows = read_rows(corpus_tables, "documents", "doc_id", "text", "source")
    sizes = count_words_by_source(
        (source, count_words(text)) for _, text, source in rows
    )
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = {
        source: sizes.total() * weights[source] / sum(weights.values())
        for source in sizes
    }
    result = queries.source_mix(spark, corpus_tables)
    assert collect_as_dict(result, "doc_id", "size") == {
        n: count_words(text) for n, text, _ in rows
    }
    assert dict(collect_sorted_rows(result, "source", "source_size")) == sizes
    assert dict(collect_sorted_rows(result, "source", "target")) == pytest.approx(
        targets
    )
    assert count_words_by_source(
        collect_sorted_rows(result, "source", "taken")
    ) == pytest.approx(targets, abs=0.5)
    assert result.where("taken % size > 0").count() <= len(sizes)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    documents = create_df(
        spark,
        [(0, "", source) for source in (None, "😀", "～", "a", "B", "a")],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    weights = collect_as_dict(
        assign_cyclic_weights(documents, (5, 2, 1)), "source", "weight"
    )
    assert weights == {"B": 5, "a": 2, "～": 1, "😀": 5, None: 2}


def test_redistributes_excess_budget_from_capped_sources(spark):
    """With 1,000 words, source a is capped immediately and b only after receiving a's excess."""
    sources = "a" * 1 + "b" * 9 + "c" * 45 + "d" * 45
    rows = [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    weights = create_df(
        spark,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("d", 3.0), ("e", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA), weights)
    allocated_words = count_words_by_source(
        collect_sorted_rows(plan, "source", "taken")
    )
    assert allocated_words == {"a": 30, "b": 270, "c": 175, "d": 525}
    assert set(collect_sorted_rows(plan.where("source = 'd'"), "taken")) == {
        (10,),
        (15,),
        (20,),
    }

    reordered_df = create_df(
        spark, rows[::-1], DOCUMENTS_WITH_SOURCE_SCHEMA
    ).repartition(7)
    assert collect_sorted_rows(plan_mix(reordered_df, weights)) == collect_sorted_rows(
        plan
    )
    assert collect_sorted_rows(
        plan_mix(create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA), weights, seed=1)
    ) != collect_sorted_rows(plan)


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (n, text, None if n == 9007 else "odd") for n, text in make_edge_case_rows()
    ]
    rows += [
        (1, None, "hollow"),
        (2, "left out", "unlisted"),
        *[(3, "a b c d", "twins")] * 2,
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    )
    weights = [(None, 35_000.0), ("odd", 200.0), ("hollow", 9.0), ("twins", 12.0)]
    weights = create_df(spark, weights, WEIGHTS_SCHEMA)
    plan = plan_mix(documents, weights, share=0.5)
    allocated_words = count_words_by_source(
        collect_sorted_rows(plan, "source", "taken")
    )
    assert (
        plan.count() == len(rows)
        and allocated_words["hollow"] == allocated_words["unlisted"] == 0
    )
    assert allocated_words == pytest.approx(
        dict(collect_sorted_rows(plan, "source", "target")), abs=0.5
    )

    mixed_df = mix_sources(documents, weights, share=0.5, epoch_column="epoch")
    assert mixed_df.columns == [*documents.columns, "epoch"]
    mixed_rows = collect_sorted_rows(mixed_df, "source", "text", "epoch")
    assert (
        count_words_by_source(
            (source, count_words(text)) for source, text, _ in mixed_rows
        )
        == allocated_words
    )
    duplicate_rows = [row[1:] for row in mixed_rows if row[0] == "twins"]
    assert duplicate_rows == [("a b", 1)] * 2 + [("a b c d", 0)] * 2
