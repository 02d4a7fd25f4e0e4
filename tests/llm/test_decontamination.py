import random
import re

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillscope.llm import decontamination, queries
from tillscope.llm.decontamination import benchmark_overlap, drop_contaminated

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(doc_id, text, items):
    words, item_ids_by_ngram = tokenize(text), {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + 13]), set()
            ).add(item_id)
    overlap, matched_ids = set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                overlap.update(range(start, start + length))
                matched_ids |= ids
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(words),
        len(overlap),
        sorted_ids,
        bool(overlap) and 20 * len(overlap) >= len(words),
    )


def test_contamination_matches_sql_on_sample_data(spark, corpus_tables):
    result = queries.benchmark_contamination(spark, corpus_tables)
    assert_matches_sql(result, queries.BENCHMARK_CONTAMINATION_SQL, corpus_tables)
    assert not result.filter("contaminated").isEmpty()


@pytest.mark.parametrize("bitmap_cells", [1, decontamination.MAX_BITMAP_CELLS])
def test_edge_cases_match_brute_force_for_any_bitmap_size(
    spark, monkeypatch, bitmap_cells
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_CELLS", bitmap_cells)
    rng = random.Random(11)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [
        (n, make_random_text(length))
        for n, length in enumerate([7, 9, 12, 13, 14, 30, 60], start=6)
    ]
    items += [
        (1, "ONE"),
        (2, "漢字  "),
        (3, None),
        (4, "..."),
        (None, generate_text("twice", 15)),
    ]
    items += [
        items[0],
        (6, generate_text("negative", 3)),
        (5, generate_text("long", 70_000)[-200:]),
    ]
    rows = (
        [(n, make_random_text(rng.randint(0, 150))) for n in range(120)]
        + make_edge_case_rows()
        + [(5, "one")]
    )
    result = benchmark_overlap(
        with_conflicting_columns(create_df(spark, rows)),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    expected = [reference_overlap(*row, items) for row in rows]
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(expected, key=repr)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text("item", 20, "south")
    ngram_13, ngram_12 = (
        " ".join(item_text.split()[2 : 2 + length]) for length in (13, 12)
    )
    rows = [
        (1, f"{generate_text(1, 247)} {ngram_13}"),
        (2, f"{generate_text(2, 248)} {ngram_13}"),
        (3, ngram_12),
        (4, None),
        (None, item_text),
        (None, "clean"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows))
    clean_df = drop_contaminated(
        documents, create_df(spark, [(1, item_text)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [*rows[1:4], rows[5]]
    assert drop_contaminated(
        documents, create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(rows)
