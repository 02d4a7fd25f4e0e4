import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tillscope.llm import language, queries
from tillscope.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(10)]
    return train_language_model(
        create_df(spark, [*rows, (None, "north"), ("abc", None)], LABELLED_SCHEMA)
    )


def test_accuracy_on_held_out_documents(spark, corpus_tables):
    labels = dict(read_rows(corpus_tables, "documents", "doc_id", "lang"))
    rows = collect_sorted_rows(queries.document_languages(spark, corpus_tables))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[n] == predicted for n, held_out, predicted, _ in rows if held_out]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["leak" if zlib.crc32(b"%d" % n) % 4 == 2 else "north" for n in range(20)]
    tables_dir = write_tables(
        tmp_path, [(n, generate_text(n, 20), label) for n, label in enumerate(labels)]
    )
    assert set(
        collect_sorted_rows(queries.document_languages(spark, tables_dir), "lang_pred")
    ) == {("north",)}


def test_batching_preserves_all_ngrams(monkeypatch):
    def count_ngram_buckets():
        batches = language.ngram_batches(
            [generate_text(1, 200, "east").encode(), b"", b"a"], 18
        )
        return Counter(
            bucket for batch in batches for bucket in batch.buckets.ravel().tolist()
        )

    expected = count_ngram_buckets()
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert count_ngram_buckets() == expected


def test_handles_edge_case_rows(spark, model):
    mixed_text = (
        generate_text(1, 500, "north") + " " + generate_text(2, 30_000, "south")
    )
    documents = with_conflicting_columns(
        create_df(spark, [*make_edge_case_rows(), (1, mixed_text)])
    )
    result = identify_language(documents, model)
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(result, "doc_id", "lang_pred", "score", "key")
    }
    assert result.count() == len(make_edge_case_rows()) + 1
    assert {predictions[n] for n in (9001, 9002, 9003, 9004)} == {("und", 0.0, "mine")}
    assert [predictions[n][0] for n in (1, 9007, None)] == ["south", "north", "north"]
    assert get_executed_plan(result).count(
        "predict("
    ) == 1 and "Exchange" not in get_executed_plan(result)

    identified_df = drop_unidentified(documents, model)
    assert identified_df.columns == documents.columns
    assert {n for (n,) in collect_sorted_rows(identified_df, "doc_id")} - {
        9005,
        9006,
    } == {1, 9007, 9008, None, -5}


def test_rejects_unknown_scripts_but_allows_short_quotations(spark):
    rows = [
        (generate_text(n, 400, lang), lang)
        for lang in ("north", "south")
        for n in range(10)
    ]
    latin_model = train_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    non_latin_texts = [
        generate_text(1, 300, "east"),
        "".join(map(chr, range(0x4E00, 0x5000))),
    ]
    latin_texts = [
        generate_text(21, 300),
        f"{generate_text(22, 300, 'south')} {generate_text(23, 30, 'east')}",
    ]
    documents = create_df(spark, list(enumerate(non_latin_texts + latin_texts)))
    assert collect_sorted_rows(drop_unidentified(documents, latin_model), "doc_id") == [
        (2,),
        (3,),
    ]
    scores = dict(
        collect_sorted_rows(
            identify_language(documents, latin_model), "doc_id", "score"
        )
    )
    assert max(scores[0], scores[1]) < 0.25 and 0.85 < scores[3] < scores[2] == 1


def test_breaks_ties_alphabetically(spark):
    documents = create_df(
        spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    result = identify_language(documents, train_language_model(documents))
    assert collect_sorted_rows(result, "lang_pred", "score") == [("a", 0.5)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    documents = create_df(
        spark, [("words", None), ("123", None), (None, None)], LABELLED_SCHEMA
    )
    empty_model = train_language_model(documents)
    assert (
        collect_sorted_rows(
            identify_language(documents, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
    assert collect_sorted_rows(drop_unidentified(documents, empty_model), "text") == [
        ("words",)
    ]


def test_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            create_df(spark, [("a", lang) for lang in "xyz"], LABELLED_SCHEMA),
            hash_bits=24,
        )
