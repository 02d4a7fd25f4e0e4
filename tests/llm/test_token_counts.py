import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillscope.llm import queries, token_counts
from tillscope.llm.token_counts import (
    WordTokenCounter,
    build_automaton,
    count_tokens,
    read_vocabulary,
)


def count_greedy_tokens(word, vocabulary):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                n
                for n in range(min(len(remaining), 64), 0, -1)
                if remaining[:n] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def reference_counts(rows, vocabulary):
    for doc_id, text in rows:
        counts = [
            count_greedy_tokens(word, vocabulary)
            for word in (text or "").encode().split()
        ]
        yield doc_id, len(counts), sum(max(count, 1) for count in counts), counts.count(
            0
        )


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.sets(st.from_regex(b" ?[ab]{0,4}", fullmatch=True), min_size=6),
    st.text("ab", max_size=12),
)
def test_automaton_matches_greedy_tokenization(vocabulary, word):
    assert build_automaton(vocabulary).count(word.encode()) == count_greedy_tokens(
        word.encode(), vocabulary
    )


def test_sample_corpus_counts_match_greedy_tokenization(spark, corpus_tables):
    rows = read_rows(corpus_tables, "documents", "doc_id", "text")
    expected = reference_counts(rows, set(read_vocabulary(queries.VOCABULARY)))
    assert_same_rows(queries.document_tokens(spark, corpus_tables), expected)


def test_counts_match_wordpiece_tokenizer(tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 5)
    vocabulary = "[UNK] la lami mi ta ro z zé ##la ##mi ##m ##ita ##ta ##taro ##ro ##zé ##é".split()
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece({token: n for n, token in enumerate(vocabulary)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    text = generate_text(1, 2000, "south")
    tokens = tokenizer.encode(text).tokens
    counter = WordTokenCounter(
        build_automaton(read_vocabulary("vocab.txt", str(tmp_path)))
    )
    assert counter.totals(text.encode()) == (2000, len(tokens), tokens.count("[UNK]"))
    assert len(counter) <= 5


def test_counts_tokens_in_edge_case_rows(spark):
    vocabulary = {b" ", b" sk", b"sk", b"vik", b"hol", b"holgar", b"a", b"aaab"}
    rows = [*make_edge_case_rows(), (1, "a" * 20_000)]
    result_df = count_tokens(
        with_conflicting_columns(create_df(spark, rows)), vocabulary
    )
    assert_same_rows(
        result_df.select("doc_id", *token_counts.COUNTS),
        reference_counts(rows, vocabulary),
    )


def test_rejects_oversized_vocabulary():
    with pytest.raises(ValueError, match="at most"):
        build_automaton([b"a" * (token_counts.MAX_VOCABULARY_BYTES + 1)])
