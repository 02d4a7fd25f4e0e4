"""Linear-time token counting with greedy longest-match WordPiece tokenization.

The automaton follows Song et al. (2021), "Fast WordPiece Tokenization", except that each state
stores only the number of failure pops. Tokens are never materialized and each byte is read once.
"""

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillscope.llm.columns import to_utf8_bytes, with_struct_fields
from tillscope.llm.tasks import iter_values

# Prefix of word-initial tokens. All others are continuation tokens.
WORD_START = b" "
ROOT, NO_STATE = 0, -1
# Limiting total token bytes bounds the state count, capping the broadcast automaton at about 60 MB.
MAX_VOCABULARY_BYTES = 1 << 22
REMEMBERED_WORDS = 1 << 18
LONGEST_REMEMBERED = 32
COUNTS = ("n_words", "n_tokens", "n_unknown")


def read_vocabulary(name: str, directory: str | None = None) -> list[bytes]:
    """Read the tokens of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``).

    A ``.tiktoken`` file has a base64-encoded token and its rank on each line. Other files are read
    as WordPiece vocabularies with one token per line, where ``##`` marks continuation tokens.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    tokens = [
        line.split()[0] for line in path.read_bytes().splitlines() if line.strip()
    ]
    if path.suffix == ".tiktoken":
        return [base64.b64decode(token) for token in tokens]
    return [
        token[2:] if token.startswith(b"##") else WORD_START + token for token in tokens
    ]


class Automaton(NamedTuple):
    """A vocabulary trie whose transitions (``moves``) are keyed by ``state << 8 | byte``.

    When no transition matches, greedy matching emits ``pops[state]`` tokens and follows the
    failure link to ``failures[state]``, the state for the remaining suffix.
    """

    moves: dict[int, int]
    failures: list[int]
    pops: list[int]

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or zero if greedy matching fails."""
        transitions, failures, pops = self
        state, n_tokens = ROOT, 0
        for byte in WORD_START + word:
            while (next_state := transitions.get(state << 8 | byte)) is None:
                n_tokens += pops[state]
                state = failures[state]
                if state == NO_STATE:
                    return 0
            state = next_state
        while state > ROOT:
            n_tokens += pops[state]
            state = failures[state]
        return n_tokens if state == ROOT else 0


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    tokens = sorted(set(vocabulary) - {b""})
    if sum(map(len, tokens)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY_BYTES} bytes")
    transitions = {}
    children = [[]]
    terminal_states = set()
    for token in tokens:
        state = ROOT
        for byte in token:
            if state << 8 | byte not in transitions:
                transitions[state << 8 | byte] = len(children)
                children[state].append(byte)
                children.append([])
            state = transitions[state << 8 | byte]
        terminal_states.add(state)

    failures = [NO_STATE] * len(children)
    pops = [0] * len(children)
    queue = deque([ROOT])
    while queue:
        parent = queue.popleft()
        for byte in children[parent]:
            queue.append(state := transitions[parent << 8 | byte])
            if state in terminal_states:
                failures[state], pops[state] = ROOT, 1
                continue
            fallback, n_pops = failures[parent], pops[parent]
            while fallback != NO_STATE and fallback << 8 | byte not in transitions:
                fallback, n_pops = failures[fallback], n_pops + pops[fallback]
            if fallback != NO_STATE:
                failures[state], pops[state] = transitions[fallback << 8 | byte], n_pops
    return Automaton(transitions, failures, pops)


class WordTokenCounter(dict):
    """Counts tokens per word, caching recent words because a few common ones dominate most text."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        n_tokens = self.automaton.count(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = n_tokens
        return n_tokens

    def totals(self, text: bytes) -> tuple[int, int, int]:
        token_counts = list(map(self.__getitem__, text.split()))
        n_unknown = token_counts.count(0)
        return len(token_counts), sum(token_counts) + n_unknown, n_unknown


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[bytes], text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Words are split on ASCII whitespace, which adds no tokens, and have no length limit. A word
    that can't be tokenized counts as one unknown token; this never happens if the vocabulary
    covers every byte. Null and empty texts have zero counts. Rows are processed independently.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(vocabulary))
    )
    counts_type = pa.struct([(name, pa.int64()) for name in COUNTS])

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = WordTokenCounter(Automaton(*broadcast_automaton.value))
        for texts in batches:
            yield pa.array(
                [counter.totals(text) for text in iter_values(texts)], counts_type
            )

    return with_struct_fields(
        documents, count_batch_tokens(to_utf8_bytes(text_column)), COUNTS
    )
