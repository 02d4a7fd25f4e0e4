"""Statistical randomness tests that distinguish random keys from words and identifiers.

A token is interpreted in the smallest encoding that contains its characters. Chi-squared, runs and
serial-correlation tests check that it is consistent with a uniform sample from that alphabet.
These tests have low power on short words, so a token is scored under the opposite null hypothesis:
the probability that ordinary text of the same length would look at least as random.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from tillscope.llm.distributions import chi_square_cdf, normal_tail

# A random key fails any one test with about this probability.
SIGNIFICANCE = 1e-4
# The index of coincidence of ordinary text, followed by the rates at which adjacent characters
# change class in single-case and mixed-case identifiers.
TEXT_COINCIDENCE = 0.06
ONE_CASE_CHANGES = 0.2
MIXED_CASE_CHANGES = 0.35


def _character_class(character: str) -> int:
    return character.isdigit() + 2 * character.islower() + 3 * character.isupper()


class Encoding:
    """An alphabet and its character classes: digits, lowercase, uppercase and symbols.

    A single-class alphabet is split into two halves so that the runs test still applies.
    """

    def __init__(self, name: str, alphabet: str):
        self.name = name
        self.size = len(alphabet)
        self.characters = frozenset(alphabet)
        classes = [_character_class(character) for character in alphabet]
        self.has_classes = len(set(classes)) > 1
        if not self.has_classes:
            classes = [2 * value // self.size for value in range(self.size)]
        self.to_values = bytes.maketrans(alphabet.encode(), bytes(range(self.size)))
        self.to_classes = bytes.maketrans(alphabet.encode(), bytes(classes))
        self.class_shares = [
            class_size / self.size for class_size in Counter(classes).values()
        ]
        is_mixed_case = alphabet not in (alphabet.lower(), alphabet.upper())
        self.text_changes = MIXED_CASE_CHANGES if is_mixed_case else ONE_CASE_CHANGES
        # Text that happens to fit a small alphabet still has non-uniform character frequencies.
        self.text_coincidence = max(TEXT_COINCIDENCE, 1.7 / self.size)


_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Ordered by ascending alphabet size.
ENCODINGS = (
    Encoding("decimal", string.digits),
    Encoding("hex", string.digits + "abcdef"),
    Encoding("hex", string.digits + "ABCDEF"),
    Encoding("letters", string.ascii_lowercase),
    Encoding("letters", string.ascii_uppercase),
    Encoding("base32", string.ascii_lowercase + "234567"),
    Encoding("base32", string.ascii_uppercase + "234567"),
    Encoding("base36", string.digits + string.ascii_lowercase),
    Encoding("base36", string.digits + string.ascii_uppercase),
    Encoding("base52", string.ascii_uppercase + string.ascii_lowercase),
    Encoding("base62", _BASE62),
    Encoding("base64", _BASE62 + "+/"),
    Encoding("base64", _BASE62 + "-_"),
)


class TokenStatistics(NamedTuple):
    """Per-token statistics used by the randomness tests."""

    length: int
    equal_pairs: int
    class_changes: int
    serial_correlation: float


def infer_encoding(token: str) -> Encoding | None:
    characters = set(token)
    for encoding in ENCODINGS:
        if characters <= encoding.characters:
            return encoding
    return None


def measure(token: str, encoding: Encoding) -> TokenStatistics:
    token_bytes = token.encode()
    values = token_bytes.translate(encoding.to_values)
    classes = token_bytes.translate(encoding.to_classes)
    length, total = len(values), sum(values)
    mean = total / length
    sum_of_squares = math.sumprod(values, values) - total * mean
    lag_product_sum = math.sumprod(values[1:], values[:-1]) + (length - 1) * mean**2
    lag_product_sum -= mean * (2 * total - values[0] - values[-1])
    counts = list(map(values.count, set(values)))
    equal_pairs = (math.sumprod(counts, counts) - length) // 2
    class_changes = sum(map(operator.ne, classes, classes[1:]))
    return TokenStatistics(
        length,
        equal_pairs,
        class_changes,
        lag_product_sum / sum_of_squares if sum_of_squares else 1.0,
    )


def uniformity_test(stats: TokenStatistics, encoding: Encoding) -> float:
    """Return the p-value of Pearson's chi-squared test for uniform character frequencies."""
    chi_square = (
        encoding.size * (2 * stats.equal_pairs / stats.length + 1) - stats.length
    )
    return 1 - chi_square_cdf(chi_square, encoding.size - 1)


def runs_test(stats: TokenStatistics, encoding: Encoding) -> float:
    """Return the two-sided p-value for the number of character-class runs."""
    p_same_pair, p_same_triple = (
        sum(share**n for share in encoding.class_shares) for n in (2, 3)
    )
    n_pairs = stats.length - 1
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return 2 * normal_tail(
        abs(stats.class_changes - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_test(stats: TokenStatistics) -> float:
    """Return the two-sided p-value for the lag-1 serial correlation of the characters."""
    deviation = stats.serial_correlation + 1 / stats.length
    return 2 * normal_tail(abs(deviation) * math.sqrt(stats.length))


def _text_uniformity_p_value(stats: TokenStatistics, encoding: Encoding) -> float:
    """Return the lower tail of a scaled chi-squared moment-matched to equal-pair counts in text."""
    rate = encoding.text_coincidence
    mean = math.comb(stats.length, 2) * rate
    # The second term accounts for geometrically decaying letter frequencies.
    variance = mean * (1 - rate) + 2 * math.comb(stats.length, 3) * rate**2
    scale = variance / (2 * mean)
    return chi_square_cdf((stats.equal_pairs + 0.5) / scale, mean / scale)


def _text_runs_p_value(stats: TokenStatistics, encoding: Encoding) -> float:
    mean = (stats.length - 1) * encoding.text_changes
    stddev = math.sqrt(mean * (1 - encoding.text_changes))
    return normal_tail((stats.class_changes - 0.5 - mean) / stddev)


def chance_by_counts(
    encoding: Encoding, length: int, equal_pairs: int, class_changes: int
) -> float:
    """Return the p-value for a token with these counts, assuming it passes the serial test."""
    stats = TokenStatistics(
        length, equal_pairs, class_changes, serial_correlation=math.nan
    )
    if min(uniformity_test(stats, encoding), runs_test(stats, encoding)) < SIGNIFICANCE:
        return 1.0
    p_value = _text_uniformity_p_value(stats, encoding)
    if not encoding.has_classes:
        return p_value
    # Combine the two p-values with Fisher's method.
    product = p_value * _text_runs_p_value(stats, encoding)
    return product * (1 - math.log(product)) if product else 0.0


def text_p_value(
    token: str,
    encoding: Encoding,
    p_value_func: Callable[..., float] = chance_by_counts,
) -> float:
    """Return the p-value under the ordinary-text hypothesis, or 1 if any randomness test fails.

    Many tokens have the same counts, so pass a cached :func:`chance_by_counts` for speed.
    """
    stats = measure(token, encoding)
    if serial_test(stats) < SIGNIFICANCE:
        return 1.0
    return p_value_func(encoding, stats.length, stats.equal_pairs, stats.class_changes)
