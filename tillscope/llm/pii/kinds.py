"""PII kind definitions, with the patterns and validators used by the labelers.

Patterns are Java regular expressions. Their unbounded quantifiers are possessive and start only at
the beginning of a run, so matching takes linear time and constant stack space on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

NEVER_MATCH_PATTERN = "(?!)"


@dataclass(frozen=True)
class PiiKind:
    """A candidate pattern for one kind of PII, with its positive and negative signals.

    With ``by_rule``, a candidate that passes ``is_valid`` is PII regardless of the labeler votes.
    ``layout``, ``listed`` and ``placeholder`` are matched against the candidate, and the words in
    ``cues`` against the text just before it. ``needs`` is a prefilter: text that doesn't match it
    cannot contain a candidate.
    """

    name: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    cues: str
    layout: str = NEVER_MATCH_PATTERN
    listed: str = NEVER_MATCH_PATTERN
    placeholder: str = NEVER_MATCH_PATTERN
    by_rule: bool = False


def one_of(words: str) -> str:
    """Build a regex alternation from whitespace-separated words; underscores become spaces."""
    return f"(?:{'|'.join(words.split()).replace('_', ' ')})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    terms = transform(
        split(reverse(_extract_digits(value)), ""),
        lambda digit, index: when(index % 2 == 0, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(_has_digit_count(14, 19)(value), passes_luhn).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""
    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(
        split(rearranged, ""), lambda char: conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


# Common given names and titles in English, German, French and Spanish.
GIVEN_NAMES = one_of("""
Adam Alejandro Alexander Alice Amanda Andrea Andreas Andrew Anna Anthony Antoine Antonio Barbara
Benjamin Brian Camille Carlos Carmen Catherine Charles Charlotte Christian Christine Christopher
Claire Daniel David Diego Elizabeth Emily Emma Felix Francisco François George Hannah Hans Helen
Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia
Julien Jürgen Karen Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret
Maria Marie Mary María Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Pablo
Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sofía Sophie Stefan
Steven Susan Sylvie Thomas Ursula William Wolfgang
""")
TITLES = one_of(
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
# Words indicating that a name refers to a place or an organisation.
INSTITUTIONS = one_of("""
Airport Avenue Bank Bridge Center College Company Foundation Hospital Hotel Inc Institute Island
Library Ltd Museum Park Road School Square Street University
""")
STREET_TYPES = one_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
)
TOP_LEVEL_DOMAINS = one_of(
    "at au be ca ch co com de edu es eu fr gov info io it mx net nl org uk us"
)
ROLE_MAILBOXES = one_of(
    "admin contact git info no-reply noreply postmaster sales support user"
)
CALLING_CODES = one_of(
    "1 7 27 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 91"
)

_DIGIT = "[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_REPEATED_DIGIT = r"^\D*+(\d)(?:\D*+\1)*+$"
_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_CUES = "call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
_HOST_CUES = "address client host ip login server visitor"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=isnotnull,
        cues=_MAIL_CUES,
        layout="^[A-Za-z]++[._][A-Za-z0-9]++@",
        listed=rf"(?i)\.{TOP_LEVEL_DOMAINS}$",
        placeholder=f"(?i)^{ROLE_MAILBOXES}@",
        by_rule=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGIT,
        is_valid=_matches(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        cues=_HOST_CUES,
        layout=r"^(?=.{9,15}$)[1-9][0-9]*(?:\.(?:0|[1-9][0-9]*)){3}$",
        placeholder=r"^(?:0|10|127|192\.168|255)\.",
        by_rule=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=_DIGIT,
        is_valid=_is_card,
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        layout=r"^\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
        listed=r"^(?=.{14,23}$)(?:2[2-7]|3[4-8]|4|5[1-5]|6011|62|65)",
        placeholder=rf"{_REPEATED_DIGIT}|^.{{0,12}}$",
        by_rule=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGIT,
        is_valid=_has_digit_count(10, 15),
        cues=_PHONE_CUES,
        layout=r"^\+\d{1,3} \(?\d{1,4}\)?(?:[ -]\d{2,8}){1,4}$",
        listed=rf"^\+{CALLING_CODES}.{{7}}",
        placeholder=rf"{_REPEATED_DIGIT}|^\+\d++(?:\.\d++)?$",
        by_rule=True,
    ),
    PiiKind(
        "email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
        needs=r"at[\])]",
        is_valid=_matches("[A-Za-z]{2}$"),
        cues=_MAIL_CUES,
        listed=rf"(?i)\b{TOP_LEVEL_DOMAINS}$",
        placeholder=f"(?i)^{ROLE_MAILBOXES}{_AT}",
    ),
    PiiKind(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        needs=":",
        is_valid=_matches(r"^(?:\w+:){7}\w+$|^(?=.*\d)(?:\w+:)+(?::\w+)+$"),
        cues=_HOST_CUES,
        listed=r"^2\p{XDigit}{3}:",
        placeholder=r"(?i)^fe80:|^\w\w?(?::\w\w)+$",
    ),
    PiiKind(
        "phone",
        r"(?=[(\d])(?<![\w+.-])"
        r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,4})(?!\d)",
        needs=_DIGIT,
        is_valid=_has_digit_count(10, 12),
        cues=_PHONE_CUES,
        layout=r"^\([2-9]\d\d\) [2-9]\d\d-\d{4}$|^0\d(?: \d\d){4}$",
        placeholder=_REPEATED_DIGIT,
    ),
    PiiKind(
        "ssn",
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        needs=_DIGIT,
        is_valid=_matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        cues="social_security ssn taxpayer",
        placeholder=f"{_REPEATED_DIGIT}|123-45-6789",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        is_valid=_is_iban,
        cues="account bank compte cuenta iban konto transfer",
        listed=f"^{one_of('AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE')}",
    ),
    PiiKind(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}}+(?: {_NAME}){{1,3}} {STREET_TYPES}\b",
        needs=_DIGIT,
        is_valid=_matches("^[1-9]"),
        cues="address deliver home live lives moved resides ship",
    ),
    PiiKind(
        "name",
        rf"(?=[A-Z\xC0-\xDE])(?<!\p{{L}})"
        rf"(?:(?={_NAME} \p{{Lu}}){GIVEN_NAMES} |(?<=\b{TITLES}\.? )){_NAME}(?: {_NAME})?",
        needs=r"[A-Z]",
        is_valid=_matches(r"^(?!(\S+) \1\b)"),
        cues=f"{TITLES} author contact customer dear name named patient regards signed sincerely",
        listed=f"^{GIVEN_NAMES} ",
        placeholder=rf" {INSTITUTIONS}\b",
    ),
)
RULE_KINDS = tuple(kind.name for kind in KINDS if kind.by_rule)
