"""Candidate span generation and feature extraction for PII detection.

All regex patterns are written to match in linear time and constant stack space on any input.
"""

import string
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.llm.expressions import bind_once, prefix_scan

CONTEXT_CHARS = 32
CANDIDATES_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates. Texts are prefiltered on any of the ``clues``."""

    kind: str
    clues: Sequence[str]
    pattern: str


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted_digits = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
        )
        % 10
        == 0
    )


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum of an IBAN (ISO 13616), which is 1 for a valid IBAN."""
    characters = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), value.substr(1, 4)), F.lit("[0-9A-Z]"), 0
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LOCAL_PART = "[A-Za-z0-9._%+-]"

# Formats that are always treated as PII if they pass validation, listed in output order.
STRICT_GENERATORS = [
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", string.digits, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
    ),
    CandidateGenerator("card", string.digits, r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]"),
]
VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(f"^{_OCTET}$")
    ),
    "card": lambda value: F.length(_extract_digits(value)).between(14, 19)
    & _passes_luhn(value),
    "phone": lambda value: F.length(_extract_digits(value)).between(10, 15),
}

_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

# Loose formats, whose candidates may overlap each other or strict matches and are often false positives:
# national phone numbers, ID numbers, bank accounts, obfuscated email addresses, MAC and IPv6
# addresses, and API keys or passwords, either standalone or in key-value assignments.
LOOSE_GENERATORS = [
    CandidateGenerator(
        "telephone",
        string.digits,
        r"(?:\([0-9]{2,5}\) ?[0-9]|[0-9](?<!\w.))(?:[ ./-]?[0-9]){5,14}(?![0-9])",
    ),
    CandidateGenerator(
        "identity",
        string.digits,
        r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "account",
        string.digits,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "mailbox",
        ["dot", "DOT", "at]", "at)", "at}", "AT]", "AT)", "AT}", " @ "],
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "device",
        ":",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "secret",
        [*string.digits, "AKIA", "ASIA"],
        r"(?<![\w-])(?=[\w-]{12})(?=[\w-]*[0-9]|[A-Z]{16})[\w-]++",
    ),
    CandidateGenerator("secret", ":=", r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+"""),
]

# Keywords that indicate the PII kind when they appear shortly before a candidate (English, German, French, Spanish).
CONTEXT_KEYWORDS = {
    "telephone": "tel|tél|phone|telephone|téléphone|telefon|teléfono|call|mobile|móvil|handy|cell|fax|dial",
    "identity": "ssn|social security|taxpayer|tax id|national id|passport|ausweis|passeport|pasaporte",
    "account": "iban|account|konto|compte|cuenta|bank|transfer",
    "mailbox": "e-?mail|mail|contact|kontakt|write|reach|courriel|correo",
    "device": "mac|ip|ipv6|host|address|device|client",
    "secret": "password|passwd|pwd|passwort|passe|contraseña|secret|token|key|apikey|bearer|credentials?",
}
# Keywords that precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|issn|doi|version|build|release|commit|sha|sha1|sha256|md5|checksum|hash|ref|reference|"
    "serial|sku|part|item|model|ticket|tracking|case|patent|page|pages|total|price|amount|date|timestamp|uuid"
)
# API key prefixes used by common services.
API_KEY_PREFIXES = (
    "A[KS]IA[A-Z0-9]{16}$|gh[opsu]_|github_pat_|[sr]k[-_]|xox[abprs]-|AIza|eyJ"
)

COUNT_FEATURE_PATTERNS = [
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    "[0-9]+",
    "[0-9][A-Za-z]",
    r"[^\w ./:-]",
]
SHAPE_FEATURE_PATTERNS = [
    "^[0-9a-fA-F-]+$",
    f"^(?:{API_KEY_PREFIXES})",
    r"^(?:19|20)[0-9]{2}([./-])[01][0-9]\1[0-3][0-9]|^[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}",
    r"^(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|(?:1-)?[0-9]{3}([.-])[0-9]{3}\1)[0-9]{4}$",
    "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "^0",
    r"(?i)[\[({]at[\])}]",
    r"(?i)\b(?:com|org|net|edu|gov|io|uk|de|fr|es)$",
]


def candidates(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    """Return all candidates with their kind, start and exclusive end in code points, value and surrounding context."""
    matches_by_clues: dict[tuple[str, ...], list[Column]] = {}
    for generator in generators:
        matches_by_clues.setdefault(tuple(generator.clues), []).append(
            _extract_matches(text, generator)
        )
    empty_array = F.array().cast(CANDIDATES_SCHEMA)
    groups = [
        F.when(reduce(or_, map(text.contains, clues)), F.concat(*matches))
        for clues, matches in matches_by_clues.items()
    ]
    return F.concat(*(group.otherwise(empty_array) for group in groups))


def passes_check(candidate: Column) -> Column:
    """Return whether a strict-format candidate passes the validator for its kind."""
    return reduce(
        or_,
        (
            (candidate["kind"] == kind) & validator(candidate["value"])
            for kind, validator in VALIDATORS.items()
        ),
    )


def features(candidate: Column) -> Column:
    """Build a feature vector from a loose candidate's format and context."""
    kind, value, left_context, right_context = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(words: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\n0-9]{{0,16}}\z"
        )

    feature_columns = [
        *(kind == name for name in CONTEXT_KEYWORDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in COUNT_FEATURE_PATTERNS),
        *(value.rlike(pattern) for pattern in SHAPE_FEATURE_PATTERNS),
        *(
            F.length(F.regexp_extract(text, "^[0-9]*", 0))
            for text in (value, F.reverse(value))
        ),
        (kind == "account") & (iban_remainder(value) == 1),
        reduce(
            or_,
            (
                (kind == name) & is_preceded_by(words)
                for name, words in CONTEXT_KEYWORDS.items()
            ),
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        left_context.rlike(r"""[=:] ?["']?\z"""),
        left_context.rlike(r"(?:[0-9)] ?|\w[./-]|[+#$€£] ?)\z"),
        right_context.rlike(r"^(?:[ ./-]?[0-9]|[:,][0-9]|[/@_-]?[A-Za-z]| ?[%$€£])"),
    ]
    return F.array(*(column.cast("double") for column in feature_columns))


def _extract_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Extract regex matches, deriving end offsets from the cumulative lengths of alternating gaps and matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = F.get(matches, i)
            context = F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(
                F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)
            )
            return F.struct(
                F.lit(generator.kind), end - F.length(value), end, value, *context
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_candidate
        ).cast(CANDIDATES_SCHEMA)

    def to_candidates(matches: Column) -> Column:
        candidate_spans = bind_once(
            F.split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidate_spans).otherwise(
            F.array().cast(CANDIDATES_SCHEMA)
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), to_candidates
    )
