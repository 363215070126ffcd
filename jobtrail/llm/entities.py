"""Detect PII and secrets in text, and format their replacement values."""

import ipaddress
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobtrail.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from jobtrail.llm.names import GIVEN_NAMES, INTRODUCTION_PATTERN, TITLES


class Mention(NamedTuple):
    """The character span of a detected entity. ``value`` is its normalized form."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum mod 10, which is 0 if the card number's check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum mod 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(text: str) -> str:
    return "".join(str(int(character)) for character in text if character.isdecimal())


def _parse_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if "2" <= digits[:1] <= "6" and not luhn_remainder(digits) else None


def _parse_iban(text: str) -> str | None:
    iban = text.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _parse_ip_address(text: str) -> str | None:
    try:
        return str(ipaddress.ip_address(text))
    except ValueError:
        return None


# Prefixes of well-known access key formats.
KEY_PREFIX_PATTERN = "AKIA|ASIA|gh[pousr]_|sk-|xox[abprs]-"

_OPENS = r"(?<!\w|\d[.,-])"
_CLOSES = r"(?!\w|[.,-]\d)"
_SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)
_ASSIGNMENT_PATTERN = r""" ?(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))"""
_SECRET_VALUE_PATTERN = r"[\w+/](?:[^\s\"'&,;<>]{4,}[\w+/=])"

# (kind, pattern, parser) entries. The capture group is the span to replace, and the parser returns its
# normalized value, or None for a false positive. For equal start offsets, the earlier entry takes priority.
_DETECTORS: list[tuple[str, regex.Pattern, Callable[[str], str | None]]] = [
    (kind, regex.compile(pattern), parser)
    for kind, pattern, parser in [
        (
            "secret",
            rf"\b((?:{KEY_PREFIX_PATTERN})(?=[\w-]{{0,200}}[A-Z0-9])[\w-]{{16,200}})(?!\w)",
            str,
        ),
        (
            "secret",
            f"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}({_SECRET_VALUE_PATTERN})",
            str,
        ),
        ("secret", r"\bBearer ([\w.~+/-]{19,}[\w+/]=*)", str),
        ("secret", r"://[^\s/:@]*:(?=[^\s/@]*\w)([^\s/?#@]+)@", str),
        (
            "email",
            r"(?<![\w%+-])(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\pL{2,24})\b",
            str.lower,
        ),
        (
            "iban",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
            _parse_iban,
        ),
        (
            "card",
            rf"{_OPENS}(\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}){_CLOSES}",
            _parse_card_number,
        ),
        (
            "card",
            rf"{_OPENS}(\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_CLOSES}",
            _parse_card_number,
        ),
        ("national_id", rf"{_OPENS}(\d{{3}}-\d\d-\d{{4}}){_CLOSES}", _extract_digits),
        (
            "ipv4",
            r"(?<!\w|\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)",
            _parse_ip_address,
        ),
        (
            "ipv6",
            r"(?i)(?<![\w:])([0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
            _parse_ip_address,
        ),
        (
            "phone",
            rf"(?<!\w)((?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}){_CLOSES}",
            _extract_digits,
        ),
        (
            "phone",
            rf"(?<!\w)\+(?:\d{{1,3}}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){{6,11}}){_CLOSES}",
            _extract_digits,
        ),
    ]
]


def _case_variants_pattern(words: Iterable[str]) -> str:
    return "|".join(
        variant for word in words for variant in (word.title(), word.upper())
    )


_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\pL{1,40}(?:-\p{Lu}\pL{1,40})?\b"
_SURNAME_PATTERN = rf" (?:\p{{Lu}}\. )?(?P<surname>{_NAME_PATTERN})"
_CAPITALIZED_WORD_RE = regex.compile(rf"\b{_NAME_PATTERN}")
_PERSON_RE = regex.compile(
    rf"\b(?:(?P<title>{_case_variants_pattern(TITLES)})\.? (?:(?P<given_name>{_NAME_PATTERN}) )?"
    rf"|(?P<given_name>{_case_variants_pattern(GIVEN_NAMES)}) )(?:\p{{Lu}}\. )?(?P<surname>{_NAME_PATTERN})"
    rf"|\b{INTRODUCTION_PATTERN} (?!(?:{_case_variants_pattern(TITLES)})\b)(?P<given_name>{_NAME_PATTERN})(?:{_SURNAME_PATTERN})?"
    rf"|\b(?P<given_name>{_NAME_PATTERN}){_SURNAME_PATTERN}(?=\"? <[^\s<>]+@)"
)

# Matches every line that could contain a mention, and is much cheaper than running the detectors.
_PREFILTER_PATTERN = (
    rf"[\p{{Nd}}@:=]|{KEY_PREFIX_PATTERN}|Bearer |{INTRODUCTION_PATTERN} "
    rf"|(?:{_case_variants_pattern([*TITLES, *GIVEN_NAMES])})[. ]"
)
_FIXED_FORMAT_KINDS = ("phone", "card", "national_id", "iban")


def _find_line_mentions(line: str, offset: int) -> Iterator[Mention]:
    for kind, pattern, parser in _DETECTORS:
        for match in pattern.finditer(line):
            if value := parser(match[1]):
                yield Mention(
                    offset + match.start(1), offset + match.end(1), kind, value
                )
    for match in _PERSON_RE.finditer(line):
        parts = {part: text.lower() for part, text in match.groupdict().items() if text}
        gender = TITLES.get(parts.pop("title", None)) or GIVEN_NAMES.get(
            parts.get("given_name")
        )
        for kind, value in parts.items():
            yield Mention(
                offset + match.start(kind),
                offset + match.end(kind),
                kind,
                value,
                gender,
            )


def _expand_and_resolve_mentions(text: str, mentions: list[Mention]) -> list[Mention]:
    """Add other occurrences of the detected names, then resolve overlapping spans."""
    names = {m.value: m for m in mentions if m.kind in ("given_name", "surname")}
    for match in _CAPITALIZED_WORD_RE.finditer(text) if names else ():
        if name_mention := names.get(match[0].lower()):
            mentions.append(name_mention._replace(start=match.start(), end=match.end()))
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda m: m.start):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping


def find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Return each text's non-overlapping mentions by row index, omitting rows with none."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_offsets = line_lists.offsets.to_numpy()
    row_ids = offsets_to_segment_ids(row_offsets)
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    mentions_by_row = defaultdict(list)
    for line_idx in np.flatnonzero(pc.match_substring_regex(lines, _PREFILTER_PATTERN)):
        row = int(row_ids[line_idx])
        for mention in _find_line_mentions(
            lines[line_idx].as_py(),
            line_starts[line_idx] - line_starts[row_offsets[row]],
        ):
            mentions_by_row[row].append(mention)
    return {
        row: _expand_and_resolve_mentions(texts[row].as_py(), mentions)
        for row, mentions in mentions_by_row.items()
    }


def apply_original_format(original: str, kind: str, value: str) -> str:
    """Format ``value`` with the separators, digit script and case of the ``original`` mention."""
    if kind in _FIXED_FORMAT_KINDS:
        new_chars = iter(value)
        formatted = (
            _match_digit_script(old, next(new_chars, "")) if old.isalnum() else old
            for old in original
        )
        return "".join(
            [*formatted, *(_match_digit_script(original[-1], new) for new in new_chars)]
        )
    if kind == "secret":
        return value
    if original.isupper():
        return value.upper()
    if kind in ("given_name", "surname"):
        return value.title()
    char_pairs = zip(original.ljust(len(value)), value)
    return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)


def _match_digit_script(old: str, new: str) -> str:
    if old.isdecimal() and new.isdecimal():
        return chr(ord(old) - unicodedata.decimal(old) + int(new))
    return new
