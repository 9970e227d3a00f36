"""Candidate PII span detection and labeling functions for weak supervision.

Candidates are found with permissive regexes. Each labeler votes 1 (PII), -1 (non-PII) or 0
(abstain). Individual labelers are noisy, so ``pii`` estimates the reliability of each one. All
scans run in time linear in the text length.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret", "name", "address")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter covering every numeric pattern below, so they only run on the regions it matches.
_NUMERIC_PATTERN = re.compile(r"[0-9+(][0-9+ ().-]{6,}")
_BASE_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OTHER_NUMBER_PATTERNS = {
    "phone": re.compile(r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
_SECRET_PATTERN = re.compile(r"[A-Za-z0-9_-]{20,}")
_ADDRESS_PATTERN = re.compile(r"[0-9](?<!\w.)[0-9]{0,4}(?: [A-Z][a-z]++){2,4}")
_NAME_PATTERN = re.compile(r"[A-Z](?<!\w.)[a-zß-öø-ÿ]++(?: [A-Z][a-zß-öø-ÿ]++){1,3}")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 3

_STRICT_PATTERNS = {
    "phone": re.compile(r"\([2-9]\d\d\) ?\d{3}-\d{4}|[2-9]\d\d([.-])\d{3}\1\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "secret": re.compile(
        r"[0-9a-f]{32,64}|[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z]).{20,100}"
    ),
}
_NON_PII_PATTERN = re.compile(
    r"(?:19|20)\d\d-[01]\d-[0-3]\d.*|\+?(\d)(?:\1|[ ().-])++|\d{1,2}(?: \d{1,2})++"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[a-z0-9]{1,12}(?:[_-][a-z0-9]{1,12}){3,}"
)

# Gazetteers: known prefixes and keywords for values of each kind.
_KNOWN_PREFIXES = {
    "card": ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65"),
    "phone": (
        "+1",
        "+33",
        "+34",
        "+39",
        "+44",
        "+49",
        "+55",
        "+7",
        "+81",
        "+86",
        "+91",
    ),
    "secret": (
        "AIza",
        "AKIA",
        "ASIA",
        "eyJ",
        "ghp_",
        "glpat-",
        "hf_",
        "sk-",
        "sk_live_",
        "xox",
    ),
}
_KNOWN_WORDS = {
    "email": "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex",
    "name": """
        alice ana anna barbara bob carlos carmen charles daniel david elena elizabeth emma hans
        ivan james jane jean jennifer john jose josé juan julia klaus laura linda luis maria marie
        mary michael olga patricia paul peter pierre richard robert sarah sophie susan thomas
        william
    """,
    "address": "ave avenue blvd boulevard court drive lane place rd road square st street way",
}
_PUBLIC_PREFIXES = {
    "email": (
        "abuse@",
        "admin@",
        "info@",
        "no-reply@",
        "noreply@",
        "postmaster@",
        "support@",
    ),
    "ip": ("0.", "127.", "255."),
    "card": ("978", "979"),
    "phone": ("800", "(800)", "888", "(888)"),
}
_PUBLIC_WORDS = frozenset("""
    bank city college commons company county foundation general group hospital institute license
    limited museum national public republic saint school society states united university
    """.split())

# Preceding context words that indicate each kind of PII, and those that indicate non-PII.
_PII_CONTEXT_WORDS = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "national_id": "passport security social ssn taxpayer",
    "secret": "apikey auth bearer credential key passwd password secret token",
    "name": "called dear dr frau herr madame monsieur mr mrs ms name named señor señora signed",
    "address": "address adresse deliver dirección lives living resides ship",
}
_NON_PII_CONTEXT_WORDS = frozenset(
    "build checksum commit doi hash invoice isbn licensed md order release sha sku version".split()
)


def _build_word_sets(words_by_kind: dict[str, str]) -> dict[str, frozenset[str]]:
    return {kind: frozenset(words_by_kind.get(kind, "").split()) for kind in KINDS}


_KNOWN_WORD_SETS = _build_word_sets(_KNOWN_WORDS)
_CUE_SETS = _build_word_sets(_PII_CONTEXT_WORDS)


class Candidate(NamedTuple):
    """A span with code point offsets, its matched ``value`` and the context ``before`` it.

    A ``base`` span is an email address, IPv4 address, card number or international phone number
    that passes validation for its kind.
    """

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: str


def find_candidates(text: str) -> list[Candidate]:
    """Return candidate spans sorted by start, then kind. Only base spans may overlap each other."""
    matches = sorted(
        _iter_matches(text), key=lambda match: (not match[3], match[1] - match[2])
    )
    covered = bytearray(len(text) if matches else 0)
    candidates = []
    for kind, start, end, is_base in matches:
        if is_base or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            candidates.append(
                Candidate(kind, start, end, is_base, text[start:end], context)
            )
    return sorted(candidates, key=lambda span: (span.start, KINDS.index(span.kind)))


def _iter_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    yield from (("email", *span, True) for span in _iter_email_spans(text))
    yield from (
        ("name", *match.span(), False) for match in _NAME_PATTERN.finditer(text)
    )
    if not any(digit in text for digit in digits):
        return
    for region in _NUMERIC_PATTERN.finditer(text):
        for kind, pattern in _BASE_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, *region.span()):
                is_valid = _passes_validation(kind, match[0])
                if (
                    is_valid
                    or kind != "card"
                    or 12 <= len(_DIGIT_PATTERN.findall(match[0])) <= 19
                ):
                    yield kind, *match.span(), is_valid
        for kind, pattern in _OTHER_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, *region.span()):
                yield kind, *match.span(), False
    yield from (
        ("address", *match.span(), False) for match in _ADDRESS_PATTERN.finditer(text)
    )
    for match in _SECRET_PATTERN.finditer(text):
        if _DIGIT_PATTERN.search(match[0]) and _WORD_PATTERN.search(match[0]):
            yield "secret", *match.span(), False


def _iter_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, anchoring on ``@`` because trying every start would be quadratic."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _passes_validation(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digit_values = [int(digit) for digit in _DIGIT_PATTERN.findall(value)]
    if kind == "phone":
        return 9 <= len(digit_values) <= 15
    luhn_sum = sum(digit_values[-1::-2]) + sum(
        sum(divmod(2 * d, 10)) for d in digit_values[-2::-2]
    )
    return 12 <= len(digit_values) <= 19 and luhn_sum % 10 == 0


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def strict_form(span: Candidate) -> int:
    """Vote PII for a base span or strict regex match, and non-PII for an invalid number."""
    pattern = _STRICT_PATTERNS.get(span.kind)
    if span.base or (pattern and pattern.fullmatch(span.value)):
        return 1
    return -(span.kind in _BASE_NUMBER_PATTERNS or span.kind in _OTHER_NUMBER_PATTERNS)


def harmless_form(span: Candidate) -> int:
    """Vote non-PII for dates, placeholders, lists of small numbers, UUIDs and slugs."""
    return -bool(_NON_PII_PATTERN.fullmatch(span.value))


def known_personal(span: Candidate) -> int:
    """Vote PII for known card issuers, dialling codes, key prefixes, names and street types."""
    has_prefix = span.value.startswith(_KNOWN_PREFIXES.get(span.kind, ()))
    return int(
        has_prefix or not _KNOWN_WORD_SETS[span.kind].isdisjoint(_words(span.value))
    )


def known_public(span: Candidate) -> int:
    """Vote non-PII for known role-based emails, reserved numbers and institution names."""
    has_prefix = span.value.startswith(_PUBLIC_PREFIXES.get(span.kind, ()))
    return -(has_prefix or not _PUBLIC_WORDS.isdisjoint(_words(span.value)))


def personal_context(span: Candidate) -> int:
    """Vote PII if the span is preceded by a context word for its kind."""
    return int(
        not _CUE_SETS[span.kind].isdisjoint(_words(span.before)[-_CONTEXT_WORDS:])
    )


def harmless_context(span: Candidate) -> int:
    """Vote non-PII if the preceding words indicate a version, checksum, order number or similar."""
    return -(
        not _NON_PII_CONTEXT_WORDS.isdisjoint(_words(span.before)[-_CONTEXT_WORDS:])
    )


LABELERS = (
    strict_form,
    harmless_form,
    known_personal,
    known_public,
    personal_context,
    harmless_context,
)
