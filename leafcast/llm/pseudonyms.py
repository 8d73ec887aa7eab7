"""Format-preserving pseudonymisation of personally identifiable information (PII).

Candidates are matched by regex, validated for their PII kind, and mapped by a keyed permutation to
another valid value of the same format and length. The mapping is deterministic across documents,
needs no shuffle or lookup table, and is reversible with the key.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leafcast.llm.feistel import KeyedPermutation
from leafcast.llm.frames import annotate, sanitize_text

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Longer values are permuted in chunks of this many characters.
_MAX_RUN_LENGTH = 256


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _permute_preserving_format(value: str, cycle: KeyedPermutation, tweak: str) -> str:
    """Permute ``value``, keeping each position's character class (digit, lowercase, uppercase)."""
    if len(value) > _MAX_RUN_LENGTH:
        chunks = (
            value[start : start + _MAX_RUN_LENGTH]
            for start in range(0, len(value), _MAX_RUN_LENGTH)
        )
        return "".join(
            _permute_preserving_format(chunk, cycle, tweak) for chunk in chunks
        )
    positions = [
        (idx, alphabet)
        for idx, char in enumerate(value)
        for alphabet in _CHARACTER_CLASSES
        if char in alphabet
    ]
    rank, domain_size = 0, 1
    for idx, alphabet in positions:
        rank = rank * len(alphabet) + alphabet.index(value[idx])
        domain_size = domain_size * len(alphabet)
    rank = cycle.move(rank, domain_size, tweak)
    result = list(value)
    for idx, alphabet in reversed(positions):
        rank, digit = divmod(rank, len(alphabet))
        result[idx] = alphabet[digit]
    return "".join(result)


def _luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in weighted) % 10


def _pseudonymise_card(value: str, cycle: KeyedPermutation) -> str | None:
    """Pseudonymise a card number, preserving its network digit and Luhn remainder.

    Valid numbers therefore stay valid. Sixteen-digit numbers are replaced even if the Luhn check
    fails, because a mistyped card number can still identify its owner.
    """
    digits = _extract_digits(value)
    remainder = _luhn_remainder(digits)
    if len(digits) != 16 and (remainder or digits[0] not in "23456"):
        return None
    payload = digits[0] + _permute_preserving_format(digits[1:-1], cycle, "card")
    return _replace_digits(
        value, f"{payload}{(remainder - _luhn_remainder(payload + '0')) % 10}"
    )


def _pseudonymise_iban(value: str, cycle: KeyedPermutation) -> str | None:
    def compute_check_digits(account: str) -> str:
        digits = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(digits + '00') % 97:02d}"

    if value[2:4] != compute_check_digits(value[4:]):
        return None
    account = _permute_preserving_format(value[4:], cycle, "iban")
    return value[:2] + compute_check_digits(account) + account


def _pseudonymise_ssn(value: str, cycle: KeyedPermutation) -> str | None:
    """Pseudonymise a valid SSN: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = map(int, value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    rank = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    area_and_group, serial = divmod(cycle.move(rank, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(area_and_group, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _pseudonymise_phone(value: str, cycle: KeyedPermutation) -> str | None:
    """Permute at most the last ten digits, so pseudonyms match with or without a country code."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_preserving_format(digits[prefix_length:], cycle, "phone"),
    )


def _pseudonymise_ip_address(value: str, cycle: KeyedPermutation) -> str | None:
    """Pseudonymise an IPv4 address, keeping each octet below 256 with the same digit count."""
    octets = value.split(".")
    if max(map(int, octets)) > 255:
        return None
    ranges_by_width = (range(10), range(10, 100), range(100, 256))
    octet_ranges = [ranges_by_width[len(str(int(octet))) - 1] for octet in octets]
    rank, domain_size = 0, 1
    for octet, octet_range in zip(octets, octet_ranges):
        rank = rank * len(octet_range) + octet_range.index(int(octet))
        domain_size = domain_size * len(octet_range)
    rank = cycle.move(rank, domain_size, "ip")
    for idx in reversed(range(4)):
        rank, offset = divmod(rank, len(octet_ranges[idx]))
        octets[idx] = str(octet_ranges[idx][offset]).zfill(len(octets[idx]))
    return ".".join(octets)


def _pseudonymise_date(value: str, cycle: KeyedPermutation) -> str | None:
    """Map a valid date to another date, consistently across the three supported formats.

    Slash-separated dates are parsed month first. Unambiguous day-first dates (day > 12) are
    permuted among themselves so that their pseudonyms also parse as day first.
    """
    day_first = "/" in value and int(value[:2]) > 12
    date_format = (
        "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
    )
    date_format = "%d/%m/%Y" if day_first else date_format
    parts = dict(zip(date_format[1::3], map(int, re.split("[-./]", value))))
    try:
        day = date(parts["Y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    while True:
        day = FIRST_DAY + timedelta(cycle.move((day - FIRST_DAY).days, n_days, "date"))
        if day.day > 12 or not day_first:
            return day.strftime(date_format)


def _pseudonymise_email(value: str, cycle: KeyedPermutation) -> str:
    """Permute the local part and host separately, ignoring case, so equal hosts still match."""
    lowercased = "".join(char.lower() if char.isascii() else char for char in value)
    local_part, _, domain = lowercased.partition("@")
    host, _, tld = domain.rpartition(".")
    pseudonym = f"{_permute_preserving_format(local_part, cycle, 'mailbox')}@{_permute_preserving_format(host, cycle, 'host')}.{tld}"
    return "".join(
        new.upper() if "A" <= old <= "Z" else new for old, new in zip(value, pseudonym)
    )


def _pseudonymise_access_key(value: str, cycle: KeyedPermutation) -> str:
    return value[:4] + _permute_preserving_format(value[4:], cycle, "key")


def _pseudonymise_secret(value: str, cycle: KeyedPermutation) -> str | None:
    """Pseudonymise a credential such as a password. Values without digits count as plain words."""
    return (
        _permute_preserving_format(value, cycle, "secret")
        if _extract_digits(value)
        else None
    )


_ALONE = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
_END = r"(?![0-9A-Za-z])(?![.-][0-9])"

# Maps each PII kind to a regex that captures the value in group 1 and a pseudonymisation function
# that returns None for invalid values. When matches overlap, the kind listed first takes precedence.
PII_KINDS: dict[str, tuple[str, Callable[[str, KeyedPermutation], str | None]]] = {
    "email": (
        r"(?<![\w.%+-])([\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,})",
        _pseudonymise_email,
    ),
    "access_key": (
        r"\b((?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        _pseudonymise_access_key,
    ),
    "secret": (
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?([A-Za-z0-9_+/-]{8,})""",
        _pseudonymise_secret,
    ),
    "iban": (
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _pseudonymise_iban,
    ),
    "ip_address": (
        rf"{_ALONE}([0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}){_END}",
        _pseudonymise_ip_address,
    ),
    "date": (
        rf"{_ALONE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        r"|[0-9]{2}([./])[0-9]{2}\2[0-9]{4})(?![0-9])",
        _pseudonymise_date,
    ),
    "social_security": (
        rf"{_ALONE}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_END}",
        _pseudonymise_ssn,
    ),
    "card": (
        rf"(?<!\+){_ALONE}([0-9]{{13,19}}|[0-9]{{4}}([ -])"
        rf"(?:[0-9]{{4}}\2[0-9]{{4}}\2[0-9]{{4}}|[0-9]{{6}}\2[0-9]{{5}})){_END}",
        _pseudonymise_card,
    ),
    "phone": (
        rf"{_ALONE}((?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
        rf"|\+[0-9](?:[ .()-]{{0,2}}[0-9]){{7,14}}){_END}",
        _pseudonymise_phone,
    ),
}
_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: int, length: int, pseudonym: string>>"
)
# Every PII value contains a digit, an at sign or an access key prefix, and none spans lines.
_PREFILTER_PATTERN = r"[0-9@]|A[KS]IA|gh[pousr]_"


def _replace_in_line(
    line: str, cycle: KeyedPermutation, kinds: Sequence[str]
) -> list[tuple]:
    """Return (start, kind, pseudonym) per PII value. Matches are masked so later kinds skip them."""
    findings = []
    for kind in kinds:
        pattern, permute = PII_KINDS[kind]

        def record_and_mask(match: re.Match) -> str:
            pseudonym = permute(match[1], cycle)
            if pseudonym is None:
                return match[0]
            findings.append((match.start(1), kind, pseudonym))
            return "\n" * len(match[0])

        line = re.sub(pattern, record_and_mask, line)
    return sorted(findings)


def _replace_values(
    text: str, cycle: KeyedPermutation, kinds: Sequence[str]
) -> tuple[str, list[tuple]]:
    parts, findings, cursor, line_start = [], [], 0, 0
    for line in text.split("\n"):
        if re.search(_PREFILTER_PATTERN, line):
            for offset, kind, pseudonym in _replace_in_line(line, cycle, kinds):
                start = line_start + offset
                parts += [text[cursor:start], pseudonym]
                findings.append((kind, start, len(pseudonym), pseudonym))
                cursor = start + len(pseudonym)
        line_start += len(line) + 1
    return "".join(parts) + text[cursor:], findings


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    *,
    kinds: Sequence[str] = tuple(PII_KINDS),
    restore: bool = False,
) -> DataFrame:
    """Pseudonymise the PII in ``text`` and add a ``findings`` column describing each replacement.

    Offsets are zero-based and counted in code points; original values are not reported. All other
    text and the overall length are preserved. A null text stays null and has no findings. Rows are
    processed independently. Set ``restore`` to reverse pseudonyms generated with the same key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    if unknown := set(kinds) - PII_KINDS.keys():
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    selected_kinds = [kind for kind in PII_KINDS if kind in kinds]
    cycle = KeyedPermutation(key, -1 if restore else 1)

    def pseudonymise_batch(texts: pa.Array):
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        results = [
            _replace_values(text, cycle, selected_kinds) if is_candidate else (text, [])
            for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
        ]
        return zip(*results)

    text = when(col("text").isNotNull(), sanitize_text())
    return annotate(
        docs, [text], pseudonymise_batch, f"text string, {_FINDINGS_SCHEMA}"
    )
