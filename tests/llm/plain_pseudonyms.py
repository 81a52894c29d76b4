"""Word-by-word reference pseudonymization in plain Python, using standard library parsers for validation."""

import hashlib
import re
import string
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial
from ipaddress import IPv4Address

import xxhash

FIRST_DAY = datetime(1900, 1, 1)


def feistel(symbols: list[int], radices: list[int], key: str) -> list[int]:
    symbols = list(symbols)
    for round_index in range(10):
        fixed_half = [
            str(symbol)
            for pos, symbol in enumerate(symbols)
            if pos % 2 != round_index % 2
        ]
        digest = (
            hashlib.sha256("|".join([key, str(round_index), *fixed_half]).encode())
            .hexdigest()
            .encode()
        )
        for pos in range(round_index % 2, len(symbols), 2):
            offset_bytes = xxhash.xxh64_digest(
                digest, xxhash.xxh64_intdigest(pos.to_bytes(4, "little"), 42)
            )
            symbols[pos] = (
                symbols[pos] + int.from_bytes(offset_bytes, "big", signed=True)
            ) % radices[pos]
    return symbols


def luhn_sum(digits) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
    )


def mod_97(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def reference_pseudonymize(text: str, secret: str) -> str:
    """Replace PII values in the text with format-preserving pseudonyms.

    Values must contain no spaces and be delimited by whitespace, parentheses, commas or semicolons.
    """

    def encrypt_symbols(
        pii_type: str, tweak: str, symbols: list[int], radices: list[int]
    ) -> list[int]:
        key = f"pseudonym-key-{hashlib.sha256(secret.encode()).hexdigest()}"
        return feistel(
            symbols, radices, "|".join([key, pii_type, tweak, *map(str, radices)])
        )

    def replace_match(word: re.Match) -> str:
        date_handlers = (
            partial(_pseudonymize_date, layout)
            for layout in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y")
        )
        for handler in (
            _pseudonymize_email,
            _pseudonymize_phone,
            _card,
            _pseudonymize_iban,
            _pseudonymize_ssn,
            _pseudonymize_ip_address,
            *date_handlers,
        ):
            with suppress(ValueError):
                return handler(word[0], encrypt_symbols)
        return word[0]

    return re.sub(r"[^\s(),;]+", replace_match, text)


def _require(condition) -> None:
    if not condition:
        raise ValueError


def _join_symbols(symbols) -> str:
    return "".join(map(str, symbols))


def _pseudonymize_email(word: str, moved) -> str:
    local_part, domain = word.split("@")
    _require("." in domain)
    charsets = string.digits, string.ascii_lowercase, string.ascii_uppercase
    alphabets = [
        next((charset for charset in charsets if character in charset), character)
        for character in local_part
    ]
    encrypted = moved(
        "email",
        domain.lower(),
        list(map(str.index, alphabets, local_part)),
        list(map(len, alphabets)),
    )
    return (
        _join_symbols(alphabet[index] for alphabet, index in zip(alphabets, encrypted))
        + "@"
        + domain
    )


def _pseudonymize_phone(word: str, moved) -> str:
    _require(word.startswith("+44") and len(word) == 13)
    return "+44" + _join_symbols(
        moved("phone", "44", list(map(int, word[3:])), [10] * 10)
    )


def _card(word: str, moved) -> str:
    _require(
        word.isdigit()
        and 13 <= len(word) <= 19
        and word[0] in "3456"
        and luhn_sum(word) == 0
    )
    digits = list(map(int, word))
    groups = [slice(max(end - 4, 0), end) for end in range(len(word), 0, -4)]
    checksums = [luhn_sum(word[group]) for group in groups]
    payload_positions = [
        pos for pos in range(len(word) - 1, 1, -1) if (len(word) - 1 - pos) % 4
    ]
    encrypted = moved(
        "card",
        word[:2] + _join_symbols(checksums),
        [digits[pos] for pos in payload_positions],
        [10] * len(payload_positions),
    )
    for pos, digit in zip(payload_positions, encrypted):
        digits[pos] = digit
    for group, checksum in zip(groups, checksums):
        while luhn_sum(digits[group]) != checksum:
            digits[group.stop - 1] = (digits[group.stop - 1] + 1) % 10
    return _join_symbols(digits)


def _pseudonymize_iban(word: str, moved) -> str:
    _require(
        word.startswith("DE")
        and len(word) == 22
        and 2 <= int(word[2:4]) <= 98
        and mod_97(word) == 1
    )
    bban = _join_symbols(
        moved("iban", "DE" + "0" * 20, list(map(int, word[4:])), [10] * 18)
    )
    return f"DE{98 - mod_97('DE00' + bban):02}{bban}"


def _pseudonymize_ssn(word: str, moved) -> str:
    _require(list(map(len, word.split("-"))) == [3, 2, 4])
    valid_values = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    indices = [
        values.index(int(part)) for values, part in zip(valid_values, word.split("-"))
    ]
    encrypted = moved("ssn", "", indices, list(map(len, valid_values)))
    return "{:03}-{:02}-{:04}".format(
        *(values[index] for values, index in zip(valid_values, encrypted))
    )


def _pseudonymize_ip_address(word: str, moved) -> str:
    octets = IPv4Address(word).packed
    same_width_values = [
        [value for value in range(256) if len(str(value)) == len(str(octet))]
        for octet in octets
    ]
    encrypted = moved(
        "ipv4",
        "",
        list(map(list.index, same_width_values, octets)),
        list(map(len, same_width_values)),
    )
    return ".".join(
        str(values[index]) for values, index in zip(same_width_values, encrypted)
    )


def _pseudonymize_date(layout: str, word: str, moved) -> str:
    day_offset = (datetime.strptime(word, layout) - FIRST_DAY).days
    _require(len(word) == 10 and 0 <= day_offset < 150 * 487)
    high, low = moved("date", "", list(divmod(day_offset, 487)), [150, 487])
    return (FIRST_DAY + timedelta(high * 487 + low)).strftime(layout)
