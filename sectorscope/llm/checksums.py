"""Checksum validators for credentials. Each assumes its input already matches the expected format."""

import hashlib
import string
import zlib

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 checksum generator constants from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_luhn_digit(number: str) -> bool:
    """Return whether the digits pass the Luhn check. Separators are ignored."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_base58check(encoded: str) -> bool:
    """Return whether the last four bytes match the payload's double SHA-256 prefix. The first byte must be nonzero."""
    number = _decode_base_n(encoded, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(encoded: str) -> bool:
    """Return whether the prefix and data have a valid Bech32 checksum."""
    prefix, _, data = encoded.lower().rpartition("1")
    expanded_prefix = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for symbol in [*expanded_prefix, *map(BECH32.index, data)]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ symbol
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def _decode_base_n(encoded: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** position
        for position, digit in enumerate(reversed(encoded))
    )
