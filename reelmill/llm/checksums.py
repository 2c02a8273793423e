"""Validators for the checksums embedded in some credential formats."""

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 generator coefficients from BIP 173.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the payload after ``prefix_``."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58_checked(token: str) -> bool:
    """Validate Base58Check: the last four decoded bytes must equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1
