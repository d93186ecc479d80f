"""Keyed tokenization, deterministic encryption and masking. Nulls and empty strings are preserved.

Keys are embedded in the query as literals, so treat these jobs' plans and event logs as secret.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHA256_BLOCK_BYTES = 64
_GCM_NONCE_BYTES = 12


def preserve_blank(text: Column, transformed: Column) -> Column:
    """Return `text` unchanged if it is null or empty, otherwise `transformed`."""
    return F.when(text != "", transformed).otherwise(text)


def token(text: Column, key: str) -> Column:
    """Return the HMAC-SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return preserve_blank(text, _hmac_hex(text, key.encode()))


def is_token(text: Column) -> Column:
    return text.rlike(r"\A[0-9a-f]{64}\z")


def encrypt(text: Column, key: str) -> Column:
    """Encrypt `text` with AES-256-GCM and return lowercase hex.

    The nonce is a keyed hash of the text, so encryption is deterministic and the ciphertext can
    still be used as a grouping key.
    """
    nonce = F.substring(
        F.unhex(_hmac_hex(text, _derive_subkey(key, "nonce"))), 1, _GCM_NONCE_BYTES
    )
    ciphertext = F.aes_encrypt(
        text, F.lit(_derive_subkey(key, "cipher")), F.lit("GCM"), iv=nonce
    )
    return preserve_blank(text, F.lower(F.hex(ciphertext)))


def decrypt(ciphertext: Column, key: str) -> Column:
    """Decrypt the output of `encrypt`. A wrong key or tampered ciphertext fails the query."""
    plaintext = F.aes_decrypt(
        F.to_binary(ciphertext, F.lit("hex")), F.lit(_derive_subkey(key, "cipher"))
    )
    return preserve_blank(ciphertext, plaintext.cast("string"))


def mask(text: Column) -> Column:
    """Mask uppercase letters as X, lowercase letters as x and digits as n, in any Unicode script."""
    for category, mask_char in (("Ll", "x"), ("Lu", "X"), ("Nd", "n")):
        text = F.regexp_replace(text, rf"\p{{{category}}}", mask_char)
    return text


def _derive_subkey(key: str, purpose: str) -> bytes:
    return hmac.digest(key.encode(), purpose.encode(), "sha256")


def _hmac_hex(text: Column, key: bytes) -> Column:
    """Compute an HMAC (RFC 2104) with two `sha2` calls, as Spark has no HMAC function."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_digest), 256)
