"""Column-level AES-GCM and HMAC that keep keys out of query plans and logs."""

import hashlib
import hmac
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aes_encrypt, concat, lit, sha2, try_aes_decrypt, unhex

_AES_KEY_BYTES = (16, 24, 32)

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_HMAC_BLOCK_SIZE = 64
_HMAC_INNER_PAD = 0x36
_HMAC_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class Secret:
    """Key bytes, excluded from ``repr`` so they do not leak into tracebacks or logs."""

    value: bytes = field(repr=False)


def encrypt(plaintext: Column, key: Secret) -> Column:
    """Encrypt with AES-GCM, returning a random 12-byte nonce, the ciphertext and a 16-byte tag.

    Each evaluation generates new nonces, so materialize the result before relying on its bytes.
    """
    return aes_encrypt(plaintext.cast("binary"), _aes_key(key), lit("GCM"))


def decrypt(ciphertext: Column, key: Secret) -> Column:
    """Decrypt to bytes, returning null if the value is corrupt or encrypted with another key."""
    return try_aes_decrypt(ciphertext, _aes_key(key), lit("GCM"))


def search_token(plaintext: Column, key: Secret) -> Column:
    """Return the HMAC-SHA-256 as lowercase hex, a blind index for equality lookups with the key."""
    hmac_key = (
        key.value
        if len(key.value) <= _HMAC_BLOCK_SIZE
        else hashlib.sha256(key.value).digest()
    )
    padded_key = hmac_key.ljust(_HMAC_BLOCK_SIZE, b"\0")

    def keyed_digest(pad: int, message: Column) -> Column:
        return sha2(
            concat(
                _as_scalar_subquery(bytes(byte ^ pad for byte in padded_key)), message
            ),
            256,
        )

    inner_digest = keyed_digest(_HMAC_INNER_PAD, plaintext.cast("binary"))
    return keyed_digest(_HMAC_OUTER_PAD, unhex(inner_digest))


def compute_search_token(value: str, key: Secret) -> str:
    """Compute one value's ``search_token`` locally, keeping the plaintext out of query plans."""
    return hmac.new(key.value, value.encode(), hashlib.sha256).hexdigest()


def _aes_key(key: Secret) -> Column:
    # Validate up front, because try_aes_decrypt would just return null for every row.
    if len(key.value) not in _AES_KEY_BYTES:
        raise ValueError(f"an AES key has 16, 24 or 32 bytes, not {len(key.value)}")
    return _as_scalar_subquery(key.value)


def _as_scalar_subquery(value: bytes) -> Column:
    """Wrap bytes in a scalar subquery. A literal would appear in query plans and event logs."""
    return SparkSession.active().createDataFrame(pa.table({"secret": [value]})).scalar()
