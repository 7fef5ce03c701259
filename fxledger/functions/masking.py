"""Hiding identifying text in data that is passed on."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_token(c, key: str) -> Column:
    """The text's HMAC-SHA256 under `key`, in hexadecimal: equal texts get equal tokens,
    and without the key nobody can find a text's token by trying texts."""
    secret = key.encode()
    if len(secret) > _BLOCK:
        secret = hashlib.sha256(secret).digest()
    inner, outer = (F.lit(bytearray(b ^ pad for b in secret.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    text = (F.col(c) if isinstance(c, str) else c).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def masked_digits(c) -> Column:
    """The text with every digit 0-9 replaced by ``#``."""
    return F.regexp_replace(c, "[0-9]", "#")
