"""Deterministic pseudorandom values derived only from a secret, a purpose and a row key.

``rand()`` changes with partitioning and task retries. A keyed hash does not, so reruns, streams
and incremental refreshes all mask a record identically.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.errors import require_settings
from wardveil.functions import ColumnOrName, as_column

# Matches derived keys in query plans; see ``spark.sql.redaction.string.regex``.
KEY_PATTERN = r"key:[0-9a-f]{32}"


def _digest(seed: str, *keys: ColumnOrName) -> Column:
    parts = (as_column(key).cast("string") for key in keys)
    return F.sha2(F.concat_ws("|", F.lit(seed), *parts), 256)


def deterministic_uuid(namespace: str, *keys: ColumnOrName) -> Column:
    """Derive a deterministic UUID in 8-4-4-4-12 format from the namespace and keys."""
    uuid_pattern = r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    return F.regexp_replace(_digest(namespace, *keys), uuid_pattern, "$1-$2-$3-$4-$5")


class KeyedRandom:
    """Deterministic pseudorandom generator. Values for different purposes are independent.

    Each purpose uses its own HMAC-derived key, so the secret is never sent to Spark.
    """

    def __init__(self, secret: str):
        require_settings(secret=secret)
        self._secret = secret.encode()

    def _key(self, purpose: str) -> str:
        return (
            "key:"
            + hmac.new(self._secret, purpose.encode(), hashlib.sha256).hexdigest()[:32]
        )

    def fingerprint(self) -> str:
        """Return a short, safe-to-store fingerprint for checking if two runs share a secret."""
        return self._key("fingerprint")[-12:]

    def number(self, purpose: str, *keys: ColumnOrName) -> Column:
        """Return a uniformly distributed bigint by hashing the keyed SHA-256 digest to 64 bits."""
        return F.xxhash64(_digest(self._key(purpose), *keys))

    def below(self, bound: Column | int, purpose: str, *keys: ColumnOrName) -> Column:
        """Return a uniformly distributed integer in ``[0, bound)``."""
        return F.pmod(self.number(purpose, *keys), F.lit(bound))

    def uuid(self, purpose: str, *keys: ColumnOrName) -> Column:
        """Return a UUID that cannot be linked to the keys without the secret."""
        return deterministic_uuid(self._key(purpose), *keys)
