"""Deterministic sampling based on row ID hashes, reproducible across task retries and file layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from careledger.domain import SEED


def shuffle_key(row_id: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom sort key. The hash is one-to-one on 64-bit IDs, so distinct IDs never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), row_id)


def uniform(row_id: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent samples."""
    return shiftrightunsigned(shuffle_key(row_id, salt, seed), 11) / float(2**53)


def bernoulli_draw(
    row_id: Column | str, probability: float, salt: str, seed: int = SEED
) -> Column:
    """Return true with the given probability."""
    return uniform(row_id, salt, seed) < probability
