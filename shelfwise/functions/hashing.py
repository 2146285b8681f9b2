"""Hash functions for id generation, bucketing and deterministic sampling."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    md5,
    pmod,
    shiftright,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

DEFAULT_SEED = 42


def string_hash(text: Column) -> Column:
    """Compute Java's ``String.hashCode``: a signed 32-bit base-31 hash of the UTF-16 code units."""

    def add_code_point(acc: Column, code_point: Column) -> Column:
        high_surrogate = shiftright(code_point - 0x10000, 10) + 0xD800
        low_surrogate = code_point.bitwiseAND(0x3FF) + 0xDC00
        pair_hash = (acc * 31 + high_surrogate) * 31 + low_surrogate
        return (
            when(code_point <= 0xFFFF, acc * 31 + code_point).otherwise(pair_hash)
            % 2**32
        )

    def to_signed_int(acc: Column) -> Column:
        return ((acc + 2**31) % 2**32 - 2**31).cast("int")

    code_points = transform(split(text, ""), lambda char: F.ascii(char))
    return aggregate(code_points, lit(0).cast("long"), add_code_point, to_signed_int)


def in_hash_sample(share: float, seed: int, *keys: str) -> Column:
    """Return whether a row is in a deterministic sample, hashed on ``keys``, at rate ``share``."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    cutoff = round(share * 0x10000)
    if cutoff == 0x10000:
        return lit(True)
    return md5(concat_ws(":", lit(str(seed)), *keys)) < f"{cutoff:04x}"


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Distribute rows evenly across ``n_buckets`` buckets by hashing their keys."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of values, such as arrays, too wide to use as grouping or join keys."""
    return unhex(md5(to_json(struct(*columns))))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to pseudorandom unsigned integers (SplitMix64)."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
