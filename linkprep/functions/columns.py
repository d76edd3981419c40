"""Column expressions shared by the jobs. All run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's marker for a missing value in entity tables.
MISSING = "-1"

# Device types the source allows; anything else is a data error.
ALLOWED_DEVICE_TYPES = ["-1", "devtype_1", "devtype_2", "devtype_3", "devtype_4", "devtype_5", "devtype_6", "devtype_7"]

SAMPLE_SEED = 42


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_known(c: Column | str) -> Column:
    """True when a handle is present: neither NULL nor the missing marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING))


def is_missing(c: Column | str) -> Column:
    """True when a handle is NULL or the missing marker; never NULL itself."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING))


def sample_hash(c: Column | str, seed: int = SAMPLE_SEED) -> Column:
    """A repeatable 32-bit hash of a key: the first 8 hex digits of md5('<seed>:' + key).

    Unlike ``rand(seed)`` it does not depend on partitioning, so a sample taken
    with ``sample_hash(key) % n == 0`` is the same on every run and cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(c)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def strip_id_prefix(c: Column | str, prefix: str = "id_") -> Column:
    """Drop a leading ``id_`` (only at the start), leaving other text alone."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def blank_if_null(c: Column | str) -> Column:
    """NULL read as the empty string, so both form one category."""
    return F.coalesce(_col(c), F.lit(""))


def is_equal(c: Column | str, value) -> Column:
    """Two-valued equality (SQL ``IS``): NULL equals NULL, and the result is never NULL."""
    return _col(c).eqNullSafe(F.lit(value))


def is_not_equal(c: Column | str, value) -> Column:
    """Two-valued inequality (SQL ``IS NOT``): true for NULL against a value."""
    return ~_col(c).eqNullSafe(F.lit(value))


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split record; NULL when the record is shorter."""
    return F.get(_col(fields), i)


def last_field(fields: Column | str) -> Column:
    return F.element_at(_col(fields), -1)


def field_slice(fields: Column | str, start: int, stop: int | None = None) -> Column:
    """Fields ``start`` up to (not including) ``stop`` of a split record, 0-based like Python slices."""
    arr = _col(fields)
    if stop is None:
        return F.slice(arr, start + 1, F.greatest(F.size(arr) - F.lit(start), F.lit(0)))
    if stop < 0:
        return F.slice(arr, start + 1, F.greatest(F.size(arr) + F.lit(stop) - F.lit(start), F.lit(0)))
    return F.slice(arr, start + 1, stop - start)
