"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Procedure ids of the control-plane call records.
PROC_ATTACH = 1
PROC_DETACH = 2
PROC_DELETE_BEARER = 3
PROC_CONTEXT_RELEASE = 11
PROC_PAGING = 15
PROC_SERVICE_REQUEST = 16
PROC_HANDOVER = 45

# Procedures whose last occurrence in an interval ends a subscriber's session.
SESSION_ENDING_PROCS = (PROC_CONTEXT_RELEASE, PROC_DELETE_BEARER)

# Mean Earth radius used for link lengths, in kilometres.
EARTH_RADIUS_KM = 6367.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_id(cell) -> Column:
    """Station id of a cell id such as ``001:001:0a1f3:01``.

    The station is named by the first 13 characters; its id is the text after the
    last ``:`` of those characters read as base 16, case ignored.  Null, empty or
    non-hex text gives null.
    """
    head = F.substring(_col(cell), 1, 13)
    part = F.lower(F.substring_index(head, ":", -1))
    return F.when(part.rlike("^[0-9a-f]+$"), F.conv(part, 16, 10).cast("bigint"))


def station_hex_id(hex_text) -> Column:
    """Station id of a bare hex station name, case ignored; null when not hex."""
    part = F.lower(F.trim(_col(hex_text)))
    return F.when(part.rlike("^[0-9a-f]+$"), F.conv(part, 16, 10).cast("bigint"))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in radians."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def words(text, lower: bool = False) -> Column:
    """Array of the words of a text: maximal runs of characters other than space and
    newline; punctuation stays attached.  Null text gives an empty array."""
    t = _col(text)
    if lower:
        t = F.lower(t)
    return F.filter(F.split(F.coalesce(t, F.lit("")), "[ \n]"), lambda w: w != "")


def uniform(seed, *parts) -> Column:
    """Reproducible uniform number in [0, 1) from a seed and row-identifying values.

    Uses the 64-bit xxHash of ``(seed, parts…)``; the low 53 bits are scaled to
    [0, 1).  The draw depends only on the values, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[_col(p) for p in parts])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def file_start_local(file_name) -> Column:
    """Start instant of a call-record file named ``YYYY-MM-DD.HH-MM.-0400.MMEpcmd.gz``.

    The name carries the local wall-clock start and its UTC offset.  Names that do
    not match give null.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})\.(\d{2})-(\d{2})\.([+-]\d{4})\.MMEpcmd\.gz$"
    fn = _col(file_name)
    ok = fn.rlike(pattern)
    text = F.concat(
        F.regexp_extract(fn, pattern, 1), F.lit(" "),
        F.regexp_extract(fn, pattern, 2), F.lit(":"),
        F.regexp_extract(fn, pattern, 3), F.lit(" "),
        F.regexp_extract(fn, pattern, 4),
    )
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm Z")))
