"""Scalar column expressions: patch from a version string, canonical roles, game
outcome per team, per-player rates and time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version's first two dot-separated fields, both unsigned integers ("15.4.700.1234" -> 15, 4).
_VERSION_HEAD = r"^([0-9]+)\.([0-9]+)(\..*)?$"

# Stored position spellings and the canonical role each one means (after trim and lower case).
ROLE_ALIASES = {
    "top": "top",
    "jungle": "jungle",
    "mid": "mid",
    "middle": "mid",
    "adc": "adc",
    "bottom": "adc",
    "support": "support",
    "utility": "support",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def patch_major(version) -> Column:
    v = F.trim(_col(version))
    return F.when(v.rlike(_VERSION_HEAD), F.regexp_extract(v, _VERSION_HEAD, 1).try_cast("int"))


def patch_minor(version) -> Column:
    v = F.trim(_col(version))
    return F.when(v.rlike(_VERSION_HEAD), F.regexp_extract(v, _VERSION_HEAD, 2).try_cast("int"))


def patch_of(version) -> Column:
    """'15.4.700.1234' -> '15.4'; leading zeros dropped; null when malformed."""
    major, minor = patch_major(version), patch_minor(version)
    return F.when(major.isNotNull() & minor.isNotNull(),
                  F.concat_ws(".", major.cast("string"), minor.cast("string")))


def patch_sort_key(patch) -> Column:
    """Numeric order of a 'major.minor' patch: 15.9 sorts before 15.10."""
    p = _col(patch)
    major = F.split_part(p, F.lit("."), F.lit(1)).try_cast("int").cast("long")
    minor = F.split_part(p, F.lit("."), F.lit(2)).try_cast("int").cast("long")
    return F.when(major.isNotNull() & minor.isNotNull(), F.shiftleft(major, 32) + minor)


def role_of(position) -> Column:
    """Canonical role of a stored position, null for anything else."""
    p = F.lower(F.trim(_col(position)))
    expr = None
    for alias, role in ROLE_ALIASES.items():
        expr = F.when(p == alias, F.lit(role)) if expr is None else expr.when(p == alias, F.lit(role))
    return expr


def tier_of(source_elo) -> Column:
    return F.lower(F.trim(_col(source_elo)))


def is_labelled(team_100_win="team_100_win") -> Column:
    return _col(team_100_win).isin(0, 1)


def team_won(team_id="team_id", team_100_win="team_100_win") -> Column:
    """True when the team won, false when it lost, null for an unlabelled game."""
    t, w = _col(team_id), _col(team_100_win)
    return F.when(w.isin(0, 1), F.when(t == 100, w == 1).when(t == 200, w == 0))


def kda(kills="kills", deaths="deaths", assists="assists") -> Column:
    """(kills + assists) / max(deaths, 1); null when any input is null."""
    k, d, a = _col(kills), _col(deaths), _col(assists)
    return F.when(d.isNotNull(), (k + a).cast("double") / F.greatest(d, F.lit(1)).cast("double"))


def per_minute(value, duration="game_duration") -> Column:
    """60 * value / duration in seconds; null for a zero or null duration."""
    return F.try_divide(F.lit(60.0) * _col(value).cast("double"), _col(duration).cast("double"))


def epoch_millis_to_timestamp(millis) -> Column:
    """Epoch milliseconds to a zone-less timestamp, independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", _col(millis).cast("bigint"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def event_minute(timestamp_ms="timestamp_ms") -> Column:
    return F.floor(_col(timestamp_ms) / F.lit(60000)).cast("int")
