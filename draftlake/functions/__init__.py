"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from draftlake.functions.columns import (
    event_minute,
    epoch_millis_to_timestamp,
    is_labelled,
    kda,
    patch_major,
    patch_minor,
    patch_of,
    patch_sort_key,
    per_minute,
    role_of,
    team_won,
    tier_of,
)

__all__ = [
    "event_minute", "epoch_millis_to_timestamp", "is_labelled", "kda", "patch_major",
    "patch_minor", "patch_of", "patch_sort_key", "per_minute", "role_of", "team_won", "tier_of",
]
