"""Generic relational operators over DataFrames: first row per key, quarantine by
rules, parent-key checks, keyed inserts and upserts, dense id assignment."""
