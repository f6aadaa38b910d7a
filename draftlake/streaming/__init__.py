"""Landed match payloads: parsing with an explicit schema, splitting games into
table rows, quarantine of bad lines, and Structured Streaming jobs that load each
new game exactly once across restarts and replays."""
