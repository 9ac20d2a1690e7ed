"""Stateful batch loads: incremental append, upsert merge and type-2 snapshots."""
