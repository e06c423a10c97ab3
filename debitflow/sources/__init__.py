"""Readers: landed tables, daily CSV extracts, the lake, the run log and API documents."""
