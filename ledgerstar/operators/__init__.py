"""Operators over the extract: normalisation, integrity checks, ordered scans and storage."""
