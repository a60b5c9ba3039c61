"""Readers for the extract and its deliveries, and the typing of raw text."""
from .tables import read_table

__all__ = [
    
     "read_table",
]
