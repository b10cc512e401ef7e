"""Table readers, delimited-text parsing and file sinks."""

from cinegraft.sources.delimited import adjacency_fields, resolve_columns
from cinegraft.sources.files import read_csv_strings, read_csv_typed, read_pages, read_tsv, seed_urls
from cinegraft.sources.tables import read_table

__all__ = [
    "adjacency_fields",
    "read_csv_strings",
    "read_csv_typed",
    "read_pages",
    "read_tsv",
    "seed_urls",
    "read_table",
    "resolve_columns",
]
