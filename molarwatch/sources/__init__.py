"""Reading and writing the base tables: schema checks, typing, de-duplication, standardisation."""

from molarwatch.sources.tables import (
    MissingColumnsError,
    load_patients,
    load_reviews,
    load_visits,
    read_table,
    standardize_treatments,
)

__all__ = [
    "MissingColumnsError", "load_patients", "load_reviews", "load_visits", "read_table",
    "standardize_treatments",
]
