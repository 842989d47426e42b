"""Column-level building blocks: CSV field splitting, strict conversions,
null-safe change tests and value bands.  Every function returns a Spark
``Column`` built from built-in expressions, so it runs inside the JVM."""

from dimloom.functions.compare import any_differs, differs
from dimloom.functions.csv import csv_field, csv_field_count, csv_fields, csv_raw_fields, csv_value
from dimloom.functions.parse import strict_bigint, strict_date, strict_decimal
from dimloom.functions.bands import label_bands

__all__ = [
    "any_differs",
    "csv_field",
    "csv_field_count",
    "csv_fields",
    "csv_raw_fields",
    "csv_value",
    "differs",
    "label_bands",
    "strict_bigint",
    "strict_date",
    "strict_decimal",
]
