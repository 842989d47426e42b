"""Operators: lazy DataFrame-to-DataFrame steps of a load (quality, cleansing,
deduplication, change detection, dimension merges, reports and audit)."""
