"""Small inputs built inside the tests."""

from __future__ import annotations

import datetime as dt

from dimloom.schema import LANDING_FILES_SCHEMA, PROCESSED_FILES_SCHEMA, VISIT_LINES_SCHEMA


def landing_tables(spark, files: dict[str, list[str]], processed: list[str] = (), start=dt.datetime(2024, 1, 1)):
    """(landing_files, visit_lines, processed_files) for files given as lists of lines."""
    listing, lines = [], []
    for i, (name, body) in enumerate(files.items()):
        arrived = start + dt.timedelta(hours=i)
        listing.append((name, f"file:/landing/{name}", arrived.replace(tzinfo=dt.timezone.utc), sum(len(x) + 1 for x in body)))
        lines.extend((name, n + 1, text) for n, text in enumerate(body))
    return (
        spark.createDataFrame(listing, LANDING_FILES_SCHEMA),
        spark.createDataFrame(lines, VISIT_LINES_SCHEMA),
        spark.createDataFrame([(p, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)) for p in processed], PROCESSED_FILES_SCHEMA),
    )
