"""Configuration of a visit load, read from YAML.

Example: ``dimloom/examples/visits.yaml``.  Locations name the input tables
(landing file list, landing lines, seed ledger, seed dimension, seed audit
log) and the state folder the load owns.  The rest selects keys, tracked
columns, accepted statuses, cleansing steps and the report scope.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from typing import Any

import yaml

from dimloom.operators.cleanse import CleanseSpec
from dimloom.operators.dimension import MergeSpec
from dimloom.plans.outputs import OutputFormat
from dimloom.plans.settings import LoadSettings
from dimloom.schema import VISIT_COLUMNS


@dataclass(frozen=True)
class PipelineConfig:
    landing_files: str
    visit_lines: str
    processed_files: str
    state_dir: str
    dimension: str | None = None
    audit_log: str | None = None
    settings: LoadSettings = field(default_factory=LoadSettings)
    export_csv: bool = False
    landing_dir: str | None = None
    archive_dir: str | None = None
    sink: OutputFormat | None = None


def _cleanse(t: dict[str, Any]) -> CleanseSpec:
    fill = t.get("fill_nulls")
    threshold = t.get("quantity_filter")
    labels = t.get("revenue_labels")
    return CleanseSpec(
        remove_duplicates=bool(t.get("remove_duplicates", False)),
        duplicate_columns=VISIT_COLUMNS,
        trim=tuple(t.get("trim_columns") or ()),
        lower=tuple(t.get("lower_case_columns") or ()),
        fill={fill["column"]: fill["value"]} if fill else {},
        threshold=(threshold["column"], threshold["value"]) if threshold else None,
        threshold_strict=bool((threshold or {}).get("strict", True)),
        labels=(labels["column"], labels["high"], labels["medium"]) if labels else None,
    )


def config_from_dict(doc: dict[str, Any]) -> PipelineConfig:
    """Build a :class:`PipelineConfig` from a parsed YAML document."""
    sources = doc.get("sources", {})
    tables = sources.get("tables_dir")

    def loc(name: str, required: bool = True) -> str | None:
        if name in sources:
            return sources[name]
        if tables:
            return f"{tables.rstrip('/')}/{name}.parquet"
        if required:
            raise ValueError(f"no location for {name!r}")
        return None

    merge = MergeSpec(
        keys=tuple(doc.get("business_keys", MergeSpec.keys)),
        type1=tuple(doc.get("scdtype1_columns", MergeSpec.type1)),
        type2=tuple(doc.get("scdtype2_columns", MergeSpec.type2)),
        null_safe=bool(doc.get("null_safe", True)),
        keep_history=bool(doc.get("keep_history", True)),
    )
    settings = LoadSettings(
        pipeline_name=doc.get("pipeline", {}).get("name", LoadSettings.pipeline_name),
        suffix=sources.get("suffix", LoadSettings.suffix),
        statuses=tuple(doc.get("order_status_validation", {}).get("valid_values", LoadSettings.statuses)),
        merge=merge,
        cleanse=_cleanse(doc.get("transformations", {})),
        report_scope=doc.get("reports", {}).get("scope", "current"),
    )
    landing_dir, sink = sources.get("landing_dir"), doc.get("sink", {})
    return PipelineConfig(
        landing_files=loc("landing_files", required=landing_dir is None),
        visit_lines=loc("visit_lines", required=landing_dir is None),
        landing_dir=landing_dir,
        archive_dir=sources.get("archive_dir"),
        processed_files=loc("processed_files"),
        dimension=loc("dim_visits", required=False),
        audit_log=loc("audit_log", required=False),
        state_dir=doc["state_dir"],
        settings=settings,
        export_csv=bool(sink.get("export_csv", False)),
        sink=OutputFormat(sink["format"], {k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in sink.get("options", {}).items()}) if "format" in sink else None,
    )


def load_config(*paths: str, sections: dict[str, Any] | None = None, **overrides: Any) -> PipelineConfig:
    """Read YAML configuration files; a section of a later file, or of
    ``sections``, replaces that of an earlier one.  ``overrides`` replace fields
    of the result."""
    doc: dict[str, Any] = {}
    for path in paths:
        with open(path, encoding="utf-8") as fh:
            doc.update(yaml.safe_load(fh))
    cfg = config_from_dict({**doc, **(sections or {})})
    return replace(cfg, **overrides) if overrides else cfg


def example(name: str) -> str:
    """Path of a configuration file that comes with the library."""
    return os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "examples", name)
