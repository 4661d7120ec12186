"""The JSON job specification: what to read, how to transform it and where to write it.

Parsing rejects a document with an invalid structure or mode. Errors in an individual source or in
the sink's target count as job failures instead; `JobSpec.check` detects them before any read.
"""

import json
import logging
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tripmill import storage
from tripmill.sinks.files import Sink
from tripmill.sources.files import Source

log = logging.getLogger(__name__)

# Supported keys for a job file, its sources and its sink.
JOB_KEYS = (
    "appName",
    "transformMode",
    "transformSQL",
    "transformName",
    "source",
    "extraSources",
    "sink",
    "dlqPath",
)
SOURCE_KEYS = ("path", "format", "options", "schema")
SINK_KEYS = ("path", "format", "mode", "coalesceNum", "options", "partitionBy")

# Maps each transform mode to the config key that specifies its transform.
TRANSFORM_KEYS = {"sql": "transformSQL", "custom": "transformName"}


class SpecError(ValueError):
    """Raised when a job specification is rejected, before any data is read or written."""


@dataclass(frozen=True)
class JobSpec:
    """A job definition. `transform` is SQL in "sql" mode and a registered name in "custom" mode."""

    source: Source
    mode: str
    transform: str
    sink: Sink
    side_sources: Mapping[str, Source] = field(default_factory=dict)
    dead_letter_path: str | None = None
    name: str = "tripmill"

    @property
    def sources(self) -> list[Source]:
        """The main source, followed by the side sources."""
        return [self.source, *self.side_sources.values()]

    def check(self) -> None:
        """Raise if a source or the sink is misconfigured, without accessing any files."""
        for source in self.sources:
            source.check()
        self.sink.check()

    def with_sources(self, resolve_source: Callable[[Source], Source]) -> "JobSpec":
        """Return a copy with `resolve_source` applied to each source."""
        side_sources = {
            name: resolve_source(source) for name, source in self.side_sources.items()
        }
        return replace(
            self, source=resolve_source(self.source), side_sources=side_sources
        )

    def reading_under(self, root: str) -> "JobSpec":
        """Return a copy with relative source paths resolved against `root`."""
        return self.with_sources(
            lambda source: replace(source, path=_resolve_path(root, source.path))
        )

    def writing_under(self, root: str) -> "JobSpec":
        """Return a copy with relative sink and dead-letter paths resolved against `root`."""
        sink = replace(self.sink, path=_resolve_path(root, self.sink.path))
        return replace(
            self, sink=sink, dead_letter_path=_resolve_path(root, self.dead_letter_path)
        )


def is_relative(path: str) -> bool:
    """Return whether a path is neither absolute nor a URI."""
    return not (posixpath.isabs(path) or urlparse(path).scheme)


def load_spec(path: str, spark: SparkSession | None = None) -> JobSpec:
    """Load and parse a job file. A local file needs no session; a URI is read through `spark`."""
    try:
        if spark is not None and urlparse(path).scheme and storage.exists(spark, path):
            text = storage.read_text(spark, path)
        else:
            text = Path(path).read_text(encoding="utf-8")
    except (OSError, UnicodeDecodeError) as error:
        raise SpecError(f"can't read the job file {path}: {error}") from error
    return parse_spec(text)


def parse_spec(text: str) -> JobSpec:
    """Parse the JSON text of a job file into a `JobSpec`. Null values are treated as missing keys."""
    try:
        document = json.loads(text)
    except ValueError as error:
        raise SpecError(f"the job file isn't valid JSON: {error}") from error
    if not isinstance(document, dict):
        raise SpecError("the job file must hold a JSON object")
    if unknown_keys := sorted(document.keys() - JOB_KEYS):
        raise SpecError(f"unknown keys {unknown_keys}; a job file may have {JOB_KEYS}")

    config = _drop_null_values(document)
    mode = str(config.get("transformMode", "sql")).lower()
    if mode not in TRANSFORM_KEYS:
        raise SpecError(
            f"transformMode must be 'sql' or 'custom', not {config['transformMode']!r}"
        )
    transform = _text(config.get(TRANSFORM_KEYS[mode], ""))
    if not transform:
        raise SpecError(
            f"transformMode {mode!r} needs a non-empty {TRANSFORM_KEYS[mode]}"
        )
    side_sources = _drop_null_values(config.get("extraSources"))
    return JobSpec(
        source=_parse_source(config.get("source")),
        mode=mode,
        transform=transform,
        sink=_parse_sink(config.get("sink")),
        side_sources={
            name: _parse_source(section) for name, section in side_sources.items()
        },
        dead_letter_path=str(config.get("dlqPath", "")) or None,
        name=str(config.get("appName", JobSpec.name)),
    )


def _text(value: Any) -> str:
    """Convert a value to a string, joining a list with newlines.

    JSON strings can't span lines, so a long statement may be given as a list of lines.
    """
    return "\n".join(map(str, value)) if isinstance(value, list) else str(value)


def _drop_null_values(section: Any) -> dict[str, Any]:
    entries = section.items() if isinstance(section, dict) else ()
    return {key: value for key, value in entries if value is not None}


def _known(section: Any, known_keys: tuple[str, ...]) -> dict[str, Any]:
    settings = _drop_null_values(section)
    if unknown_keys := sorted(settings.keys() - known_keys):
        log.warning(
            "Ignoring the unknown keys %s; known here are %s", unknown_keys, known_keys
        )
    return settings


def _parse_source(section: Any) -> Source:
    settings = _known(section, SOURCE_KEYS)
    return Source(
        path=str(settings.get("path", "")),
        format=str(settings.get("format", "")),
        options=_drop_null_values(settings.get("options")),
        schema=settings.get("schema"),
    )


def _parse_sink(section: Any) -> Sink:
    settings = _known(section, SINK_KEYS)
    max_files = settings.get("coalesceNum", 1)
    is_integer = str(max_files).removeprefix("-").removesuffix(".0").isdecimal()
    partition_by = settings.get("partitionBy", ())
    try:
        return Sink(
            path=str(settings.get("path", "")),
            format=str(settings.get("format", "")),
            mode=settings.get("mode"),
            max_files=int(float(max_files)) if is_integer else max_files,
            options=_drop_null_values(settings.get("options")),
            partition_by=(
                [partition_by] if isinstance(partition_by, str) else partition_by
            ),
        )
    except ValueError as error:
        raise SpecError(f"sink: {error}") from error


def _resolve_path(root: str, path: str | None) -> str | None:
    return posixpath.join(root, path) if path and is_relative(path) else path
