"""Vendor feed definitions. Adding a vendor only requires a new ``Feed`` configuration."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import product
from pathlib import Path
from typing import Literal

from adtally.schema import LABELS, METRICS

MAPPED_COLUMNS = ("id", *LABELS, *METRICS, "event_timestamp")


@dataclass(frozen=True)
class Feed:
    """Configuration for identifying a vendor's files and mapping its records to the fact schema.

    Attributes:
        vendor: The vendor name assigned to every fact from this feed.
        file_format: The format of the input files.
        file_suffix: The case-sensitive filename suffix that identifies this feed's files.
        sources: The candidate dotted source paths for each fact column, in priority order.
            Unmapped columns are set to null.
        time_patterns: Spark datetime patterns for the event timestamp, tried in order.
        list_paths: The JSON paths that may contain an array instead of an object. These arrays,
            and any arrays nested in them, are exploded into one record per element.
    """

    vendor: str
    file_format: Literal["json", "csv"]
    file_suffix: str
    sources: Mapping[str, tuple[str, ...]]
    time_patterns: tuple[str, ...]
    list_paths: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.file_format not in ("json", "csv"):
            raise ValueError(f"{self.vendor}: unknown file format {self.file_format!r}")
        unknown_cols = sorted(set(self.sources) - set(MAPPED_COLUMNS))
        if unknown_cols:
            raise ValueError(
                f"{self.vendor}: {unknown_cols} are not columns that a feed can supply"
            )

    @property
    def paths(self) -> tuple[str, ...]:
        """The distinct source paths mapped by this feed."""
        return tuple(
            dict.fromkeys(path for paths in self.sources.values() for path in paths)
        )

    def only(self, *columns: str) -> "Feed":
        """Return a copy of this feed that maps only the given fact columns."""
        return replace(
            self, sources={column: self.sources[column] for column in columns}
        )

    def with_flattened_keys(self) -> "Feed":
        """Return a feed that also takes keys such as ``metrics_clicks`` for ``metrics.clicks``.

        Any dot of a path may be an underscore. These spellings directly follow their path.
        """

        def get_path_variants(path: str) -> list[str]:
            first, *rest = self.steps(path)
            suffixes = product(*((f".{key}", f"_{key}") for key in rest))
            return [first + "".join(suffix) for suffix in suffixes]

        sources = {
            column: tuple(
                variant for path in paths for variant in get_path_variants(path)
            )
            for column, paths in self.sources.items()
        }
        return replace(self, sources=sources)

    def leads_to_source(self, prefix: tuple[str, ...]) -> bool:
        """Return whether any source path equals or starts with the field names in ``prefix``."""
        return any(self.steps(path)[: len(prefix)] == prefix for path in self.paths)

    def steps(self, path: str) -> tuple[str, ...]:
        """Split a source path into field names. Dots in CSV column names are treated literally."""
        return (path,) if self.file_format == "csv" else tuple(path.split("."))


def read_feeds(file: str) -> tuple[Feed, ...]:
    """Read feeds from a JSON file containing an array of objects with ``Feed`` attributes."""

    def convert_lists_to_tuples(obj: dict) -> dict:
        return {key: tuple(v) if isinstance(v, list) else v for key, v in obj.items()}

    feed_configs = json.loads(
        Path(file).read_text(encoding="utf-8"), object_hook=convert_lists_to_tuples
    )
    return tuple(Feed(**config) for config in feed_configs)


#: Vendor A: JSON records whose fields are nested, flat or inside a ``data`` envelope.
CAMPAIGN_FEED = Feed(
    vendor="vendor_a",
    file_format="json",
    file_suffix=".json",
    sources={
        "id": ("campaign_id", "data.campaign_id"),
        "name": ("campaign_name", "data.campaign_name"),
        "platform": ("platform", "data.platform"),
        "status": ("status", "data.status"),
        "region": ("audience.region", "data.audience.region", "region", "data.region"),
        "age_group": (
            "audience.age_group",
            "data.audience.age_group",
            "age_group",
            "data.age_group",
        ),
        **{
            metric: (
                f"metrics.{metric}",
                f"data.metrics.{metric}",
                metric,
                f"data.{metric}",
            )
            for metric in METRICS
        },
        "event_timestamp": ("vendor_timestamp", "data.vendor_timestamp"),
    },
    # Vendor A's timestamp formats. Ambiguous dates are parsed as month-first.
    time_patterns=(
        "yyyy-MM-dd'T'HH:mm:ssX",
        "yyyy-MM-dd HH:mm:ss",
        "yyyy-MM-dd",
        "MM-dd-yyyy",
        "dd-MM-yyyy",
    ),
)

#: Vendor A's feed including its paginated export, whose envelope contains an array of records.
PAGED_FEED = replace(CAMPAIGN_FEED, list_paths=("data",))

#: Vendor B: CSV rows of daily metrics per ad network.
NETWORK_FEED = Feed(
    vendor="vendor_b",
    file_format="csv",
    file_suffix=".csv",
    sources={
        "id": ("ad_network_id",),
        "name": ("network_name",),
        "platform": ("network_name",),
        "region": ("region",),
        "impressions": ("impressions",),
        "clicks": ("clicks",),
        "spend": ("spend_usd",),
        "event_timestamp": ("report_date",),
    },
    # Vendor B's date formats. Two-digit years are parsed as 2000 to 2099.
    time_patterns=("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "MM-dd-yyyy", "MM/dd/yy"),
)

STANDARD_FEEDS = (CAMPAIGN_FEED, NETWORK_FEED)
