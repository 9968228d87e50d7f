"""Load, validate and report on advertising metrics from vendors with different schemas."""

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED, PAGED_FEED, Feed
from adtally.jobs.load import load_and_report, load_landing_folder
from adtally.jobs.publish import publish_reports
from adtally.operators.conform import conform
from adtally.operators.dedup import deduplicate
from adtally.operators.flatten import flatten
from adtally.session import build_session
from adtally.sources.store import PartitionedStore

__all__ = [
    "CAMPAIGN_FEED",
    "NETWORK_FEED",
    "PAGED_FEED",
    "Feed",
    "PartitionedStore",
    "build_session",
    "conform",
    "deduplicate",
    "flatten",
    "load_and_report",
    "load_landing_folder",
    "publish_reports",
]
