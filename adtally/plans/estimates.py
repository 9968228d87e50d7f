"""Sketches, Bloom filters and sampling."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import estimates
from adtally.feeds import CAMPAIGN_FEED
from adtally.operators.conform import conform
from adtally.operators.key_filter import save_key_filter, screen_keys
from adtally.quality.deliveries import find_heavy_campaigns
from adtally.quality.profile import draw_audit_sample
from adtally.scratch import new_folder
from adtally.sources.archive import Archive


def approx_campaigns_by_period(spark: SparkSession, archive: str) -> DataFrame:
    """Save daily sketches and use them to estimate distinct active campaigns per period."""
    sketch_path = new_folder(spark, "campaign-sketches")
    estimates.save_campaign_sketches(Archive(spark, archive).facts(), sketch_path)
    return estimates.estimate_campaigns_by_period(spark, sketch_path)


def approx_click_cost_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate cost-per-click quantiles for each vendor and region."""
    return estimates.click_cost_quantiles(Archive(spark, archive).facts())


def approx_heavy_campaigns(spark: SparkSession, archive: str) -> DataFrame:
    """Find the top 20 campaigns by record count (heavy hitters) in vendor A's feed."""
    return find_heavy_campaigns(
        conform(Archive(spark, archive).table("campaign_feed"), CAMPAIGN_FEED)
    )


APPROX_HEAVY_CAMPAIGNS_SQL = """
SELECT id, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM (SELECT coalesce(campaign_id, data.campaign_id) AS id FROM campaign_feed)
WHERE id IS NOT NULL GROUP BY id ORDER BY records DESC, id LIMIT 20
"""


def screen_redelivered_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Save a Bloom filter of the stored fact keys and check incoming keys against it."""
    tables = Archive(spark, archive)
    filter_path = new_folder(spark, "key-filter")
    save_key_filter(tables.facts(), filter_path)
    return screen_keys(tables.records(), filter_path)


def sample_facts_for_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 facts per vendor and day."""
    return draw_audit_sample(Archive(spark, archive).facts())
