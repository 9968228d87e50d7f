"""Entity resolution: identify report rows that refer to the same campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    length,
    lit,
)

from adtally.functions.numbers import sum_partial_totals, sum_metrics
from adtally.functions.text import normalize_name
from adtally.operators.components import connected_components
from adtally.operators.filters import filter_known_campaigns, filter_known_clicks
from adtally.operators.lookup import join_on
from adtally.operators.similarity import find_similar_texts
from adtally.schema import CAMPAIGN_KEY
from adtally.scratch import materialize


def find_similar_campaign_names(facts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find name pairs with trigram similarity >= ``threshold``, normalizing case and whitespace.

    Names that normalize to the same text are compared with other names only once.
    """
    names = materialize(
        facts.select("name")
        .distinct()
        .withColumn("text", normalize_name("name"))
        .filter(isnotnull("name"))
    )
    exact_matches = (
        names.filter(length("text") >= 3)
        .groupBy("text")
        .count()
        .filter("count > 1")
        .select("text", "text", lit(1.0))
    )
    return (
        find_similar_texts(names, threshold)
        .union(exact_matches)
        .join(names.toDF("one", "text_a"), "text_a")
        .join(names.toDF("other", "text_b"), "text_b")
        .filter((col("text_a") != col("text_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("name_a"),
            greatest("one", "other").alias("name_b"),
            "similarity",
        )
    )


def link_renamed_campaigns(facts: DataFrame) -> DataFrame:
    """Group each vendor's campaigns into families: connected components linked by shared names.

    ``family_id`` is the smallest id in the component. Null and empty names create no edges.
    """
    names = materialize(
        filter_known_campaigns(facts).select(*CAMPAIGN_KEY, "name").distinct()
    )
    named_campaigns = names.filter(col("name") != "")
    # Linking each campaign to the minimum id with the same name avoids generating all pairs.
    min_ids = named_campaigns.groupBy("name", "vendor").agg(
        F.min("id").alias("first_holder")
    )
    edges = join_on(named_campaigns, min_ids, ["name", "vendor"]).select(
        *CAMPAIGN_KEY, "first_holder"
    )
    members = connected_components(edges.toDF("scope", "node", "other")).toDF(
        *CAMPAIGN_KEY, "family_id"
    )
    family_sizes = members.groupBy("vendor", "family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    campaigns = join_on(
        names.select(*CAMPAIGN_KEY).distinct(), members, CAMPAIGN_KEY
    ).withColumn("family_id", coalesce("family_id", "id"))
    return join_on(campaigns, family_sizes, ["vendor", "family_id"]).fillna(
        {"family_size": 1}
    )


def totals_by_family(facts: DataFrame) -> DataFrame:
    """Aggregate spend, clicks and row counts per family of renamed or recreated campaigns.

    Each vendor's facts with a null id are grouped under a null ``family_id`` to preserve totals.
    """
    campaign_totals = (
        filter_known_clicks(facts)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*sum_metrics("spend", "clicks"), count("*").alias("rows"))
    )
    return (
        join_on(campaign_totals, link_renamed_campaigns(facts), CAMPAIGN_KEY)
        .groupBy("vendor", "family_id")
        .agg(
            count("id").alias("campaigns"),
            *sum_partial_totals("spend", "clicks"),
            F.sum("rows").alias("rows"),
        )
    )
