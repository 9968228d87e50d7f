"""Refresh the campaign report incrementally, avoiding a full scan after every reload."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adtally.analytics.reports import CAMPAIGN_REPORT, Report
from adtally.functions.numbers import to_cents
from adtally.jobs.publish import publish_report
from adtally.operators.balances import (
    balances_to_totals,
    build_balance_schema,
    facts_to_balances,
    merge_balances,
    negate_balances,
)
from adtally.operators.conform import with_load_time
from adtally.operators.dedup import deduplicate
from adtally.session import cached, run_concurrently
from adtally.sources.store import (
    Change,
    PartitionedStore,
    apply_atomically,
    collect_distinct_days,
    recover_committed_changes,
)

_CAMPAIGN_KEY = ("id", "name")
_CAMPAIGN_DAY_KEY = (*_CAMPAIGN_KEY, "date_str")


def _build_report_rows(balances: DataFrame) -> DataFrame:
    spend = to_cents("total_spend").alias("total_spend")
    return balances_to_totals(balances, _CAMPAIGN_KEY).select(
        *_CAMPAIGN_KEY, spend, "total_clicks", "rows"
    )


class IncrementalCampaignReport:
    """Campaign report maintained from persisted totals and daily subtotals.

    A reload subtracts the old subtotals for its days and adds the new ones. Both tables are updated
    atomically, so a reload can be repeated, or retried after a failure, without double counting.
    """

    def __init__(
        self, store: PartitionedStore, state_folder: str, report_folder: str
    ) -> None:
        make_store = partial(PartitionedStore, store.spark)
        self._store = store
        self._parts = make_store(
            f"{state_folder}/days", build_balance_schema(_CAMPAIGN_DAY_KEY)
        )
        self._totals = make_store(
            f"{state_folder}/totals",
            build_balance_schema([*_CAMPAIGN_KEY, "period"]),
            ("period",),
        )
        self._report_folder = report_folder

    def initialize(self) -> None:
        """Compute and save totals for the whole store. No other step reads stored facts."""
        self._replace_days(
            self._store.read(), {*self._store.days(), *self._parts.days()}
        )

    def reload(self, records: DataFrame, load_time: str | None = None) -> None:
        """Overwrite the records' date partitions in the store and update the saved totals."""
        with cached(with_load_time(deduplicate(records), load_time)) as batch_df:
            run_concurrently(
                self._store.spark,
                partial(self._replace_days, batch_df, collect_distinct_days(batch_df)),
                partial(self._store.replace_partitions, batch_df),
            )

    def publish(self) -> DataFrame:
        """Publish and return the report from the saved totals, with spend rounded to cents."""
        recover_committed_changes(self._parts, self._totals)
        report = Report(CAMPAIGN_REPORT.name, _build_report_rows, CAMPAIGN_REPORT.order)
        return publish_report(self._totals.read(), self._report_folder, report)

    def _replace_days(self, facts: DataFrame, days: Collection[str]) -> None:
        recover_committed_changes(self._parts, self._totals)
        new_balances_df = facts_to_balances(facts, _CAMPAIGN_DAY_KEY)
        totals_df = merge_balances(
            _CAMPAIGN_KEY,
            self._totals.read(),
            negate_balances(self._parts.read_days(days)),
            new_balances_df,
        )
        apply_atomically(
            (
                self._parts,
                Change(merge_balances(_CAMPAIGN_DAY_KEY, new_balances_df), days=days),
            ),
            (
                self._totals,
                Change(totals_df.withColumn("period", lit("all")), days=["all"]),
            ),
        )
