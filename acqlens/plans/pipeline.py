"""Wiring of the whole build: feeds → prep → intermediate → mart.

``Pipeline`` builds each model once per instance and hands the same
DataFrame to every consumer, so one query plan holds one copy of each
shared model and Spark can reuse its exchanges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from acqlens.config import DEFAULT, Settings
from acqlens.plans import models, prep
from acqlens.sources.tables import Feeds


class Pipeline:
    """All models of one build over one set of input tables.

    ``by`` names snapshot columns already present on every feed (see
    ``Feeds.as_of_each_load``); each model is then computed per snapshot.
    """

    def __init__(self, feeds: Feeds, settings: Settings = DEFAULT, by: Sequence[str] = ()):
        self.feeds = feeds
        self.settings = settings
        self.by = tuple(by)

    # prep
    @cached_property
    def meta_spend_latest(self) -> DataFrame:
        return prep.meta_spend_latest(self.feeds.meta_spend_export, self.by)

    @cached_property
    def google_spend_latest(self) -> DataFrame:
        return prep.google_spend_latest(self.feeds.google_ads_spend, self.by)

    @cached_property
    def tiktok_spend_hourly_latest(self) -> DataFrame:
        return prep.tiktok_spend_hourly_latest(self.feeds.tiktok_spend_hourly, self.settings, self.by)

    @cached_property
    def tiktok_spend_daily_native(self) -> DataFrame:
        return prep.tiktok_spend_daily_native(self.tiktok_spend_hourly_latest, self.by)

    @cached_property
    def forex_rates_latest(self) -> DataFrame:
        return prep.forex_rates_latest(self.feeds.forex_rates, self.by)

    @cached_property
    def platform_totals_latest(self) -> DataFrame:
        return prep.platform_totals_latest(self.feeds.platform_daily_totals, self.by)

    @cached_property
    def latest_events(self) -> DataFrame:
        return prep.latest_events(self.feeds.attribution_events, self.by)

    @cached_property
    def attribution_events_clean(self) -> DataFrame:
        return prep.clean_events(self.latest_events, self.settings, self.by)

    @cached_property
    def billing_transactions_clean(self) -> DataFrame:
        return prep.billing_transactions_clean(self.feeds.billing_transactions, self.settings, self.by)

    # intermediate
    @cached_property
    def tiktok_spend_usd(self) -> DataFrame:
        return models.tiktok_spend_usd(self.tiktok_spend_daily_native, self.forex_rates_latest, self.settings, self.by)

    @cached_property
    def spend_rows(self) -> DataFrame:
        return models.spend_rows(self.meta_spend_latest, self.google_spend_latest, self.tiktok_spend_usd, self.by)

    @cached_property
    def spend_daily(self) -> DataFrame:
        return models.spend_daily(self.spend_rows, self.feeds.account_channel_map, self.by)

    @cached_property
    def campaign_labels(self) -> DataFrame:
        return models.campaign_labels(self.spend_daily, self.by)

    @cached_property
    def campaign_channel_map(self) -> DataFrame:
        return models.campaign_channel_map(self.spend_daily, self.by)

    @cached_property
    def first_touch(self) -> DataFrame:
        return models.first_touch(self.attribution_events_clean, self.by)

    @cached_property
    def events_daily(self) -> DataFrame:
        return models.events_daily(self.attribution_events_clean, self.first_touch, self.by)

    @cached_property
    def revenue_daily(self) -> DataFrame:
        return models.revenue_daily(self.billing_transactions_clean, self.first_touch, self.by)

    @cached_property
    def spend_reconciliation(self) -> DataFrame:
        return models.spend_reconciliation(self.spend_daily, self.platform_totals_latest, self.by)

    @cached_property
    def daily_facts(self) -> DataFrame:
        return models.daily_facts(
            self.attribution_events_clean, self.billing_transactions_clean, self.first_touch, self.by
        )

    # mart
    @cached_property
    def marketing_performance_daily(self) -> DataFrame:
        return models.marketing_performance_daily(
            self.spend_daily, self.daily_facts, self.campaign_labels, sort=True, by=self.by
        )

    @cached_property
    def report_unsorted(self) -> DataFrame:
        """The daily report without the final sort, for further aggregation."""
        return models.marketing_performance_daily(
            self.spend_daily, self.daily_facts, self.campaign_labels, sort=False, by=self.by
        )
