"""Marketing-acquisition analytics on Spark.

Reads ad-spend, app-event, billing and exchange-rate feeds, removes duplicate
and restated rows, normalises ids, time zones and currencies, credits each
user to the campaign of their first install, and reports daily spend,
installs, trials, purchases, revenue, CAC and ROAS by channel and campaign,
with checks for freshness, integrity and agreement with the ad platforms'
own totals.  Every model is a function from DataFrames to a DataFrame.
"""

from acqlens.config import Settings
from acqlens.sources.tables import Feeds
from acqlens.plans.pipeline import Pipeline

__all__ = ["Settings", "Feeds", "Pipeline"]
