"""The model graph: staged relations, intermediates and marts of one build.

``BankModels`` wires the operators together lazily.  Nothing runs until an
action; each property returns a DataFrame whose plan includes everything it
depends on, so Catalyst can prune columns and push filters through the whole
chain.  One ``as_of`` date is fixed per build so the customer dimension and
the churn snapshot cannot straddle midnight.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity, cohorts, customers, funnel, staging
from ledgerlens.sources.raw import RawTables, load_raw_tables_from

# The day recency and churn are measured from when no date is given: the day
# after the last day of activity in the exports.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


class BankModels:
    """Staging, intermediate models and marts over one set of raw tables."""

    def __init__(self, raw: RawTables, as_of: dt.date | str = DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> "BankModels":
        return cls(load_raw_tables_from(spark, data_dir), as_of)

    # Staging ---------------------------------------------------------------
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw.users)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.transactions)

    @cached_property
    def stg_app_events(self) -> DataFrame:
        return staging.stg_app_events(self.raw.events)

    @cached_property
    def stg_cards(self) -> DataFrame:
        return staging.stg_cards(self.raw.cards)

    # Intermediates ---------------------------------------------------------
    @cached_property
    def int_user_activity(self) -> DataFrame:
        return activity.int_user_activity(self.stg_app_events, self.stg_transactions)

    @cached_property
    def int_onboarding_funnel(self) -> DataFrame:
        return funnel.int_onboarding_funnel(self.stg_users, self.stg_app_events)

    # Marts -------------------------------------------------------------------
    @cached_property
    def fct_transactions(self) -> DataFrame:
        return customers.fct_transactions(self.stg_transactions, self.stg_users)

    @cached_property
    def dim_users(self) -> DataFrame:
        return customers.dim_users(self.stg_users, self.stg_transactions, self.stg_cards, self.as_of)

    @cached_property
    def fct_retention(self) -> DataFrame:
        return cohorts.fct_retention(self.stg_users, self.int_user_activity)

    @cached_property
    def fct_churn(self) -> DataFrame:
        return cohorts.fct_churn(self.stg_users, self.int_user_activity, self.as_of)

    @cached_property
    def fct_activation_funnel(self) -> DataFrame:
        return funnel.fct_activation_funnel(self.int_onboarding_funnel)

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_users": self.stg_users,
            "stg_transactions": self.stg_transactions,
            "stg_app_events": self.stg_app_events,
            "stg_cards": self.stg_cards,
        }

    def marts(self) -> dict[str, tuple[str, DataFrame]]:
        """Mart name -> (subject namespace, DataFrame)."""
        return {
            "fct_transactions": ("finance", self.fct_transactions),
            "dim_users": ("product", self.dim_users),
            "fct_retention": ("product", self.fct_retention),
            "fct_churn": ("product", self.fct_churn),
            "fct_activation_funnel": ("marketing", self.fct_activation_funnel),
        }
