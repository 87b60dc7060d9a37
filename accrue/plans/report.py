"""Monthly report jobs: written, earned and deferred premium and revenue, fees, liabilities.

Every function reads the landed tables under ``source_dir`` and returns a
lazy DataFrame; nothing is collected to the driver. ``ReportParts`` builds the
shared series once per job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from accrue.config import DEFAULT, Settings
from accrue.operators import amortization as am
from accrue.operators import books, fees, monthly, riders
from accrue.session import stage
from accrue.sources.landed import Sources


def read_once(df: DataFrame) -> DataFrame:
    """Leave a series that has a single reader in its plan."""
    return df


class ReportParts:
    """Shared series of the monthly report, each built when first asked for.

    ``keep`` is applied to every series. Jobs that read a series several times stage it; jobs that read
    each one once pass ``read_once``.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, keep: Callable[[DataFrame], DataFrame] = stage
    ):
        self.src = Sources(spark, source_dir)
        self.settings = settings
        self.keep = keep

    def storing(self, *series: str) -> ReportParts:
        """Stages the named series, which the job reads several times; name those that others are built on first."""
        for name in series:
            setattr(self, name, stage(getattr(self, name)))
        return self

    @property
    def start(self):
        return self.settings.calendar_start

    @property
    def end(self):
        return self.settings.calendar_end

    @cached_property
    def rider_annual(self) -> DataFrame:
        return self.keep(riders.rider_annual_premium(self.src.payments, self.src.policies, self.settings))

    @cached_property
    def rider_written(self) -> DataFrame:
        return self.keep(riders.rider_written_premium(self.rider_annual, self.src.primary_txns))

    @cached_property
    def remitted(self) -> DataFrame:
        """Monthly remittances to the rider carrier; none where the folder has no such table."""
        return monthly.remittances_by_month(self.src.optional("remittances"))

    @cached_property
    def rider_earned(self) -> DataFrame:
        return self.keep(riders.rider_earned_premium(self.rider_annual, self.src.primary_txns, self.settings))

    @cached_property
    def wc_written(self) -> DataFrame:
        return self.keep(am.wc_written_premium(self.src.primary_txns))

    @cached_property
    def wc_earned(self) -> DataFrame:
        return self.keep(am.wc_earned_premium(self.src.primary_txns, self.settings))

    @cached_property
    def commission_earned(self) -> DataFrame:
        return self.keep(am.commission_earned(self.src.rating, self.src.primary_txns, self.settings))

    @cached_property
    def written_revenue(self) -> DataFrame:
        return self.keep(monthly.written_revenue_monthly(self.src.rating, self.rider_written, self.settings))

    @cached_property
    def earned_totals(self) -> DataFrame:
        return self.keep(monthly.earned_totals(self.wc_earned, self.rider_earned, self.commission_earned, self.settings))


def contract_anchors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and cancel effective dates of every well-formed primary contract."""
    return am.contract_anchors(Sources(spark, source_dir).primary_txns)


def wc_earned_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly earned WC premium by stub amortisation of each primary transaction."""
    return ReportParts(spark, source_dir, keep=read_once).wc_earned


def wc_written_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly WC written premium: registered, adjustments and final."""
    return ReportParts(spark, source_dir, keep=read_once).wc_written


def commission_earned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly earned WC commission from each rating line's unrounded commission."""
    return ReportParts(spark, source_dir, keep=read_once).commission_earned


def rider_annual_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual rider premium inferred from the most common installment."""
    return ReportParts(spark, source_dir, keep=read_once).rider_annual


def rider_written_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rider written premium: registered, cancellation adjustment and final."""
    return ReportParts(spark, source_dir, keep=read_once).rider_written


def rider_earned_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly earned rider premium by stub amortisation with a prorated true-up."""
    return ReportParts(spark, source_dir, keep=read_once).rider_earned


def written_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly written revenue: WC commission, rider share and total."""
    return ReportParts(spark, source_dir, keep=read_once).written_revenue


def earned_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly earned premium and revenue for WC and rider, with totals."""
    return ReportParts(spark, source_dir, keep=read_once).earned_totals


def average_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total final premium, new registrations and average premium."""
    parts = ReportParts(spark, source_dir, keep=read_once)
    return monthly.average_premium(parts.wc_written, parts.rider_written, parts.src.primary_txns)


def deferred_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deferred revenue movement and running balance."""
    parts = ReportParts(spark, source_dir, keep=read_once).storing("rider_annual", "written_revenue", "earned_totals")
    return monthly.deferred_revenue(parts.written_revenue, parts.earned_totals, parts.start, parts.end)


def customer_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running earned premium less customer payments."""
    parts = ReportParts(spark, source_dir, keep=read_once).storing("earned_totals")
    return monthly.customer_liability(parts.earned_totals, parts.src.payments, parts.start, parts.end)


def carrier_remittance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider carrier position: due, remitted, remaining and negated running remaining."""
    parts = ReportParts(spark, source_dir)
    due = riders.rider_carrier_due(parts.rider_written, parts.settings)
    return monthly.carrier_remittance(due, parts.remitted, parts.start, parts.end)


def rejected_rider_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider payments without a policy or with an unknown payment plan."""
    s = Sources(spark, source_dir)
    return riders.rejected_rider_payments(s.payments, s.policies)


def operating_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earned revenue less ledger expenses per month and year to date."""
    parts = ReportParts(spark, source_dir, keep=read_once)
    return monthly.operating_result(parts.earned_totals, books.ledger_expenses(parts.src.gl, parts.settings))


def counterparty_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negated running amounts owed to customer, lender, carrier and agency."""
    return fees.counterparty_balances(Sources(spark, source_dir).reconciliation)


def prepaid_finance_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance fees amortised straight-line over twelve months."""
    return fees.prepaid_finance_fees(Sources(spark, source_dir).reconciliation)


def lender_policy_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance fees written and other lender fees paid, by policy start month."""
    return fees.lender_policy_fees(Sources(spark, source_dir).reconciliation)
