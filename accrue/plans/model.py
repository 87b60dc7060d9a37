"""Financial model jobs: policy dimension, written and earned ledgers, checks.

Each query function takes ``(spark, source_dir)`` and returns a lazy
DataFrame. ``ModelParts`` builds the shared intermediate results once per job
so that a job that needs several of them plans them from one set of scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from accrue.config import DEFAULT, Settings
from accrue.operators import audits, books, cohorts, cover, customers, earning, ledger, policies, portfolio, quality, riders, sales, statements
from accrue.operators import amortization as am
from accrue.session import stage
from accrue.sources.landed import Sources


class ModelParts:
    """Shared intermediate results of the model, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT):
        self.src = Sources(spark, source_dir)
        self.settings = settings

    @cached_property
    def dimension_wide(self) -> DataFrame:
        s = self.src
        return stage(
            policies.policy_dimension_wide(s.policies, s.loans, s.primary_txns, s.other_txns, self.settings)
        )

    @cached_property
    def txns(self) -> DataFrame:
        s = self.src
        return stage(
            ledger.policy_transactions(self.dimension_wide, s.primary_txns, s.other_txns, self.settings)
        )

    @cached_property
    def targets(self) -> DataFrame:
        return stage(ledger.revenue_targets(self.dimension_wide, self.txns, self.src.rating, self.settings))

    @cached_property
    def allocation(self) -> DataFrame:
        return stage(ledger.written_revenue_allocation(self.txns, self.targets))

    @cached_property
    def earned(self) -> DataFrame:
        return earning.earned_transactions(self.dimension_wide, self.txns, self.targets)

    @cached_property
    def normalized_wide(self) -> DataFrame:
        s = self.src
        return ledger.normalized_transactions_wide(s.primary_txns, s.other_txns, self.settings)

    @cached_property
    def normalized_known(self) -> DataFrame:
        return self.normalized_wide.where("txn_type IS NOT NULL")

    @cached_property
    def restated(self) -> DataFrame:
        return ledger.restated_rows(self.allocation, self.targets, self.dimension_wide, self.settings)

    @cached_property
    def cohorts(self) -> DataFrame:
        return policies.customer_cohorts(policies.scope_policies(self.src.policies, self.settings))

    @cached_property
    def status(self) -> DataFrame:
        return policies.customer_status(policies.scope_policies(self.src.policies, self.settings))

    @cached_property
    def populations(self) -> DataFrame:
        return audits.audit_populations(self.src.policies, self.src.audits, self.settings)

    @cached_property
    def projected(self) -> DataFrame:
        return audits.projected_audits(self.populations, self.src.primary_txns, self.cohorts, self.settings)

    @cached_property
    def rider_rows(self) -> DataFrame:
        s = self.src
        terms = policies.policy_terms(s.policies, s.primary_txns, s.other_txns, self.settings)
        return riders.rider_transactions(s.policies, terms, self.settings)

    @cached_property
    def premium_and_quarantine(self) -> tuple[DataFrame, DataFrame]:
        return ledger.premium_ledger(
            self.dimension_wide, self.restated, self.projected, self.rider_rows, self.settings
        )

    @cached_property
    def premium_ledger(self) -> DataFrame:
        return stage(self.premium_and_quarantine[0])

    @cached_property
    def customer_rows(self) -> DataFrame:
        return customers.rows_with_policy(self.normalized_known, self.dimension_wide, self.settings)

    @cached_property
    def bind_cancel(self) -> DataFrame:
        return customers.bind_cancel_events(self.customer_rows)

    @cached_property
    def non_renewals(self) -> DataFrame:
        return customers.non_renewals(self.customer_rows, self.status, self.bind_cancel)

    @cached_property
    def cohort_chain(self) -> DataFrame:
        return stage(cohorts.renewal_chain(self.premium_ledger.where("feed <> 'projection'")))

    @cached_property
    def rolled_and_moved(self) -> tuple[DataFrame, DataFrame]:
        return cohorts.roll_audits_forward(self.premium_ledger, self.cohort_chain)

    @cached_property
    def rolled(self) -> DataFrame:
        return stage(self.rolled_and_moved[0])

    @cached_property
    def end_entries(self) -> DataFrame:
        return cohorts.end_policy_entries(self.rolled_and_moved[0], self.cohort_chain, self.dimension_wide)

    @cached_property
    def cohort_ledger(self) -> DataFrame:
        ends = cohorts.end_policy_entries(self.rolled, self.cohort_chain, self.dimension_wide)
        return cohorts.cohort_premium(self.rolled, stage(ends))


def policy_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancel-adjusted expiry and calendar-month term of every policy."""
    s = Sources(spark, source_dir)
    return policies.policy_terms(s.policies, s.primary_txns, s.other_txns)


def billing_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financed, agency-billed or direct-billed, per policy."""
    s = Sources(spark, source_dir)
    return policies.billing_types(s.policies, s.loans)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's earliest policy start and its month."""
    return policies.customer_cohorts(Sources(spark, source_dir).policies)


def customer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active if any of the customer's policies is active, else Cancelled."""
    return policies.customer_status(Sources(spark, source_dir).policies)


def policy_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per policy and product with rider split, billing, cohort and term."""
    s = Sources(spark, source_dir)
    return policies.policy_dimension(s.policies, s.loans, s.primary_txns, s.other_txns)


def normalized_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both carrier feeds with canonical types and accounting dates."""
    s = Sources(spark, source_dir)
    return ledger.normalized_transactions(s.primary_txns, s.other_txns)


def policy_revenue_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium total and revenue target that each policy's schedules must reach."""
    return ModelParts(spark, source_dir).targets


def coverage_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per policy month of cover."""
    return earning.coverage_schedule(ModelParts(spark, source_dir).dimension_wide)


def written_revenue_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policy's revenue target spread over its written rows."""
    parts = ModelParts(spark, source_dir)
    return ledger.written_revenue_allocation(parts.txns, parts.targets).select(*ledger.ALLOCATION_COLUMNS)


def restate_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-carrier revenue restated at a flat rate, gap booked on the latest audit."""
    parts = ModelParts(spark, source_dir)
    return ledger.restate_commission(parts.allocation, parts.targets, parts.dimension_wide)


def earned_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch-up earned premium and revenue per policy month, plus audits earned at once."""
    return ModelParts(spark, source_dir).earned


def movement_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, Renewal, Expansion or Churn, and WC or Cross, per written row."""
    parts = ModelParts(spark, source_dir)
    known = parts.normalized_wide.where("txn_type IS NOT NULL")
    return ledger.movement_buckets(known, parts.src.policies).select(
        "feed", "src_seq", "movement", "product_bucket"
    )


def dq_register_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary contracts without exactly one register, or with several cancels."""
    return am.register_cardinality_violations(Sources(spark, source_dir).primary_txns)


def dq_schedule_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earned schedules and amortised rows that do not add up to their sources."""
    parts = ModelParts(spark, source_dir)
    policy_gaps = earning.schedule_gaps(parts.earned, parts.targets)
    wc = am.wc_amortization_gaps(parts.src.primary_txns, parts.settings).selectExpr(
        "'wc_amortized' AS check", "key_value", "expected", "actual"
    )
    return policy_gaps.unionByName(wc)


def audit_populations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished policies split into verified and unverified audits."""
    return ModelParts(spark, source_dir).populations


def audit_change_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rate by which verified audits changed premium, up and down."""
    parts = ModelParts(spark, source_dir)
    return audits.audit_change_rates(parts.populations, parts.src.primary_txns)


def projected_audits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated audits for finished, unverified contracts with no booked audit."""
    return ModelParts(spark, source_dir).projected


def premium_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished written premium ledger, projected audits included."""
    return ModelParts(spark, source_dir).premium_and_quarantine[0]


def bind_cancel_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the first binding transaction and the last cancellation."""
    return ModelParts(spark, source_dir).bind_cancel


def non_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-renewal events of inactive customers that never cancelled."""
    return ModelParts(spark, source_dir).non_renewals


def customer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifecycle events with age in months since the cohort."""
    parts = ModelParts(spark, source_dir)
    return customers.customer_events(parts.bind_cancel, parts.status, parts.non_renewals, parts.cohorts)


def renewal_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policy's place in its customer's renewal chain, per product."""
    parts = ModelParts(spark, source_dir)
    return cohorts.renewal_chain(parts.customer_rows)


def roll_audits_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of renewed policies moved onto the successor policy and date."""
    return ModelParts(spark, source_dir).rolled_and_moved[1]


def end_policy_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One End Policy row per policy reversing its total."""
    return ModelParts(spark, source_dir).end_entries


def cohort_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort ledger with ages since each customer's cohort month."""
    return ModelParts(spark, source_dir).cohort_ledger


def cohort_policy_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per policy, its first opening row and its End Policy row, with ages."""
    return cohorts.cohort_policy_events(ModelParts(spark, source_dir).cohort_ledger)


def dq_missing_related(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled policies without a cancel row, policies without rows, contracts without a start."""
    parts = ModelParts(spark, source_dir)
    s = parts.src
    terms = policies.policy_terms(s.policies, s.primary_txns, s.other_txns, parts.settings)
    return quality.missing_related(
        s.policies,
        terms,
        parts.dimension_wide,
        parts.targets,
        audits.contracts_without_start(parts.populations, s.primary_txns),
    )


def dq_unmapped_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction types, payment plans and lead stages outside the code lists; NULL premiums."""
    s = Sources(spark, source_dir)
    return quality.unmapped_values(s.primary_txns, s.other_txns, s.policies, s.leads)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that must be unique but repeat: contract headers, record ids, landing order, daily balances."""
    s = Sources(spark, source_dir)
    checks = [
        quality.duplicate_keys(quality.contract_headers(s.primary_txns), ["contract_id"], "contract_headers"),
        quality.duplicate_keys(s.policies, ["policy_id"], "policies"),
        quality.duplicate_keys(s.other_txns, ["record_id"], "other_txns"),
        quality.duplicate_keys(s.primary_txns, ["src_seq"], "primary_txns"),
        quality.duplicate_keys(s.loans, ["loan_number"], "loans"),
        quality.duplicate_keys(s.payments, ["payment_id"], "payments"),
        quality.duplicate_keys(s.deals, ["deal_id"], "deals"),
        quality.duplicate_keys(s.leads, ["lead_id"], "leads"),
        quality.duplicate_keys(s.optional("balances"), ["account", "balance_date"], "balances"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def deal_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count and amount of new-business and renewal deals."""
    return sales.deal_bookings(Sources(spark, source_dir).deals)


def deal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals of the chosen pipelines by effective year, month and type."""
    return sales.deal_counts(Sources(spark, source_dir).deals)


def lost_lead_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last real stage of each lost lead."""
    s = Sources(spark, source_dir)
    return sales.lost_lead_stage(s.leads, s.lead_history)


def lead_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads by effective month, created month and funnel step."""
    s = Sources(spark, source_dir)
    return sales.lead_funnel(s.leads, s.lead_history)


def ledger_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly general-ledger expenses by department and model line."""
    return books.ledger_expenses(Sources(spark, source_dir).gl)


def balance_sheet_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly balance-sheet movement by account type."""
    return books.balance_sheet_movements(Sources(spark, source_dir).gl)


def rider_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """A register for each rider and a cancel for cancelled ones."""
    return ModelParts(spark, source_dir).rider_rows


def book_of_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies, customers, premium and revenue by start month, producer, state and product."""
    parts = ModelParts(spark, source_dir)
    return portfolio.book_of_business(parts.dimension_wide, parts.src.policies, parts.targets)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each cohort month that still have cover at each age."""
    return portfolio.cohort_retention(ModelParts(spark, source_dir).dimension_wide)


def premium_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written premium of each start month by the age at which it was processed."""
    parts = ModelParts(spark, source_dir)
    return portfolio.premium_development(parts.dimension_wide, parts.txns)


def lead_funnel_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads by month and funnel step, each step with the leads that went further."""
    return sales.lead_funnel_cumulative(lead_funnel(spark, source_dir))


def lead_totals_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-counted leads by effective month and governing class code."""
    return sales.lead_totals(Sources(spark, source_dir).table("lead_counts"))


def bank_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bank balances against the cash lines between them."""
    s = Sources(spark, source_dir)
    return books.bank_reconciliation(s.table("cash"), s.table("balances"))


def trust_movements(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly cash movement per bank account, trust accounts with the sign flipped."""
    return books.trust_movements(Sources(spark, source_dir).table("cash"), settings.trust_accounts)


def closing_balances(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Month-end balance per tracked bank account, and their sum; repeated account days are left out."""
    balances = books.single_balances(Sources(spark, source_dir).table("balances"))
    return books.closing_balances(balances, settings.tracked_accounts)


def lead_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-counted leads by effective month."""
    return sales.lead_totals(Sources(spark, source_dir).table("lead_counts"), by_class=False)


def loss_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose next policy starts after a gap in cover."""
    s = Sources(spark, source_dir)
    return cover.loss_of_cover(policies.with_terms(s.policies, s.primary_txns, s.other_txns))


def in_force_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies, customers and premium in force at each month end, by carrier and product."""
    parts = ModelParts(spark, source_dir)
    return cover.in_force_book(parts.dimension_wide, parts.txns)


def producer_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission statements: earned revenue and open audits per producer and month."""
    parts = ModelParts(spark, source_dir)
    return statements.producer_commission(parts.earned, parts.dimension_wide, parts.populations, parts.src.policies)
