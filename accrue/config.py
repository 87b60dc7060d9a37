"""Business parameters shared by every job.

The defaults describe the agency the tables come from; every value can be
overridden by building a new ``Settings`` with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Canonical transaction type for each raw carrier code. '' and NULL map to EMPTY
# separately; any other code is outside the table and gets quarantined.
TRANSACTION_CODES: dict[str, str] = {
    "REGISTER": "REGISTER",
    "SF": "SF",
    "REINSTATE": "REINSTATE",
    "ENDORSEMENT": "ENDORSEMENT",
    "RATE PROVISIONAL": "ENDORSEMENT",
    "RATE NON - PROVISIONAL": "ENDORSEMENT",
    "AUDIT - EXPIRATION": "AUDIT",
    "AUDIT - CANCELLATION": "AUDIT",
    "AUDIT - REVISE": "AUDIT",
    "NEGATE AUDIT": "AUDIT",
    "AUDIT - CORRECTIION": "AUDIT",
    "CANCEL PRO RATA": "MIDTERM CANCEL",
    "CANCEL - MIDTERM": "MIDTERM CANCEL",
    "CANCEL - FLAT": "FLAT CANCEL",
    "REPLACE BINDER": "REINSTATE",
}

# Cancel codes used to find a policy's cancellation process date.
POLICY_CANCEL_CODES = ("CANCEL PRO RATA", "CANCEL - FLAT", "CANCEL - MIDTERM")
# Cancel codes that anchor a primary contract for amortisation.
CONTRACT_CANCEL_CODES = ("CANCEL PRO RATA", "CANCEL - FLAT")

# Installments per year for each payment plan.
PLAN_MULTIPLIERS: dict[str, int] = {
    "Annually": 1,
    "Quarterly": 4,
    "Monthly": 12,
    "Pay Go": 12,
}

# Lead stages that leave the funnel, and the funnel step of every other known stage.
DROPPED_LEAD_STAGES = (
    "Sales Filter - Tech No xMod",
    "Sales Filter - No class code",
    "UW Filter - Temporary Hold",
    "Sales Filter - No phone number",
    "Sales Filter - Temporary Hold",
    "No phone number",
    "Contact Information Needed",
    "UW Filter - State Decline",
)
LEAD_STEPS: dict[str, tuple[str, ...]] = {
    "Leads": ("New", "Effective Date Pending"),
    "Connected": (
        "Effective Date Passed",
        "Approaching",
        "Lead DM Identified",
        "Sales Filter - Temporarily Closed",
        "Sales Filter - Business Closed",
        "Temporarily Closed",
        "Connected",
        "Lost",
    ),
    "DM Reached": (
        "Lead DM Reached",
        "Lead DM Information Requested",
        "Lead DM Requested Information",
        "Engaged - DM Reached",
    ),
    "App Started": (
        "Application Started",
        "Application Loss Runs Promised",
        "Application Payroll Bookkeeper Provided",
        "Application Loss Runs Sent",
        "UW Filter - UW Decline",
    ),
    "App Submitted": ("Application Submitted", "Won"),
}

# Prospect stages folded into coarser ones; other stages pass through unchanged.
PROSPECT_STAGE_FOLD: dict[str, str] = {
    "Bureau": "Risk",
    "Market Declined": "Risk",
    "Market Hold": "Risk",
    "Sales Declined": "Market Approved",
}

# Lender transaction types that count as fees.
LENDER_FEE_TYPES = ("Late Fee", "Check Charge", "Default Fee", "Waive", "Waive Corr")


@dataclass(frozen=True)
class Settings:
    primary_carrier: str = "Northgate Mutual"
    rider_carrier: str = "Rider Carrier"
    rider_product: str = "A&H"
    wc_product: str = "Workers' Comp"
    rider_marker: str = "A&H"
    rider_id_suffix: str = "ah"
    # Agency commission on rider premium; the rest is due to the rider carrier.
    rider_commission_rate: Decimal = Decimal("0.18")
    rider_carrier_share: Decimal = Decimal("0.82")
    # Flat rate at which primary-carrier written revenue is restated.
    restated_commission_rate: Decimal = Decimal("0.18")
    # Estimated audit uplift on non-audit premium for unverified contracts.
    audit_uplift: Decimal = Decimal("0.35")
    # Price of one rider head per installment.
    rider_unit_price: Decimal = Decimal("5.10")
    rider_exempt_labels: tuple[str, ...] = ()
    verified_status: str = "Verified"
    revenue_overrides: tuple[str, ...] = ()
    excluded_policy_ids: tuple[str, ...] = ()
    transaction_codes: dict[str, str] = field(default_factory=lambda: dict(TRANSACTION_CODES))
    plan_multipliers: dict[str, int] = field(default_factory=lambda: dict(PLAN_MULTIPLIERS))
    dropped_lead_stages: tuple[str, ...] = DROPPED_LEAD_STAGES
    lead_steps: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(LEAD_STEPS))
    prospect_stage_fold: dict[str, str] = field(default_factory=lambda: dict(PROSPECT_STAGE_FOLD))
    deal_pipelines: tuple[str, ...] = ("4411872", "4411873")
    expense_account_type: str = "Expense"
    balance_sheet_types: tuple[str, ...] = ("Asset", "Liability", "Equity")
    # Bank accounts whose movements are shown with the sign flipped, and those with a month-end balance.
    trust_accounts: tuple[str, ...] = ()
    tracked_accounts: tuple[str, ...] = ()
    lender_fee_types: tuple[str, ...] = LENDER_FEE_TYPES
    # Months of straight-line amortisation for lender finance fees.
    finance_fee_months: int = 12
    # Average month length used to turn day gaps into month offsets.
    days_per_month: Decimal = Decimal("30.436875")
    # Optional fixed report calendar (first and last month, inclusive).
    calendar_start: str | None = None
    calendar_end: str | None = None


DEFAULT = Settings()
