"""Business rules for the mart. Pass a modified copy to a job to reprocess history with different rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from ledgermart.operators.enrichment import ClassificationRule

# Description patterns for each transaction type, in order of precedence.
TYPE_RULES = (
    ClassificationRule("POS Purchase", ("pokupka:%",)),
    ClassificationRule("Bill Payment", ("oplata:%",)),
    ClassificationRule("Online Subscription", ("%apple.com/bill%", "%spotify ab%")),
    ClassificationRule("ATM Withdrawal", ("znyattya gotivky:%",)),
    ClassificationRule(
        "P2P Transfer", ("perekaz vid%", "perekaz na kartu%", "p2p popovnennya%")
    ),
    ClassificationRule("Business Account Funding", ("popovnennya rahunku fop%",)),
    ClassificationRule("Refund", ("povernennya:%",)),
    ClassificationRule("System Charge", ("interest_charge%",)),
)

# Keywords for transfer, top-up and refund, which classify a transaction as a credit.
DIRECTION_RULES = (
    ClassificationRule("Credit", ("%perekaz%", "%popovnennya%", "%povernennya%")),
)

# Lowercase prefix of a refund description, followed by the merchant name.
REFUND_PREFIX = "povernennya: "


@dataclass(frozen=True)
class BusinessRules:
    """Configurable business logic for the mart, as opposed to fixed properties of the source feeds."""

    base_currency: str = "UAH"
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2030, 12, 31)

    type_rules: tuple[ClassificationRule, ...] = TYPE_RULES
    direction_rules: tuple[ClassificationRule, ...] = DIRECTION_RULES
    # Derive the direction from the sign of the amount instead of the description.
    direction_from_sign: bool = False
    purchase_types: tuple[str, ...] = (
        "POS Purchase",
        "Bill Payment",
        "Online Subscription",
    )

    merchant_prefixes: tuple[str, ...] = ("Pokupka: ", "Oplata: ")
    # Match merchant prefixes case-insensitively. Otherwise, a case mismatch leaves the merchant unnamed.
    ignore_prefix_case: bool = False
    # MCCs whose transactions have no merchant (money transfers).
    codes_without_merchant: tuple[str, ...] = ("4829",)

    # Detect customer changes on cleaned values, so case or whitespace edits do not create a new version.
    compare_cleaned_customers: bool = False
    # Match transactions that predate a customer's first load to the first version instead of leaving them unmatched.
    backdate_first_version: bool = False
    # Keep transactions with an unknown account or customer version as fact rows with null keys.
    keep_unresolved: bool = False


STANDARD_RULES = BusinessRules()

# Produces one fact row per ledger row, so star schema totals reconcile with the ledger.
LOSSLESS_RULES = BusinessRules(
    ignore_prefix_case=True,
    compare_cleaned_customers=True,
    backdate_first_version=True,
    keep_unresolved=True,
)
