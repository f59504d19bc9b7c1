"""Business rules of the subscription data, kept as plain data.

Every list here is a value the cleaning and analysis jobs must match
exactly (case-sensitive text), so it is written out once, in its natural
order, and used from here everywhere else.
"""

from __future__ import annotations

# Renewal statuses by reason category; a status not listed (NULL included)
# counts as "Renewed".
STATUS_CATEGORIES: list[tuple[str, list[str]]] = [
    ("Price Objections / Low Derived Value", [
        "Not Affordable",
        "Not Value for Money",
        "Price Increase",
        "Insufficient Contract Value",
    ]),
    ("Customer Service Issues", ["Poor Customer Service"]),
    ("Audit Not Passed", ["Can't Pass Audit"]),
    ("Loss to Competitor", ["Competitor Accreditation"]),
    ("Circumstantial", [
        "Do Not Work for Client",
        "Outside UK",
        "No Longer Trading",
        "Supply Only",
        "Lost Anchor Client",
        "Anchor client close down",
    ]),
    ("Still in Decision Process", [
        "Need time to consider",
        "Need time to consider - 30 days",
        "Need time to consider - 60 days",
        "Need time to consider - 90 days",
        "Intention to Proceed",
        "Contact Made Deciding",
        "Attempted Contact",
    ]),
    ("Unresponsive", ["Non Responsive", "Refused to Discuss"]),
    ("Payment Issues", ["Promised to Pay - Fees not Received"]),
    ("Unknown", [
        "Unable to Confirm Reason for Cancellation",
        "Existing safecontractor member",
    ]),
]
DEFAULT_CATEGORY = "Renewed"

# Statuses that mean the renewal is still open: their outcome becomes Pending.
PENDING_STATUSES: list[str] = [
    "Need time to consider",
    "Need time to consider - 30 days",
    "Need time to consider - 60 days",
    "Need time to consider - 90 days",
    "Intention to Proceed",
    "Contact Made Deciding",
    "Attempted Contact",
    "Non Responsive",
    "Promised to Pay - Fees not Received",
    "Existing safecontractor member",
]
PENDING_OUTCOME = "Pending"
# Days that a customer asked for, by status.
TIME_ASKED_FOR: dict[str, int] = {
    "Need time to consider - 30 days": 30,
    "Need time to consider - 60 days": 60,
    "Need time to consider - 90 days": 90,
}

# Outcomes and the statuses/categories that several reports single out.
WON, LOST = "Won", "Lost"
DUPLICATE_STATUS = "Duplicate Entry"
NOT_VALUE_FOR_MONEY = "Not Value for Money"
NON_RESPONSIVE = "Non Responsive"
COMPETITOR_STATUS = "Competitor Accreditation"
PRICE_CATEGORY = "Price Objections / Low Derived Value"
CIRCUMSTANTIAL = "Circumstantial"
UNRESPONSIVE = "Unresponsive"

# Live-account survivorship: best account stage first, then best membership.
ACCOUNT_STAGE_ORDER: list[str] = [
    "Published", "Vetting", "Renewal Process", "Membership Only", "Suspended",
]
MEMBERSHIP_ORDER: list[str] = ["Accredited", "Member Only"]
# Stage spellings repaired before ranking.
ACCOUNT_STAGE_FIXES: dict[str, str] = {"vetting": "Vetting"}
# A missing date counts as this day when taking the latest of several dates.
MISSING_DATE = "1900-01-01"

# Renewal export repairs: a malformed date text and a misspelt band.
RENEWAL_DATE_FIXES: dict[str, str] = {"29/10.2020": "2020-10-29"}
BAND_SPELLING_FIXES: dict[str, str] = {"Bond B": "Band B"}
# Band C is sold as one product but priced as two bands by head count.
SPLIT_BAND = "Band C"
SPLIT_BAND_UPPER = ("Band C2", 11, 15)   # label, lowest and highest employees
SPLIT_BAND_LOWER = "Band C1"             # everything else, NULL included

# Band implied by head count: (label, lowest, highest or None).
EMPLOYEE_BANDS: list[tuple[str, int, int | None]] = [
    ("Band A", 1, 1),
    ("Band B", 2, 4),
    ("Band C1", 5, 9),
    ("Band C2", 10, 15),
    ("Band D", 16, 30),
    ("Band E", 31, 50),
    ("Band F", 51, 250),
    ("Band G", 251, None),
]

# 2020 pandemic periods by renewal date (inclusive bounds); anything else,
# NULL included, falls in the last one.
RENEWAL_PERIODS: list[tuple[str, str | None, str]] = [
    ("Pre-COVID (Jan-Mar)", None, "2020-03-22"),
    ("Lockdown 1 (Mar-Jun)", "2020-03-23", "2020-06-30"),
    ("Summer/Autumn (Jul-Oct)", "2020-07-01", "2020-10-31"),
]
LAST_RENEWAL_PERIOD = "Lockdown 2 (Nov-Dec)"

# Client tiers by number of clients: (label, lowest, highest).
CLIENT_TIERS: list[tuple[str, int, int]] = [
    ("Single Client", 1, 1),
    ("Few Clients", 2, 4),
]
DEFAULT_CLIENT_TIER = "Many Clients"

# Live subsidiary types that the lifetime-value roll-up distinguishes.
PARENT, SUBSIDIARY = "Parent", "Subsidiary"
