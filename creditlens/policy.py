"""Business vocabulary of the lending reports, as named defaults.

Every constant here is the default of a report parameter; reports accept overrides.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Test accounts: user ids in this inclusive range are internal and excluded from real-user reports.
TEST_USER_LO = 3_000_000
TEST_USER_HI = 5_000_000

# Application states: 350 is an approval; 360 and 400 are later states of an approval.
APPROVED_STATE = 350

# Auto-loan and car-owner sub-business types.
AUTO_SUB_TYPES = (4040, 4041, 4043, 4046, 4047)
# Sub-type 4043 applied within this many days of base credit is reported as 4041.
RECLASSIFY_FROM = 4043
RECLASSIFY_TO = 4041
RECLASSIFY_DAYS = 14

WHITE_COLLAR_SUB_TYPE = 4010
OFFLINE_CHANNEL = 300
# credit_type 30 is not a credit application.
NON_CREDIT_TYPE = 30

# Order type 250 is the special-purpose product; other order types are the general card.
SPECIAL_ORDER_TYPE = 250

# The tracked loan product and its launch date.
TRACKED_PRODUCT = 202013

# Multi-lender scene of the risk engine and its two payload features.
MULTI_LENDER_SCENE = 231050
FEATURE_3MON = "id_num_fraud_apply_count_3mon"
FEATURE_12MON = "id_num_fraud_apply_count_12mon"

# Customer segments by user_type, in report order.
SEGMENTS = (
    ("student", (0, 1, 3)),
    ("vocational", (240,)),
    ("worker", (220, 230)),
    ("cash_advance", (200,)),
)

# Overdue thresholds in days ("N+ overdue").
OVERDUE_THRESHOLDS = (1, 7, 30, 180)

# Lateness buckets of an order or instalment: label and inclusive lower bound in days.
LATENESS_BUCKETS = (
    ("current", 0),
    ("1-6", 1),
    ("7-29", 7),
    ("30-179", 30),
    ("180+", 180),
)
UNKNOWN_BUCKET = "unknown"

# Multi-lender count bands: label and inclusive range.
COUNT_BANDS = (
    ("band_0", 0, 0),
    ("band_1_3", 1, 3),
    ("band_4_6", 4, 6),
    ("band_7_9", 7, 9),
    ("band_10_plus", 10, None),
)

# Receivable aging buckets: label and inclusive upper bound of days past due.
AGING_BUCKETS = (
    ("not_due", 0),
    ("1-30", 30),
    ("31-60", 60),
    ("61-90", 90),
    ("91-180", 180),
)
AGING_LAST = "181+"


def resolve_now(now: dt.datetime | None = None) -> dt.datetime:
    """The report's clock: the given time, or the wall clock read once (to the second), so
    every part of a report sees the same instant."""
    return now if now is not None else dt.datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class RunParameters:
    """Pinned parameters of one scheduled reporting run.

    ``now`` is the run's clock, resolved once so that every report of the run sees the same
    time. ``as_of`` is the report date of the portfolio report. The manager and user ids are
    the subjects of the per-manager and per-customer lookups.
    """

    now: dt.datetime = dt.datetime(2018, 12, 15, 9, 0, 0)
    as_of: dt.date = dt.date(2018, 12, 10)
    overdue_order_managers: tuple[int, ...] = (10003,)
    overdue_user_managers: tuple[int, ...] = (10003, 10004, 10010)
    borrower_manager: int = 10003
    new_customer_manager: int = 10003
    lookup_user: int = 4950017
    snapshot_load_day: dt.date = dt.date(2018, 12, 14)
    log_load_range: tuple[dt.date, dt.date] = field(
        default=(dt.date(2018, 4, 1), dt.date(2018, 12, 15))
    )

    @property
    def today(self) -> dt.date:
        return self.now.date()


DEFAULT_RUN = RunParameters()
