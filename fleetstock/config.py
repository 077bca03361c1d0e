"""Business codes and defaults shared by all operators.

These values are configuration of the ordering system, not computation:
status, stage and type codes, the provider's identity and its vendor rules.
"""

from __future__ import annotations

import datetime as _dt

# Default evaluation time for jobs ("now" of a run).
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Line (item) status codes.
STATUS_ASSIGNED = 1001
STATUS_PREORDER = 4001
STATUS_PENDING_CANCEL = 4551
STATUS_CANCELLED = 5001
STATUS_SHIPPED = 5051
STATUS_COMPLETE = 7001
# Line status names carried as text codes.
STATUS_CODE_REFILL = "MPR"          # initial status of a refill item
STATUS_CODE_PENDING_BILLING = "PB"  # completion held during a billing freeze

# Order stages.
STAGE_NEW = 2001
STAGE_IN_PROGRESS = 3001
STAGE_CANCELLED = 6001
STAGE_CLOSED = 7001
STAGE_NEEDS_APPROVAL = 8001

# Order types.
TYPE_ADD = 1
TYPE_CHANGE = 2
TYPE_SPARE = 3
TYPE_RECORD_ONLY = 5
TYPE_LOST_STOLEN = 6
TYPE_SIM = 8
TYPE_RECONNECT = 9
TYPE_NUMBER_CHANGE = 12

# Item subtypes.
SUBTYPE_NEW = 1
SUBTYPE_PORT = 2
SUBTYPE_TRANSFER = 3
SUBTYPE_NEW_ALT = 8
SUBTYPE_LOST_STOLEN = 9

# Requestor roles (negative requestor ids are system roles).
REQUESTOR_LABELS = {
    -1: "Internal User",
    -2: "Variance",
    -3: "Pooling Management",
    -4: "Optimization",
    -5: "Inventory Management",
}
REQUESTOR_INVENTORY = -5

# Carriers: wholesale carriers, the retail carrier and vendor rules.
WHOLESALE_CARRIERS = (122, 178, 229, 410)
RETAIL_CARRIER = 300
VENDOR_RULE_CARRIERS = (122, 229)   # vendor 100 only
APPLE_RULE_CARRIER = 178            # vendor 600 for Apple, else 100
VENDOR_CARRIER_SUPPLIED = 100
VENDOR_APPLE_PREFERRED = 600
CONDITION_NEW = 100
OFFER_ACTIVE = 100
OFFER_PREORDER = 300
OFFER_PREORDER_STATUSES = (300, 400)

# Channels.
CHANNEL_WHOLESALE = "Wholesale Aggregator"
CHANNEL_RETAIL = "Retail"

# The provider: the customer that owns the store and places refill orders.
PROVIDER_CUSTOMER_ID = 900000
# The provider's own carrier account per carrier.
PROVIDER_CCA_BY_CARRIER = {122: 7001, 178: 7002, 229: 7003, 300: 7004, 410: 7005}
PROVIDER_TOOL_NAME = "FleetDesk"

# System user that stamps automated rows.
SYSTEM_USER_ID = 99999

# Charges.
CATEGORY_DEVICE = 5
CATEGORY_ACCOUNT = 8
HAS_CHARGED_BILLED = 2
CHARGE_MONTHLY = "Monthly"
CHARGE_ONE_TIME = "One Time"
USOC_INSTALLMENT = "MINSTPLAN"
USOC_EQUIPMENT = "MNEQUIP"
USOC_MODEM_EQUIPMENT = "WWANHW"
USOC_SHIPPING = "SHIP4"
USOC_DOWN_PAYMENT = "DWNPAY"
USOC_ENROLLMENT = "MNDEP"
SIM_USOCS = ("MNSIM", "WWSIM")
DEVICE_TYPE_MODEM = 15

# Store unit statuses.
STORE_AVAILABLE = 1
STORE_HELD = 2
STORE_SENT = 3

# Installment financing: yearly interest rate in percent, no down payment.
INSTALLMENT_YEARLY_RATE_PCT = 10

# Business calendar: Monday-Friday, 08:00-18:00.
BUSINESS_DAY_START_HOUR = 8
BUSINESS_DAY_END_HOUR = 18

# Store intake: known device conditions, vendor names and DEP (enrollment) programs.
DEVICE_CONDITIONS = ("New", "Like New", "Refurbished", "Used")
DEVICE_VENDORS = ("Carrier", "Apex Supply", "Brightline Distribution")
# Vendor names typed at intake that mean the carrier itself.
CARRIER_VENDOR_ALIASES = ("Carrier Supplied", "Carrier Provided")
DEP_VALUES = ("ABM", "KNOX", "Google", "None")
WARRANTY_TERMS = ("30 days", "180 days", "1 year")

# Numeric ids of text-coded line statuses and substatuses.  The ordering system
# resolves these from its status master; they are configuration here.
STATUS_PENDING_BILLING = 7051       # 'PB': complete, waiting for a billing freeze to end
SUBSTATUS_AUTOMATED = 1
SUBSTATUS_MANUAL = 2
STATUS_CLOSING = 7000               # statuses at or above this close the item

# Live line statuses that no longer hold a number or SIM.
LINE_DISCONNECTED = 2000
LINE_SUSPENDED = 3000
# Lines one multi-SIM device may serve, per channel.
MULTI_SIM_LIMIT_WHOLESALE = 4
MULTI_SIM_LIMIT_OTHER = 8
