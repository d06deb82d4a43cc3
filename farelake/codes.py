"""Published code lists of the trip record format.

The labels must match the publisher's data dictionary word for word.
"""

from __future__ import annotations

# Payment type code to label.
PAYMENT_TYPES: list[tuple[int, str]] = [
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate code to label; 99 stands for a missing rate code.
RATE_CODES: list[tuple[int, str]] = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Null or unknown"),
]

# Meter vendor code to company name.
VENDORS: list[tuple[int, str]] = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]

# The vendor whose ``extra`` already contains the congestion, airport and CBD fees.
FEES_IN_EXTRA_VENDOR = 1

# Zones that stand for an unknown location.
UNKNOWN_ZONE_KEYS = (264, 265)

# The borough code of the Newark airport area.
AIRPORT_BOROUGH = "EWR"

# Rate code given to trips whose rate code is missing.
MISSING_RATE_CODE = 99
