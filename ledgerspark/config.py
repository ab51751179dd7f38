"""Business constants and table schemas shared by every job."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

# Allowed claim regions, compared against the upper-cased normalised region.
ALLOWED_REGIONS = ("EAST", "WEST", "NORTH", "SOUTH")

# Claims strictly above this amount are flagged 'Urgent', all others 'Normal'.
URGENT_THRESHOLD = Decimal("4000.00")

# Claim id prefix -> business line; anything else is DEFAULT_CLAIM_TYPE.
CLAIM_TYPE_PREFIXES = (("CL", "Coinsurance"), ("RX", "Reinsurance"))
DEFAULT_CLAIM_TYPE = "Unknown"

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)

# The six business fields of a claim as delivered, all text.
CLAIM_TEXT_FIELDS = (
    "claim_id",
    "policyholder_id",
    "region",
    "claim_urgency",
    "claim_amount",
    "claim_date",
)
CLAIMS_INPUT_SCHEMA = StructType([StructField(c, StringType(), True) for c in CLAIM_TEXT_FIELDS])

POLICYHOLDER_TEXT_FIELDS = ("policyholder_id", "policyholder_name", "region")
POLICYHOLDERS_INPUT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in POLICYHOLDER_TEXT_FIELDS]
)

# The clean ("silver") claim contract, in column order.
CLEAN_CLAIMS_SCHEMA = StructType(
    [
        StructField("claim_id", StringType(), True),
        StructField("policyholder_id", StringType(), True),
        StructField("region", StringType(), True),
        StructField("claim_type", StringType(), True),
        StructField("claim_priority", StringType(), True),
        StructField("claim_amount", AMOUNT_TYPE, True),
        StructField("claim_date", DateType(), True),
    ]
)
CLEAN_CLAIM_COLUMNS = tuple(f.name for f in CLEAN_CLAIMS_SCHEMA.fields)

# Columns that must be present for a claim to be kept after de-duplication.
CRITICAL_CLAIM_COLUMNS = ("claim_id", "policyholder_id", "claim_date", "claim_amount")

GOLD_COLUMNS = (
    "claim_id",
    "policyholder_name",
    "region",
    "claim_type",
    "claim_priority",
    "claim_amount",
    "claim_period",
    "source_system_id",
    "hash_id",
)

JOINED_COLUMNS = (
    "policyholder_id",
    "claim_id",
    "region",
    "claim_type",
    "claim_priority",
    "claim_amount",
    "claim_date",
    "policyholder_name",
    "policyholder_region",
    "region_matches_policyholder",
)

SEVERITY_ERROR = "ERROR"
SEVERITY_WARNING = "WARNING"

# Expected header of a landed claim CSV file.
LANDING_HEADER = ",".join(CLAIM_TEXT_FIELDS)
