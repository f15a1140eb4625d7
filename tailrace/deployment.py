"""Source table and topic names used by the built-in jobs."""

# Captured tables of the permit database.
PERMIT_TABLES = (
    "TB_CB_LPCO",
    "TB_CB_LPCO_AMDT_ATTCH_DOC",
    "TB_CB_LPCO_ATTCH_DOC",
    "TB_CB_LPCO_CMDT",
    "TB_CB_LPCO_CMNT",
    "TB_CB_LPCO_CNCL_ATTCH_DOC",
    "TB_CB_LPCO_CSTMS",
    "TB_CB_LPCO_MPNG",
)

# Captured tables of the bank database.
BANK_TABLES = ("accounts", "banks", "branches", "customers", "transactions")

# Topic names and prefixes.
RAW_PREFIX = "raw-"
BANK_PREFIX = "pg1.nbe_mock."
PERMIT_SILVER_PREFIX = "silver.oracle_esw."
CHANGE_PREFIXES = (RAW_PREFIX, "pg1.")
SCHEMA_CHANGE_TOPIC = "oracle_esw"
UNIFIED_TOPIC = "gov.aggregates.enriched"

# Topic patterns. A pattern must match the whole name.
SILVER_TOPICS_PATTERN = r"silver\.(?s:.*)"
PERMIT_SILVER_TOPICS_PATTERN = r"silver\.oracle_esw\..+"
ARCHIVED_TOPICS_PATTERN = (
    r"silver\.(accounts|banks|branches|customers|transactions|oracle_esw\..*)"
)

# The first field of every silver record, used to route it to its target table.
ROUTE_FIELD = "__iceberg_table"

# The namespace of the tables that hold rejected input.
QUARANTINE_NAMESPACE = "quarantine"
