"""Default parameters for the named queries, chosen for an extract taken at ``AS_OF``."""

from datetime import UTC, datetime

AS_OF = datetime(2025, 3, 13, 2, tzinfo=UTC)

# Start of the AS_OF day. Earlier days are complete and can be archived.
MIDNIGHT = datetime(2025, 3, 13, tzinfo=UTC)

# The tick table is complete from this time onward; older ticks are in the lake.
RETENTION_START = datetime(2025, 3, 12, 22, tzinfo=UTC)

# Train/test split: models are trained on bars before this time and applied to later ones.
TRAINING_END = datetime(2025, 3, 12, 12, tzinfo=UTC)

# Boundaries between delivery batches in a replay that checks for late ticks.
DELIVERY_CUTOFFS = (MIDNIGHT, datetime(2025, 3, 13, 1, 30, tzinfo=UTC))

LEAD_SYMBOL = "KORVXQD"
MAIN_QUOTE_ASSET = "XQD"

LAKE_QUERY_SYMBOLS = (LEAD_SYMBOL, "ELZNXQD", "007", "TAZM/XQD")
LAKE_QUERY_AFTER = datetime(2025, 3, 11, 12, tzinfo=UTC)
