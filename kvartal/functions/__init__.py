"""Column expressions: listing keys, file names, requests and price text.

The price text lives in ``kvartal.functions.price_text``.
"""

from kvartal.functions.listing import (
    file_name,
    listing_id,
    nan_to_null,
    passes_training_filters,
    segment,
    snapshot_order,
    snapshot_ts,
    version_label,
)
from kvartal.functions.requests import parse_request, rejection_reason, request_outcome, request_status

__all__ = [
    "file_name",
    "listing_id",
    "nan_to_null",
    "parse_request",
    "passes_training_filters",
    "rejection_reason",
    "request_outcome",
    "request_status",
    "segment",
    "snapshot_order",
    "snapshot_ts",
    "version_label",
]
