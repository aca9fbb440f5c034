"""DataFrame operators: versions, flattening, renaming, conditional counts."""

from ledgerline.operators.counting import count_by_value
from ledgerline.operators.flatten import default_empty_array, flatten_array
from ledgerline.operators.rename import rename_fields, stamp_extraction
from ledgerline.operators.versions import latest_per_key, rank_versions, version_order

__all__ = [
    "count_by_value",
    "default_empty_array",
    "flatten_array",
    "latest_per_key",
    "rank_versions",
    "rename_fields",
    "stamp_extraction",
    "version_order",
]
