"""Generic DataFrame operators: change detection, keys, history, merge and row rewrites."""

from starsync.operators.changes import classify_changes, differs, rows_not_in
from starsync.operators.dml import append_rows, delete_where, update_where
from starsync.operators.keys import assign_keys, fk_violations, latest_keys, lookup_key
from starsync.operators.key_sketches import key_churn, store_sketches, stored_sketches
from starsync.operators.late import insert_late_snapshot
from starsync.operators.merge import MergeSpec, merge_snapshot, merged_rows
from starsync.operators.scd2 import Scd2Result, Scd2Spec, current_rows, scd2_sync, valid_on
from starsync.operators.validity import lookup_version_on

__all__ = [
    "MergeSpec",
    "Scd2Result",
    "Scd2Spec",
    "append_rows",
    "assign_keys",
    "classify_changes",
    "current_rows",
    "delete_where",
    "differs",
    "fk_violations",
    "insert_late_snapshot",
    "key_churn",
    "latest_keys",
    "lookup_key",
    "lookup_version_on",
    "merge_snapshot",
    "merged_rows",
    "rows_not_in",
    "scd2_sync",
    "store_sketches",
    "stored_sketches",
    "update_where",
    "valid_on",
]
