"""Incremental loading of changed transactions into an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardledger.operators import star
from wardledger.operators.cleaning import standardize_procedures
from wardledger.plans.incremental.transactions import (
    RECENCY_COLUMNS,
    TRANSACTION_KEY,
    get_changed_transactions,
)
from wardledger.plans.warehouse.dimensions import store_transaction_dimensions
from wardledger.plans.warehouse.model import Warehouse
from wardledger.scratch import materialize, scratch_scope


def apply_updates(
    warehouse: Warehouse, updates: DataFrame, procedure_lookup: DataFrame
) -> None:
    """Apply only updates newer than the stored fact rows, making the load idempotent and order-independent."""
    stored = warehouse.table("fact_transactions").read()
    if "update_id" not in stored.columns:
        stored = stored.withColumn("update_id", lit(None).cast("long"))
    apply_changes(
        warehouse, get_changed_transactions(stored, updates), procedure_lookup
    )


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, procedure_lookup: DataFrame
) -> None:
    """Upsert `changes`, one full row per new or modified transaction, into `fact_transactions`.

    New providers, procedures and dates are appended to their dimensions first, keeping existing keys stable.
    Only the changed rows are then written, with their recency columns, in one step. A failure in between leaves
    at most some unreferenced dimension rows, so the call is safe to retry.
    """
    with scratch_scope(warehouse.spark):
        changes = materialize(standardize_procedures(changes))
        dimensions = store_transaction_dimensions(warehouse, changes, procedure_lookup)
        patient_keys = star.current_patient_keys(warehouse.patient_history())
        fact_rows = star.build_transaction_fact(
            changes, patient_keys, *dimensions, carried=RECENCY_COLUMNS
        )
        warehouse.table("fact_transactions").upsert(fact_rows, TRANSACTION_KEY)
