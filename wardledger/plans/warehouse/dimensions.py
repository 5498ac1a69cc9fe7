"""Dimension loads that preserve the surrogate keys referenced by existing fact tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wardledger.operators import star
from wardledger.plans.warehouse.model import SURROGATE_KEYS, Warehouse
from wardledger.session import run_in_parallel


def _store_dimension(
    warehouse: Warehouse,
    table_name: str,
    members: DataFrame,
    add_attributes: Callable[..., DataFrame],
) -> DataFrame:
    """Write and return a dimension. Append only new members if a fact table references it; otherwise overwrite it."""
    table = warehouse.table(table_name)
    surrogate_key = SURROGATE_KEYS[table_name]
    if not warehouse.is_referred_to(table_name):
        return table.replace(
            add_attributes(star.assign_surrogate_keys(members, surrogate_key))
        ).read()
    existing_members = table.read()
    new_members = star.build_new_members(existing_members, members, surrogate_key)
    return (
        existing_members
        if new_members.isEmpty()
        else table.append(add_attributes(new_members)).read()
    )


def store_providers(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Load the providers in `transactions` into `dim_providers` and return the dimension."""
    return _store_dimension(
        warehouse,
        "dim_providers",
        transactions.select("provider_id"),
        lambda providers: providers,
    )


def store_procedures(
    warehouse: Warehouse, transactions: DataFrame, procedure_lookup: DataFrame
) -> DataFrame:
    """Load the procedure codes in `transactions` into `dim_procedures` and return the dimension."""
    add_descriptions = partial(
        star.describe_procedures,
        descriptions=star.get_procedure_descriptions(procedure_lookup),
    )
    return _store_dimension(
        warehouse,
        "dim_procedures",
        star.get_billed_codes(transactions),
        add_descriptions,
    )


def refresh_procedure_descriptions(
    warehouse: Warehouse, procedure_lookup: DataFrame
) -> None:
    """Overwrite the descriptions in `dim_procedures` with the current lookup values."""
    table = warehouse.table("dim_procedures")
    members = table.read().drop("procedure_description")
    table.replace(
        star.describe_procedures(
            members, star.get_procedure_descriptions(procedure_lookup)
        )
    )


def store_dates(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Load the visit, service and payment dates in `transactions` into `dim_date` and return the dimension."""
    return _store_dimension(
        warehouse,
        "dim_date",
        star.get_observed_dates(transactions),
        star.describe_dates,
    )


def store_transaction_dimensions(
    warehouse: Warehouse, transactions: DataFrame, procedure_lookup: DataFrame
) -> list[DataFrame]:
    """Load the provider, procedure and date dimensions from `transactions` in parallel and return them."""
    return run_in_parallel(
        warehouse.spark,
        lambda: store_providers(warehouse, transactions),
        lambda: store_procedures(warehouse, transactions, procedure_lookup),
        lambda: store_dates(warehouse, transactions),
    )
