"""Registry of streaming queries whose only input is a watched Parquet folder, keyed by output table."""

from pyspark.sql.streaming import StreamingQuery

from wardledger import schemas
from wardledger.plans.warehouse.model import Warehouse
from wardledger.streaming import transactions
from wardledger.streaming.feeds import read_parquet_stream

STREAMS = {
    "daily_revenue": (schemas.LANDED_TRANSACTIONS, transactions.start_daily_revenue),
    "rule_monitor": (schemas.TRANSACTION_UPDATES, transactions.start_rule_monitor),
    "transaction_states": (
        schemas.TRANSACTION_UPDATES,
        transactions.start_transaction_states,
    ),
}


def start_stream(
    table_name: str, folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the query that updates a table in `STREAMS` from the files that arrive in `folder`."""
    schema, start = STREAMS[table_name]
    return start(read_parquet_stream(warehouse.spark, folder, schema), warehouse, every)
