"""Idempotent processing of late-arriving deliveries, using a ledger of processed delivery IDs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from anchorline import schemas
from anchorline.sources.keyed import KeyedTable
from anchorline.sources.store import Changes, TableStore
from anchorline.sources.tables import as_table
from anchorline.sources.workspace import temporary


def apply_new_deliveries(
    store: TableStore,
    deliveries: DataFrame,
    apply: Callable[[Changes, DataFrame], None],
) -> None:
    """Call `apply` with one row per new `delivery_id`, and commit the IDs with its changes."""
    ledger = KeyedTable(store, "deliveries", ["delivery_id"])
    unprocessed = ledger.unknown(as_table(store.spark, deliveries, schemas.DELIVERIES))
    with temporary(
        unprocessed.dropDuplicates(["delivery_id"]), "unseen-deliveries"
    ) as new_deliveries:
        if not new_deliveries.isEmpty():
            with store.commit() as changes:
                ledger.upsert(changes, new_deliveries.select("delivery_id"))
                apply(changes, new_deliveries)
