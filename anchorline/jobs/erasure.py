"""Process erasure requests by rewriting Parquet datasets without the requested customers.

The job writes filtered copies and does not modify the sources. Erasure is complete only after the
data owner has verified the receipt, migrated readers to the copies and deleted the originals.
"""

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from anchorline.operators.lanes import lookup_join
from anchorline.sources import files
from anchorline.sources.parquet_folders import read_all_columns
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import temporary

_RECEIPT_SCHEMA = (
    "folder_name string, source string, erased_rows bigint, remaining_rows bigint"
)


def erase_customers(
    requests: DataFrame, source_paths: Mapping[str, str], path: str
) -> DataFrame:
    """Copy each named source to `<path>/<name>`, excluding rows for the requested `cid`s.

    Partitioning and all other rows, including those with a null `cid`, are preserved. The receipt
    is saved to `<path>/_receipt` and returned. Each copy is published only once fully written, and
    reruns skip completed work. Use a new `path` for different requests or sources.
    """
    spark = requests.sparkSession
    files.require_present(spark, *source_paths.values())
    cids = requests.select(col("cid").cast("long")).dropna().distinct()
    with temporary(cids, "erasure-requests") as cids_to_erase:
        digest = cids_to_erase.selectExpr("count(*)", "bit_xor(xxhash64(cid))").first()
        settings = {"requests": list(digest), "folders": dict(source_paths)}
        files.record_or_validate_settings(spark, f"{path}/_order.json", settings)
        receipts = [
            _erase_from_folder(cids_to_erase, source, path, name)
            for name, source in source_paths.items()
        ]
    return small_table(
        spark, [tuple(receipt.values()) for receipt in receipts], _RECEIPT_SCHEMA
    )


def _erase_from_folder(
    cids_to_erase: DataFrame, source_path: str, path: str, name: str
) -> dict:
    spark = cids_to_erase.sparkSession
    target_path = f"{path}/{name}"
    receipt_path = f"{path}/_receipt/{name}.json"
    if not files.exists(spark, receipt_path):
        df = read_all_columns(spark, source_path)
        if not files.exists(spark, target_path):
            staging_path = f"{path}/_staging/{uuid4().hex}"
            _write_excluding_customers(df, cids_to_erase, staging_path)
            files.move(spark, staging_path, target_path)
        remaining_count = spark.read.schema(df.schema).parquet(target_path).count()
        counts = {
            "erased_rows": df.count() - remaining_count,
            "remaining_rows": remaining_count,
        }
        receipt = {"folder_name": name, "source": source_path, **counts}
        files.publish_text(spark, receipt_path, json.dumps(receipt))
    return json.loads(files.read_text(spark, receipt_path))


def _write_excluding_customers(
    df: DataFrame, cids_to_erase: DataFrame, path: str
) -> None:
    sample_file = df.inputFiles()[0]
    column_by_offset = {
        sample_file.rfind(f"/{column}="): column for column in df.columns
    }
    partition_columns = [
        column_by_offset[offset] for offset in sorted(column_by_offset) if offset >= 0
    ]
    # Salt by the row index within each file, which distributes even a customer's identical rows.
    indexed = df.withColumn("__place", col("_metadata.row_index"))
    flagged_cids = cids_to_erase.withColumn("__requested", lit(True))
    retained = lookup_join(indexed, flagged_cids, ["cid"], "__place", "left").filter(
        "__requested IS NULL"
    )
    retained.select(df.columns).write.parquet(
        path, partitionBy=partition_columns or None
    )
