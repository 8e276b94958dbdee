"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return rows of `documents`. Each result is materialized as Parquet before the next
stage reads it, so losing an executor requires recomputing at most part of one stage.

    spark-submit corpus_pipeline.py /data/tables /data/corpus
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.llm import language, mixing, near_duplicates, packing, queries, toxicity
from anchorline.llm.columns import unpack_row, pack_row
from anchorline.sources import files
from anchorline.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    model = language.fit_language_model(docs)
    scored_df = language.identify_language(docs.select(pack_row(), "text"), model)
    return unpack_row(scored_df.filter(~scored_df.rejected))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    All rows are kept if there are no toxic labels.
    """
    labels = queries.read_columns(spark, sf_dir, "labels", "doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored_df = toxicity.score_toxicity(docs.select(pack_row(), "text"), model)
    return unpack_row(scored_df.filter(scored_df.predicted == 0))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping one lowest-ID row per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times to match the source weights. Null counts as a source."""
    return mixing.mix_documents(docs, **queries.MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into pieces with token IDs and sequence positions."""
    packed_df = packing.pack_documents(
        docs, queries.sequence_encoding(), queries.SEQUENCE_LENGTH
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output.

    If `path` is set, each result is saved in a subdirectory named after its stage, and a rerun
    computes only the missing stages. Use a new path for different or modified input tables.
    """
    docs = queries.read_columns(spark, sf_dir, "documents", "*")
    if path:
        files.record_or_validate_settings(
            spark, f"{path}/_input.json", {"tables": sf_dir, "rows": docs.count()}
        )
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            _load_or_compute_stage(spark, path, name, compute)
            if path
            else materialize(compute(), name)
        )
    return docs


def _load_or_compute_stage(
    spark: SparkSession, path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output, computing it first if it is missing.

    Output is written to a staging path and then moved, so the final directory is never incomplete.
    """
    if not files.exists(spark, f"{path}/{name}"):
        staging_path = f"{path}/_staging/{uuid4().hex}"
        compute().write.parquet(staging_path)
        files.move(spark, staging_path, f"{path}/{name}")
    return spark.read.parquet(f"{path}/{name}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences"
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="gets one folder per stage; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count(), sep="\t")


if __name__ == "__main__":
    main()
