"""Mix data sources to target weights using capped water-filling.

A word budget is allocated across sources in proportion to their weights, with a cap on the number
of epochs per source. Any budget above a source's cap is redistributed to the others by weight. Each
source is then repeated for its full epochs, and a seeded sample covers the remaining partial epoch.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from anchorline.llm.columns import unpack_row, pack_row
from anchorline.operators.lanes import lookup_join
from anchorline.operators.ranking import running_totals
from anchorline.sources.workspace import materialize, temporary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame that has `source` and `source_size` for each source.
WeightFunction = Callable[[DataFrame], DataFrame]

_MIN_DOCUMENTS_PER_CHUNK = 1024


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. `None` matches the null source."""
    pairs = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(*[lit(item) for pair in pairs for item in pair])
        mapped_weight = weight_map.cast("map<string, double>")[sources.source]
        weight = when(sources.source.isNull(), weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(default)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in `cycle` to sources round-robin.

    Sources are sorted in code-point order, with nulls last.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        partitioned = sources.withColumn(
            "key", _source_key("source")
        ).repartitionByRange("key")
        partitioned = partitioned.selectExpr(
            "*", "0 AS corpus", "1 AS one", "spark_partition_id() AS part"
        )
        partitioned = materialize(partitioned, "source-ranges")
        ranked = running_totals(partitioned, "corpus", "part", ["key"], ["one"])
        weight = lit([float(weight) for weight in cycle])[
            (ranked.one_so_far - 1) % len(cycle)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds `size` (word count), `source_size`, the source's `target`, `copies` and `taken` (words
    across all copies).

    Targets sum to `budget_share` times the corpus size, or less if every source with a positive
    weight is capped at `max_epochs` times its size. Within a source, the total of `taken` is within
    half a document of the target, and `copies` varies by at most one.

    Null text counts as zero words, and a null source is treated as its own source. Sources with a
    null or non-positive weight get no copies. Sampling depends only on the seed, ids and full
    texts; rows with the same id and text are sampled as one document. Empty input produces empty
    output.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("The budget share and the epochs must not be negative")
    word_count = regexp_count(text_col, lit(WORD_PATTERN))
    packed_docs = docs.select(
        pack_row(),
        col(source_col).cast("string").alias("source"),
        _source_key(source_col).alias("key"),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
    )
    with temporary(packed_docs.drop("row"), "document-sizes") as doc_sizes:
        quotas = _compute_quotas(doc_sizes, weights, budget_share, max_epochs)
        quotas = materialize(_add_cutoff_chunks(doc_sizes, quotas), "quotas")
        cutoff_sample = materialize(_sample_cutoff_chunks(doc_sizes, quotas), "picks")

    mix_plan = lookup_join(
        _assign_chunks(packed_docs, quotas),
        cutoff_sample,
        ["key", "draw"],
        "draw",
        "left",
    )
    copies = expr("epochs + if(chunk < last_chunk OR picked, 1, 0)")
    return unpack_row(
        mix_plan,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
        taken=copies * col("size"),
    )


def mix_documents(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return each row, unchanged, `copies` times, as computed by `plan_mix` with `options`."""
    column_mapping = {"doc_id": id_col, "text": text_col, "source": source_col}
    packed_docs = docs.select(
        pack_row(), *[col(name).alias(alias) for alias, name in column_mapping.items()]
    )
    mix_plan = plan_mix(packed_docs, weights, **options)
    return unpack_row(
        mix_plan.selectExpr("row", "explode(array_repeat(0, int(copies)))")
    )


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the level (words per unit of `weight`) that fills the budget, subject to each `cap`.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining
    budget among the others.
    """
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = sources.cap <= sources.weight * level
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, sources.cap)),
            F.sum(when(~is_capped, sources.weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return level
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_capped_count = capped_count


def _source_key(source_col: str) -> Column:
    """Build a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), col(source_col).cast("string")), lit("1"))


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: WeightFunction,
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target, split into full `epochs` and a remainder of `spare` words.

    `chunks` is the number of hash buckets to split the source into. Both the number and the size of
    chunks grow with the square root of the source's document count.
    """
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted_sources = weights(source_totals).withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    sources = materialize(weighted_sources, "sources")
    level = solve_water_filling(
        sources, budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    targets = sources.withColumns(
        {"key": _source_key("source"), "target": least("cap", sources.weight * level)}
    )
    return targets.selectExpr(
        "key",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS spare",
        f"ceil(least(sqrt(documents), documents / {_MIN_DOCUMENTS_PER_CHUNK})) AS chunks",
    )


def _assign_chunks(docs: DataFrame, quotas: DataFrame) -> DataFrame:
    return lookup_join(docs, quotas, ["key"], "draw").withColumn(
        "chunk", pmod("draw", "chunks")
    )


def _add_cutoff_chunks(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add `last_chunk`, the chunk where a source's partial-epoch budget (`spare`) runs out.

    Earlier chunks are included in full, and `room` is the word budget left for the cutoff chunk.
    """
    chunks = _assign_chunks(doc_sizes, quotas).groupBy("key", "spare", "chunk")
    chunks = chunks.agg(F.sum("size").alias("words"))
    preceding_words = (
        F.sum("words").over(Window.partitionBy("key").orderBy("chunk")) - chunks.words
    )
    cutoffs = chunks.withColumn("room", chunks.spare - preceding_words).filter(
        "room > 0 AND room <= words"
    )
    return quotas.join(
        cutoffs.selectExpr("key", "chunk AS last_chunk", "room"), "key", "left"
    )


def _sample_cutoff_chunks(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Greedily select the documents that fit each cutoff chunk's budget, in seeded hash order.

    The smallest skipped document is also selected if it brings the total closer to the target.
    """

    def sample_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("draw")
        remaining_words = chunk["room"][0].as_py()
        selected = []
        skipped = []
        for index, word_count in enumerate(chunk["words"].to_pylist()):
            if word_count <= remaining_words:
                selected.append(index)
                remaining_words -= word_count
            else:
                skipped.append((word_count, index))
        if skipped and min(skipped)[0] < 2 * remaining_words:
            selected.append(min(skipped)[1])
        return chunk.select(["key", "draw"]).take(pa.array(selected, pa.int64()))

    cutoff_docs = _assign_chunks(doc_sizes, quotas).filter("chunk = last_chunk")
    candidates = cutoff_docs.groupBy("key", "room", "draw").agg(
        F.sum("size").alias("words")
    )
    sampled = candidates.groupBy("key").applyInArrow(
        sample_chunk, "key string, draw long"
    )
    return sampled.withColumn("picked", lit(True))
