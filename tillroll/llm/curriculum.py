"""Mix data sources using weights that vary over the course of training.

A source's schedule gives its weight at evenly spaced points from the start to the end of training,
with linear interpolation in between. The total area under it determines how many words the source
supplies. The area up to a given point is the cumulative demand, and a document is scheduled when
that demand reaches its offset in the source.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    forall,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import (
    WORD_PATTERN,
    hint_shuffle_join,
    pack_documents,
    select_texts,
    deduplicate_by_doc_id,
)
from tillroll.llm.ordering import with_prefix_sums
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize


class Curriculum(NamedTuple):
    """The sampling targets and training order of a data mix.

    ``documents`` has one ``(doc_id, source, size, source_size, target)`` row per document.
    ``order`` has one ``(doc_id, epoch, size, progress, position)`` row each time a document is
    sampled. ``progress`` is training progress from 0 to 1; ``position`` counts the preceding words.
    """

    documents: DataFrame
    order: DataFrame


def plan_curriculum(
    docs: DataFrame,
    schedule: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan a data mix with a budget of ``share`` times the word count of ``docs``.

    ``schedule`` is an array of two or more weights, computed from ``source`` or from
    ``source_rank`` (0, 1, ... by code point, nulls last). Each source is read at most
    ``max_epochs`` times; any shortfall is redistributed to the others by weight. Whole documents
    are sampled in a seeded order, to within half a document of each source's target.

    A null source is treated as its own source. A null or empty text has size 0 and is never
    sampled. Ties go to the lower ID. Rows are deduplicated with ``deduplicate_by_doc_id``, other
    columns are ignored, and empty input produces an empty plan.
    """
    texts = select_texts(
        deduplicate_by_doc_id(docs), col("source").cast("string").alias("source")
    )
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    by_source = col("source").asc_nulls_last()
    size_col = col("size")
    with Intermediates() as scratch:
        doc_sizes = scratch.table(
            texts.select("doc_id", "source", word_count.alias("size"))
        )
        ranked_sources = with_prefix_sums(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            [by_source],
            {"source_rank": lit(1), "source_start": col("source_size")},
            scratch,
        )
        sources = scratch.table(
            ranked_sources.withColumn("schedule", schedule.cast("array<double>"))
        )
        shuffled_docs = with_prefix_sums(
            doc_sizes,
            [by_source, xxhash64("doc_id", lit(seed)), "doc_id"],
            {"start": size_col},
            scratch,
        )
        # Wrap the source in a struct to make the join null-safe.
        join_key = struct("source")
        targets = (
            _with_targets(sources, share, max_epochs)
            .withColumn("key", join_key)
            .drop("source")
        )
        docs_with_targets = materialize(
            join_dimension(
                shuffled_docs.withColumn("key", join_key),
                targets,
                "key",
                spread_by="doc_id",
            )
        )
        by_progress = ["progress", "doc_id", "epoch"]
        order = with_prefix_sums(
            _schedule_document_epochs(docs_with_targets),
            by_progress,
            {"position": size_col},
            scratch,
        )
        documents = docs_with_targets.select(
            "doc_id", "source", "size", "source_size", "target"
        )
        return Curriculum(documents, materialize(order))


def apply_training_order(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each row of ``docs`` once per sampled epoch, range-sorted by position."""
    sampled = pack_documents(deduplicate_by_doc_id(docs)).join(
        hint_shuffle_join(curriculum.order), "doc_id"
    )
    return sampled.orderBy("position").select("document.*")


def ramp_from_uniform(weight: Column, start: float = 1.0) -> Column:
    """Build a linear schedule that begins at ``start`` for every source and averages ``weight``."""
    return array(lit(start), 2 * weight - start)


def _segment_areas(schedule: Column) -> Column:
    """Return the area under each linear segment of a schedule, assuming unit width."""
    segment_ends = sequence(lit(1), size(schedule) - 1)
    return transform(segment_ends, lambda end: (schedule[end - 1] + schedule[end]) / 2)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until no more sources run out."""
    schedule = col("schedule")
    weight = col("weight")
    is_valid = (size(schedule) >= 2) & forall(
        schedule, lambda w: (w >= 0) & (w < float("inf"))
    )
    if not sources.filter(~is_valid.eqNullSafe(True)).isEmpty():
        raise ValueError(
            "Every source needs a schedule of two or more finite weights from 0 up"
        )
    sources = sources.withColumn(
        "weight", aggregate(_segment_areas(schedule), lit(0.0), _add)
    )
    capacity = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_exhausted = capacity <= level * weight
        remaining_budget = F.sum(
            share * col("source_size") - when(is_exhausted, capacity).otherwise(0)
        )
        next_level = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(capacity, level * weight))
        level = next_level


def _add(total: Column, value: Column) -> Column:
    return total + value


def _schedule_document_epochs(docs_with_targets: DataFrame) -> DataFrame:
    """Return one row for each epoch in which a document's midpoint is within its source's target."""
    midpoint = col("start") - col("source_start") + col("size") / 2
    num_epochs = ceil(try_divide(col("target") - midpoint, "source_size")).cast("int")
    sampled = docs_with_targets.filter((col("size") > 0) & (num_epochs > 0)).withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    demand = (
        (col("epoch") * col("source_size") + midpoint) / col("target") * col("weight")
    )
    return sampled.select(
        "doc_id",
        "epoch",
        "size",
        _invert_cumulative_schedule(col("schedule"), demand).alias("progress"),
    )


def _invert_cumulative_schedule(schedule: Column, demand: Column) -> Column:
    """Return the progress, from 0 to 1, at which the area under ``schedule`` reaches ``demand``."""

    def consume_segment(state: Column, segment_end: Column) -> Column:
        w0 = schedule[segment_end - 1]
        w1 = schedule[segment_end]
        area = (w0 + w1) / 2
        # Solve w0 * t + (w1 - w0) * t^2 / 2 = state.left, in a form that handles flat segments.
        sqrt_discriminant = sqrt(
            greatest(w0 * w0 + 2 * (w1 - w0) * state.left, lit(0.0))
        )
        elapsed = (
            when(state.left <= 0, 0.0)
            .when(state.left >= area, 1.0)
            .otherwise(2 * state.left / (w0 + sqrt_discriminant))
        )
        return struct(
            (state.left - area).alias("left"), (state.time + elapsed).alias("time")
        )

    num_segments = size(schedule) - 1
    initial_state = struct(demand.alias("left"), lit(0.0).alias("time"))
    return (
        aggregate(sequence(lit(1), num_segments), initial_state, consume_segment).time
        / num_segments
    )
