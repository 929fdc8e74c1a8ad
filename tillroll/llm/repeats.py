"""Exact substring deduplication across a corpus, using partitioned run-length indexes.

An index of the whole corpus would not fit in one task, so texts are split into overlapping segments
and partitioned by anchor. The anchor of a minimum-length window is its minimizer: the smallest hash
among its fixed-length substrings. A segment is a run of windows with the same anchor. Identical
windows have the same anchor, so indexing each anchor's segments together finds every repeat.
Duplicate segments are shuffled as one row with a count. If an anchor has too many distinct segments
(for example at the edge of common boilerplate), they are split again with longer anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_start_mask,
)
from tillroll.llm.batches import (
    get_bytes_and_offsets,
    map_arrow_batches,
    map_text_batches,
    split_batch,
)
from tillroll.llm.corpus import (
    hint_shuffle_join,
    let,
    select_texts,
    deduplicate_by_doc_id,
)
from tillroll.llm.run_index import RunIndex
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

MAX_MIN_BYTES = 2048
MAX_SEGMENT_WINDOWS = 512
MAX_ANCHOR_BYTES = 1 << 20

# Small slices keep each step's arrays in the CPU cache.
_SEGMENT_SLICE_BYTES = 32 << 10
_INDEX_BYTES = 96 << 10

_SEGMENT_KEY = ["anchor", "digest"]


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for maximal UTF-8 byte spans covered by repeated substrings.

    A substring of ``min_bytes`` bytes is repeated if it also occurs at another position in the same
    or any other document; all occurrences are marked. Null and short texts have no spans.
    ``max_anchor_bytes`` limits the index size without affecting the result. Rows are deduplicated
    with ``deduplicate_by_doc_id``; other columns are ignored.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_MIN_BYTES}")
    pieces = _byte_texts(docs).select(
        col("doc_id").alias("piece"), lit(1).cast("long").alias("copies"), "text"
    )
    anchor_lengths = sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 25, min_bytes}
    )
    byte_limit = min(max_anchor_bytes, MAX_ANCHOR_BYTES)
    with Intermediates() as scratch:
        spans = _find_repeats(pieces, min_bytes, anchor_lengths, byte_limit, scratch)
        return materialize(_merge_overlaps(spans.withColumnRenamed("piece", "doc_id")))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove each document's ``repeated_spans`` and return ``(doc_id, n_bytes, spans, kept)``.

    ``kept`` holds the remaining text as binary, since a span may end inside a multi-byte character.
    Null text is treated as empty, and empty input returns no rows.
    """
    spans = (
        repeated_spans(docs, min_bytes, max_anchor_bytes)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    docs_with_spans = _byte_texts(docs).join(hint_shuffle_join(spans), "doc_id", "left")
    return docs_with_spans.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).alias("kept"),
    )


def _byte_texts(docs: DataFrame) -> DataFrame:
    return select_texts(deduplicate_by_doc_id(docs)).withColumn(
        "text", col("text").cast("binary")
    )


def _find_repeats(
    pieces: DataFrame,
    window_size: int,
    anchor_lengths: list[int],
    byte_limit: int,
    scratch: Intermediates,
) -> DataFrame:
    """Return repeated spans in ``(piece, copies, text)`` rows as ``(piece, start, end)``.

    Spans may overlap.
    """
    segments = scratch.table(_segments(pieces, window_size, anchor_lengths[0]))
    occurrence_count = F.sum(col("copies") + col("periodic").cast("int")).alias(
        "sightings"
    )
    repeated_anchors = scratch.table(
        segments.groupBy("anchor")
        .agg(occurrence_count)
        .filter("sightings > 1")
        .select("anchor")
    )
    occurrences = scratch.table(
        join_dimension(
            segments, repeated_anchors, "anchor", "left_semi", spread_by="piece"
        )
    )
    scratch.release(segments, repeated_anchors)

    distinct_segments = scratch.table(_with_texts(occurrences, pieces))
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("bytes")
    )
    skewed_anchors = scratch.table(
        anchor_sizes.filter(col("bytes") > byte_limit).select("anchor")
    )
    # The longest anchor is a whole window, which only a few hundred distinct segments can share.
    if len(anchor_lengths) == 1 or skewed_anchors.isEmpty():
        spans = _index_and_match(distinct_segments, window_size)
    else:
        non_skewed_segments = join_dimension(
            distinct_segments, skewed_anchors, "anchor", "left_anti", spread_by="digest"
        )
        skewed_segments = join_dimension(
            distinct_segments, skewed_anchors, "anchor", "left_semi", spread_by="digest"
        ).select(struct(*_SEGMENT_KEY).alias("piece"), "copies", "text")
        skewed_spans = _find_repeats(
            scratch.table(skewed_segments),
            window_size,
            anchor_lengths[1:],
            byte_limit,
            scratch,
        )
        spans = _index_and_match(non_skewed_segments, window_size).union(
            skewed_spans.select("piece.*", "start", "end")
        )
    return join_dimension(
        occurrences, scratch.table(spans), _SEGMENT_KEY, spread_by="piece"
    ).select(
        "piece",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _segments(pieces: DataFrame, window_size: int, anchor_length: int) -> DataFrame:
    """Split texts into segments and return each segment's location and hashes, without its text."""

    def segment_batch(batch: pa.RecordBatch) -> list:
        data, offsets = get_bytes_and_offsets(batch["text"])
        starts, lengths, anchors, is_periodic = _split_segments(
            data, offsets, window_size, anchor_length
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        buffer = data.data
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in spans],
            np.uint64,
        )
        return [
            batch["piece"].take(row_indices),
            batch["copies"].take(row_indices),
            (starts - offsets[row_indices]).astype(np.int32),
            lengths.astype(np.int32),
            anchors.view(np.int64),
            digests.view(np.int64),
            is_periodic,
        ]

    schema = (
        f"piece {pieces.schema['piece'].dataType.simpleString()}, copies long, offset int,"
        " length int, anchor long, digest long, periodic boolean"
    )
    return map_text_batches(
        pieces.filter(F.length("text") >= window_size),
        segment_batch,
        schema,
        _SEGMENT_SLICE_BYTES,
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> tuple:
    """Return each segment's start, length and anchor, and whether the anchor recurs within it."""
    hashes = _substring_hashes(data, anchor_length)
    anchors, covered = hashes, 1
    while step := min(covered, window_size - anchor_length + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    window_start_limits = offsets[1:] - window_size + 1
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    within_text = (
        boundaries[:-1]
        < window_start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][within_text]
    ends = boundaries[1:][within_text]

    n_chunks = -((starts - ends) // MAX_SEGMENT_WINDOWS)
    starts = (
        np.repeat(starts, n_chunks) + concat_ranges(0, n_chunks) * MAX_SEGMENT_WINDOWS
    )
    ends = np.minimum(np.repeat(ends, n_chunks), starts + MAX_SEGMENT_WINDOWS)
    # If the hash sliding out of a window is also the next window's anchor, it must occur again.
    recurrences = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
    is_periodic = np.searchsorted(recurrences, ends - 1) > np.searchsorted(
        recurrences, starts
    )
    return starts, ends - starts + window_size - 1, anchors[starts], is_periodic


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed length."""
    covered = 8 if length >= 8 else 1
    hashes = mix64(
        (sliding_uint64(data)[: len(data) - 7] if covered == 8 else data) + GOLDEN_GAMMA
    )
    while step := min(covered, length - covered):
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        covered = covered + step
        hashes ^= hashes >> 29
    return hashes


def _with_texts(occurrences: DataFrame, pieces: DataFrame) -> DataFrame:
    """Deduplicate segments and read each one's text from its first occurrence.

    Returns ``(anchor, digest, copies, length, text)``.
    """
    first_occurrence = F.min(struct("piece", "offset", "length")).alias("first")
    distinct_segments = occurrences.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    segment_struct = struct(*_SEGMENT_KEY, "copies", "first.length", "first.offset")
    segments_by_piece = distinct_segments.groupBy("first.piece").agg(
        collect_list(segment_struct).alias("wanted")
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "text", substring(text, seg.offset + 1, seg.length)
            ),
        )

    joined = hint_shuffle_join(segments_by_piece).join(pieces, "piece")
    return joined.select(inline(let(col("text"), extract_segments))).drop("offset")


def _index_and_match(segments: DataFrame, window_size: int) -> DataFrame:
    """Return ``(anchor, digest, start, end)`` for matches of at least ``window_size`` bytes.

    An anchor's segments are never split across indexes.
    """

    def find_matches(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in split_batch(batch, batch["bytes"].to_numpy(), _INDEX_BYTES):
            anchors, digests, copy_counts, texts = chunk["segments"].flatten().flatten()
            index = RunIndex.build(
                *get_bytes_and_offsets(texts), repeated=copy_counts.to_numpy() > 1
            )
            segment_indices, starts, ends = index.long_matches(window_size)
            yield [
                anchors.take(segment_indices),
                digests.take(segment_indices),
                starts,
                ends,
            ]

    segments_by_anchor = segments.groupBy("anchor").agg(
        F.sum("length").alias("bytes"),
        collect_list(struct(*_SEGMENT_KEY, "copies", "text")).alias("segments"),
    )
    return map_arrow_batches(
        segments_by_anchor, find_matches, "anchor long, digest long, start int, end int"
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True))
    return (
        spans.withColumn("opens", is_new_span)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casting to string and back preserves the raw bytes."""

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, F.length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text, extract_gaps), "").cast("binary")
