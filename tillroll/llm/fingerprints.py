"""Document fingerprints for identifying the paragraphs that differ between two texts.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of
paragraph digests. Each digest maps to one cell in each of three rows; a cell holds a count, the XOR
of its digests and the XOR of their checksums. Subtracting two tables cancels any number of shared
paragraphs. The difference is decoded by peeling: a pure cell holds exactly one digest, and removing
that digest can make other cells pure. Tables are sparse, storing only nonzero cells. Everything is
implemented with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import let, select_texts

SKETCH_ROWS = 3
# Cells per IBLT row, enough to decode about 30 differing paragraphs.
SKETCH_WIDTH = 16
ATTEMPTED_WIDTHS = [SKETCH_WIDTH * 4**attempt for attempt in range(20)]
PEELING_PASSES = 24

PARAGRAPH_SPLIT_LENGTH = 256
# Sentence-ending punctuation, in ASCII and full-width forms.
SENTENCE_ENDS = ".!?。！？"

_SIGNED_DIGESTS_SCHEMA = "array<struct<digest: bigint, sign: int>>"
_DIFFERENCE_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, complete: boolean, width: long>"
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_paragraphs, fingerprint)``, with a bounded-length fingerprint string.

    Every row produces a result regardless of its ID, and identical texts get identical
    fingerprints. A null or empty text is treated as having no paragraphs. Other columns are
    ignored. No shuffle is required.
    """
    sketches = select_texts(docs).select(
        "doc_id", build_sketch(col("text")).alias("sketch")
    )
    return sketches.select(
        "doc_id",
        size("sketch.digests").cast("long").alias("n_paragraphs"),
        serialize_sketch(col("sketch")).alias("fingerprint"),
    )


def split_paragraphs(
    text: Column, separator: str = "\n", cut_after: int | None = PARAGRAPH_SPLIT_LENGTH
) -> Column:
    """Split ``text`` into non-empty paragraphs, in order. A null text gives an empty array.

    A paragraph longer than ``cut_after`` characters is split at the next sentence boundary, and the
    remainder starts a new paragraph. This keeps most digests stable when a text without separators
    is edited. If ``cut_after`` is ``None``, the text is split on ``separator`` only.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    if cut_after is None:
        return paragraphs
    chunk_pattern = lit(
        f"(?s).{{1,{cut_after}}}+[^{SENTENCE_ENDS}]*+[{SENTENCE_ENDS}]*+"
    )
    return flatten(
        transform(
            paragraphs,
            lambda paragraph: regexp_extract_all(paragraph, chunk_pattern, 0),
        )
    )


def build_sketch(
    text: Column, separator: str = "\n", cut_after: int | None = PARAGRAPH_SPLIT_LENGTH
) -> Column:
    """Return ``(digests, cells)``: distinct hashes of ``split_paragraphs`` output and their IBLT."""
    hashes = transform(
        split_paragraphs(text, separator, cut_after),
        lambda paragraph: xxhash64(paragraph),
    )
    return let(
        array_distinct(hashes),
        lambda digests: struct(
            digests.alias("digests"),
            _merge_cells(_build_cell_entries(digests, lit(SKETCH_WIDTH))).alias(
                "cells"
            ),
        ),
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a ``build_sketch`` IBLT as its width, then ``index:count:digests:checks`` per cell."""
    cells = transform(
        sketch.cells,
        lambda cell: concat_ws(
            ":", cell.index, cell.n, F.hex(cell.digests), cell.checks
        ),
    )
    return concat_ws(" ", lit(SKETCH_WIDTH), cells)


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Compute ``(removed, added, complete, width)`` from two stored fingerprints alone.

    If too many paragraphs differ, ``complete`` is false and the digest lists are partial.
    """
    return _summarize_difference(
        _peel(
            _subtract_cells(_parse_fingerprint(old), _parse_fingerprint(new)),
            lit(SKETCH_WIDTH),
        )
    )


def compare_sketches(old_col: str, new_col: str) -> Column:
    """Return ``(removed, added, complete, width, likeness)`` for two named ``build_sketch`` columns.

    If peeling stalls, both tables are rebuilt at four times the width until it succeeds.
    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def compare_pair(pair: Column) -> Column:
        def try_decode(previous: Column, width: Column) -> Column:
            def get_cells(sketch: Column) -> Column:
                resized_entries = _build_cell_entries(sketch.digests, width)
                return when(width == SKETCH_WIDTH, sketch.cells).otherwise(
                    resized_entries
                )

            diff = _summarize_difference(
                _peel(_subtract_cells(get_cells(pair.old), get_cells(pair.new)), width)
            )
            too_narrow = SKETCH_ROWS * width < F.abs(
                size(pair.old.digests) - size(pair.new.digests)
            )
            return when(previous.complete | too_narrow, previous).otherwise(diff)

        def with_similarity(diff: Column) -> Column:
            old_size = size(pair.old.digests)
            similarity = try_divide(
                old_size - size(diff.removed), old_size + size(diff.added)
            )
            return diff.withField("likeness", coalesce(similarity, lit(1.0)))

        initial_diff = lit(None).cast(_DIFFERENCE_SCHEMA)
        return aggregate(
            lit(ATTEMPTED_WIDTHS), initial_diff, try_decode, with_similarity
        )

    return let(
        struct(col(old_col).alias("old"), col(new_col).alias("new")), compare_pair
    )


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return struct(
        index.alias("index"),
        count.alias("n"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _digest_to_cells(digest: Column, sign: Column, width: Column) -> Column:
    """Return the cell entries that insert a digest, or delete it if ``sign`` is negative."""
    indexes = [
        row * width + pmod(xxhash64(digest, lit(row)), width)
        for row in range(SKETCH_ROWS)
    ]
    return array(
        *(_make_cell(index, sign, digest, F.hash(digest)) for index in indexes)
    )


def _build_cell_entries(digests: Column, width: Column) -> Column:
    """Build the IBLT entries for ``digests`` without merging entries for the same cell."""
    return flatten(
        transform(digests, lambda digest: _digest_to_cells(digest, lit(1), width))
    )


def _subtract_cells(cells: Column, other_cells: Column) -> Column:
    negated = transform(
        other_cells, lambda c: _make_cell(c.index, -c.n, c.digests, c.checks)
    )
    return _merge_cells(concat(cells, negated))


def _merge_cells(entries: Column) -> Column:
    """Merge entries by index and drop zero cells. Sorting keeps this near-linear for any width."""

    def add_cells(a: Column, b: Column) -> Column:
        digest_xor = a.digests.bitwiseXOR(b.digests)
        checksum_xor = a.checks.bitwiseXOR(b.checks)
        return _make_cell(a.index, a.n + b.n, digest_xor, checksum_xor)

    def merge_sorted(cells: Column) -> Column:
        def sum_run(first: Column, last: Column) -> Column:
            summed = aggregate(
                sequence(first + 1, last),
                cells[first],
                lambda acc, i: add_cells(acc, cells[i]),
            )
            return when(first == last, cells[first]).otherwise(summed)

        def sum_all_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda last, i: sum_run(
                    coalesce(get(run_ends, i - 1) + 1, lit(0)), last
                ),
            )

        nullable_run_ends = transform(
            cells,
            lambda cell, i: when(~cell.index.eqNullSafe(get(cells, i + 1).index), i),
        )
        return let(F.filter(nullable_run_ends, lambda i: i.isNotNull()), sum_all_runs)

    merged = let(sort_array(entries), merge_sorted)
    return F.filter(
        merged, lambda cell: (cell.n != 0) | (cell.digests != 0) | (cell.checks != 0)
    )


def _peel(cells: Column, width: Column) -> Column:
    """Repeatedly remove the digests found in pure cells. Decoding succeeds if no cells remain."""

    def make_state(cells: Column, recovered: Column, made_progress: Column) -> Column:
        fields = {
            "cells": cells,
            "found": recovered,
            "moving": made_progress,
            "width": width.cast("long"),
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            deletions = flatten(
                transform(
                    pure_digests, lambda d: _digest_to_cells(d.digest, -d.sign, width)
                )
            )
            remaining_cells = _merge_cells(concat(state.cells, deletions))
            final_state = make_state(state.cells, state.found, lit(False))
            return when(size(pure_digests) == 0, final_state).otherwise(
                make_state(
                    remaining_cells, concat(state.found, pure_digests), lit(True)
                )
            )

        pure_cells = F.filter(
            state.cells, lambda c: (F.abs(c.n) == 1) & (F.hash(c.digests) == c.checks)
        )
        pure_digests = let(
            pure_cells,
            lambda cells: concat(
                _digests_with_sign(cells, 1), _digests_with_sign(cells, -1)
            ),
        )
        return when(state.moving, let(pure_digests, remove_digests)).otherwise(state)

    initial_state = make_state(cells, array().cast(_SIGNED_DIGESTS_SCHEMA), lit(True))
    return aggregate(sequence(lit(1), lit(PEELING_PASSES)), initial_state, peel_once)


def _digests_with_sign(pure_cells: Column, sign: int) -> Column:
    """Return the distinct digests with ``sign``. Deduplicating primitive values takes linear time."""
    digests = array_distinct(F.filter(pure_cells, lambda cell: cell.n == sign).digests)
    return transform(
        digests, lambda d: struct(d.alias("digest"), lit(sign).alias("sign"))
    )


def _summarize_difference(peel_state: Column) -> Column:
    def summarize(state: Column) -> Column:
        return struct(
            sort_array(F.filter(state.found, lambda d: d.sign > 0).digest).alias(
                "removed"
            ),
            sort_array(F.filter(state.found, lambda d: d.sign < 0).digest).alias(
                "added"
            ),
            (size(state.cells) == 0).alias("complete"),
            state.width.alias("width"),
        )

    return let(peel_state, summarize)


def _parse_fingerprint(text: Column) -> Column:
    def parse_cell(parts: Column) -> Column:
        digest_xor = conv(parts[2], 16, -10).cast("long")
        return _make_cell(
            parts[0].cast("long"),
            parts[1].cast("int"),
            digest_xor,
            parts[3].cast("int"),
        )

    cell_strings = F.filter(split(text, " "), lambda _, i: i > 0)
    return transform(
        transform(cell_strings, lambda cell_string: split(cell_string, ":")), parse_cell
    )
