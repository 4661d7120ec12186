"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a built-in Spark expression.

Inputs are encoded with `code_points`, whose fixed width allows random access to any character.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    encode,
    getbit,
    least,
    length,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

BYTES_PER_CODE_POINT = 4
MAX_EDITS = 30


def code_points(text: Column | str) -> Column:
    """Encode text as UTF-32 binary, with `BYTES_PER_CODE_POINT` bytes per character."""
    return encode(text, "UTF-32")


def slice_code_points(
    encoded: Column, start: Column | int, count: Column | int
) -> Column:
    """Return `count` characters of a `code_points` column, from the zero-based index `start`."""
    return substring(
        encoded, start * BYTES_PER_CODE_POINT + 1, count * BYTES_PER_CODE_POINT
    )


def count_code_points(encoded: Column) -> Column:
    """Return the number of characters in a `code_points` column."""
    return shiftright(length(encoded), 2)


def is_within_edit_distance(
    left: Column, right: Column, max_edits: int, row_max_edits: Column | None = None
) -> Column:
    """Return whether the Levenshtein distance between `left` and `right` is at most `max_edits`.

    The common prefix and suffix don't affect the distance, so they are stripped before comparing.
    `row_max_edits` optionally lowers the threshold per row.
    """
    threshold = (
        lit(max_edits)
        if row_max_edits is None
        else least(row_max_edits, lit(max_edits))
    )
    min_length = least(count_code_points(left), count_code_points(right))

    def take_prefix(encoded: Column, count: Column) -> Column:
        return slice_code_points(encoded, 0, count)

    def take_suffix(encoded: Column, count: Column) -> Column:
        return slice_code_points(encoded, count_code_points(encoded) - count, count)

    def compare_trimmed(prefix_length: Column, suffix_length: Column) -> Column:
        common_length = prefix_length + suffix_length
        trimmed = [
            slice_code_points(s, prefix_length, count_code_points(s) - common_length)
            for s in (left, right)
        ]
        return (
            _evaluate_once(
                array(*trimmed),
                lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
            )
            <= threshold
        )

    def compare_after_prefix(prefix_length: Column) -> Column:
        suffix_length = _binary_search_max(
            min_length - prefix_length,
            lambda count: take_suffix(left, count) == take_suffix(right, count),
        )
        return _evaluate_once(
            suffix_length, lambda count: compare_trimmed(prefix_length, count)
        )

    prefix_length = _binary_search_max(
        min_length, lambda count: take_prefix(left, count) == take_prefix(right, count)
    )
    has_similar_length = (
        F.abs(count_code_points(left) - count_code_points(right)) <= threshold
    )
    return has_similar_length & _evaluate_once(prefix_length, compare_after_prefix)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest count up to `upper_bound` that satisfies `predicate`."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(acc)

    top_bit = log2(upper_bound + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), try_set_bit)


def _banded_edit_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most `max_edits`, or some larger value otherwise.

    Computes the DP matrix column by column, within `max_edits` diagonals of the main one. Bit b of
    `rises` and `falls` (VP and VN in the literature) marks a positive or negative vertical delta
    into row `col_index + b - max_edits`. The band moves down one row per column, which replaces the
    usual left shift of the horizontal deltas with a right shift of the diagonal ones. `distance`
    tracks the diagonal that ends in the last cell. It never decreases, so the remaining columns are
    skipped once it exceeds `max_edits`.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = count_code_points(pattern) - count_code_points(text)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        fields = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def compute_match_mask(col_index: Column) -> Column:
        row_indices = [
            col_index + (bit - max_edits) for bit in range(2 * max_edits + 1)
        ]
        char = slice_code_points(text, col_index, 1)
        return sum(
            when(
                (row >= 0) & (slice_code_points(pattern, row, 1) == char), 1 << bit
            ).otherwise(0)
            for bit, row in enumerate(row_indices)
        ).cast("bigint")

    def advance(state: Column, col_index: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_diagonal = shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(bitwise_nor(shifted_diagonal, horizontal_pos)),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        next_state = _evaluate_once(
            _evaluate_once(compute_match_mask(col_index), compute_diagonal_zero),
            compute_next_state,
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    col_indices = F.slice(
        sequence(lit(0), count_code_points(text)), 1, count_code_points(text)
    )
    initial_state = make_state(
        lit(band_mask - above_matrix_mask), lit(above_matrix_mask), F.abs(length_diff)
    )
    return aggregate(col_indices, initial_state, advance)["distance"]
