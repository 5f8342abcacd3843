"""Bounded edit distance as native Spark expressions, without Python UDFs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LIMIT = 30


def within_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `limit`.

    The common prefix and suffix are stripped first, which usually leaves only a few characters to align.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"The band for a limit above {MAX_LIMIT} does not fit a machine word"
        )
    pair = F.struct(left.alias("a"), right.alias("b"))
    within_limit = F.aggregate(
        F.lit(["start", "end"]),
        pair,
        lambda acc, _: _strip_prefix_and_reverse(acc),
        lambda stripped: _banded_distance(stripped["a"], stripped["b"], limit) <= limit,
    )
    return (F.abs(F.length(left) - F.length(right)) <= limit) & within_limit


def character_parities(text: Column) -> Column:
    """Return a bitmask of which of 64 character buckets have odd counts. One edit flips at most two bits."""
    bit = F.lit(1).cast("long")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", bit, F.ascii(char))
        ),
    )


def common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the longest common prefix of two strings by binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            is_match = (step <= min_length - length) & (
                F.left(a, length + step) == F.left(b, length + step)
            )
            return F.when(is_match, length + step).otherwise(length)

        return F.aggregate(
            F.lit([1 << bit for bit in range(30, -1, -1)]), F.lit(0), extend_prefix
        )

    return _let(F.least(F.length(a), F.length(b)), binary_search)


def _banded_distance(pattern: Column, text: Column, limit: int) -> Column:
    """Return the edit distance if it is at most `limit`, otherwise a value above `limit` (Hyyrö, 2003).

    Only the 2 * limit + 1 diagonals around the main diagonal are computed. Each column of this band
    is encoded as two bit vectors marking its positive and negative vertical deltas. The distance is
    tracked along the diagonal that ends in the last cell. It never decreases along that diagonal,
    so the computation short-circuits once it exceeds `limit`.
    """
    band_mask = (1 << (2 * limit + 1)) - 1
    padding_mask = (1 << limit) - 1

    def make_state(
        column: Column, v_pos: Column, v_neg: Column, distance: Column
    ) -> Column:
        fields = {
            "column": column,
            "rises": v_pos,
            "falls": v_neg,
            "distance": distance,
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def compute_distance(pattern_chars: Column, length_diff: Column) -> Column:
        def advance(state: Column, char: Column) -> Column:
            v_pos, v_neg = state["rises"], state["falls"]
            band_chars = (
                F.get(pattern_chars, (state["column"] + k).cast("int"))
                for k in range(-limit, limit + 1)
            )
            matches = _bitwise_or(
                *(
                    F.when(c == char, 1 << k).otherwise(0)
                    for k, c in enumerate(band_chars)
                )
            )

            def compute_next_state(diag_zero: Column) -> Column:
                h_pos = _bitwise_or(v_neg, F.bitwise_not(_bitwise_or(diag_zero, v_pos)))
                shifted = F.shiftright(diag_zero, 1)
                return make_state(
                    state["column"] + 1,
                    _bitwise_or(
                        diag_zero.bitwiseAND(v_pos),
                        F.bitwise_not(_bitwise_or(shifted, h_pos)),
                    ).bitwiseAND(band_mask),
                    shifted.bitwiseAND(h_pos),
                    state["distance"] + 1 - F.getbit(diag_zero, limit + length_diff),
                )

            diag_zero = _let(
                matches,
                lambda m: _bitwise_or(
                    (m.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos), m, v_neg
                ),
            )
            return F.when(state["distance"] > limit, state).otherwise(
                _let(diag_zero.bitwiseAND(band_mask), compute_next_state)
            )

        initial_state = make_state(
            F.lit(0),
            F.lit(band_mask ^ padding_mask),
            F.lit(padding_mask),
            F.abs(length_diff),
        )
        return F.aggregate(F.split(text, ""), initial_state, advance)["distance"]

    edit_distance = _let(
        F.split(pattern, ""),
        lambda chars: _let(
            F.length(pattern) - F.length(text),
            lambda length_diff: compute_distance(chars, length_diff),
        ),
    )
    return F.when(
        (pattern == "") | (text == ""), F.length(pattern) + F.length(text)
    ).otherwise(edit_distance)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from both strings and reverse the remainders."""
    return _let(
        common_prefix_length(pair["a"], pair["b"]),
        lambda n: F.struct(
            *(F.reverse(F.substr(pair[side], n + 1)).alias(side) for side in "ab")
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside lambdas, Spark would otherwise recompute it per use."""
    return F.transform(F.array(value), body)[0]


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
