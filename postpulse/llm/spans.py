"""Spans of a text as arrays of structs, in built-in functions that work within one row.

A span has a `start` and an exclusive `end`, counted in code points from 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import bind

CONTEXT_CHARACTERS = 32

_STRIDE = 64
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, each with its `value` and the text around it.

    `before` and `after` reach at most to the next match. The pattern must not match nothing.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(steps, lambda so_far, step: so_far + step),
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[at + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        located = bind(F.split(text, pattern), lambda gaps: locate(values, gaps))
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def transform_with_previous_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """`body(span, reach)` for each of the spans, where `reach` is the last end before it, or 0."""

    def each(spans: Column) -> Column:
        ends = _prefix_scan(
            F.array_prepend(spans["end"], 0), lambda most, end: F.greatest(most, end)
        )
        return F.zip_with(spans, F.slice(ends, 1, F.size(spans)), body)

    return bind(spans, each)


def replace(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """The text with `mask(span)` in place of each span. The spans must be sorted by `start`.

    A span that lies wholly within earlier ones leaves no mask of its own.
    """

    def rewrite(wide: Column) -> Column:
        # In UTF-32 a piece is found by arithmetic; in UTF-8 each would be a scan from the start.
        def piece(start: Column, end: Column) -> Column:
            cut = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), cut), "UTF-32")

        def up_to(span: Column, reach: Column) -> Column:
            return F.when(
                span["end"] > reach, F.concat(piece(reach, span["start"]), mask(span))
            )

        rest = piece(F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(transform_with_previous_end(spans, up_to), ""), rest
        )

    return F.when(F.size(spans) > 0, bind(F.encode(text, "UTF-32"), rewrite)).otherwise(
        text
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """`combine` over each number and all before it, starting from 0.

    Appending to an array copies it, so only every `_STRIDE`th result is built that way.
    """

    def scan(numbers: Column) -> Column:
        def fold(carry: Column, skip: Column, count: Column | int) -> Column:
            return F.aggregate(F.slice(numbers, skip + 1, count), carry, combine)

        def carry_on(carries: Column, skip: Column) -> Column:
            return F.array_append(
                carries, fold(F.element_at(carries, -1), skip, _STRIDE)
            )

        def finish(carries: Column) -> Column:
            def result(_: Column, at: Column) -> Column:
                inside = at % _STRIDE
                return fold(
                    carries[(at / _STRIDE).cast("int")], at - inside, inside + 1
                )

            return F.transform(numbers, result)

        skips = F.sequence(F.lit(0), F.size(numbers), F.lit(_STRIDE))
        return bind(F.aggregate(skips, F.array(F.lit(0)), carry_on), finish)

    return bind(numbers, scan)
