"""Column expressions for pattern-based PII detection and span replacement.

Offsets are zero-based and measured in code points. Span ends are exclusive.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.llm.support.expressions import array_sum, let, find_matches, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class EntityType(NamedTuple):
    """A PII entity type. `key` normalises different spellings of an entity to the same value."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    key: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        F.transform(F.reverse(find_matches(value, "[0-9]")), luhn_term)
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, F.lower
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of all leftmost, non-overlapping, non-empty matches."""

    def locate_matches(matches: Column) -> Column:
        def compute_segment_lengths(gaps: Column) -> Column:
            return F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )

        def build_spans(segment_lengths: Column) -> Column:
            def build_span(offset: Column, i: Column) -> Column:
                end = offset + segment_lengths[i]
                start = end - F.length(matches[i])
                return F.struct(
                    start.alias("start"), end.alias("end"), matches[i].alias("value")
                )

            return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

        return let(
            let(
                F.when(F.size(matches) > 0, F.split(text, pattern)),
                compute_segment_lengths,
            ),
            build_spans,
        )

    return let(find_matches(text, pattern), locate_matches)


def find_entity_mentions(text: Column) -> Column:
    """Return the valid matches of all `ENTITY_TYPES`, sorted by `start` and then type `rank`.

    Each mention also has `end`, `kind` and `entity` fields. Matches of different types may overlap.
    """

    def find_mentions_of_type(
        text: Column, rank: int, entity_type: EntityType
    ) -> Column:
        def build_mention(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(entity_type.name).alias("kind"),
                F.concat(
                    F.lit(f"{entity_type.name}:"), entity_type.key(match["value"])
                ).alias("entity"),
            )

        valid = F.filter(
            find_match_spans(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        return F.transform(valid, build_mention)

    def find_all_mentions(text: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    find_mentions_of_type(text, *entry)
                    for entry in enumerate(ENTITY_TYPES)
                )
            )
        )

    # Every entity type requires a digit or an at sign, so a single scan rules out most texts.
    return let(F.when(text.rlike("[0-9@]"), text).otherwise(""), find_all_mentions)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span, length)`. Spans must be sorted by `start`.

    `length` excludes any overlap with earlier spans. Spans already fully covered are skipped.
    """

    def apply_replacements(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not scan the preceding text. The decoder strips a
        # leading byte order mark, so prepend one to preserve any that belongs to the text.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def replace_span(span: Column, covered_end: Column) -> Column:
            start = F.greatest(span["start"], covered_end)
            replaced = F.concat(
                slice_text(covered_end, start), replacement(span, span["end"] - start)
            )
            return F.when(span["end"] > covered_end, replaced)

        segments = F.zip_with(
            spans, prefix_scan(spans["end"], F.greatest), replace_span
        )
        return F.concat_ws(
            "", segments, slice_text(F.array_max(spans["end"]), F.length(text))
        )

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), apply_replacements)
    ).otherwise(text)
