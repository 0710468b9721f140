"""Document fingerprints from closed syncmers (Edgar, 2021), using only DataFrame functions.

A k-mer is a closed syncmer if its smallest s-mer (substring of length s) is its first or its last.
Selection depends only on the k-mer, so a passage has the same anchors regardless of its position,
and at least one of any k - s consecutive k-mers is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.llm.support.expressions import indices, let, find_matches, coalesce_empty

# Thai, Lao, Chinese and Japanese, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
# Patterns that split text into symbols: words (long ones are chunked) or single characters.
WORD_ALPHABET = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_ALPHABET = r"(?s)."


@dataclass(frozen=True)
class SyncmerScheme:
    """Anchor selection parameters. `k` and `s` are lengths in matches of the `alphabet` regex."""

    k: int = 8
    s: int = 2
    alphabet: str = WORD_ALPHABET

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise SettingsError("syncmers need 0 < s < k")

    def anchors(self, text: Column | str) -> Column:
        """Return all syncmers of a text in order, as structs of `position` and 32-bit `hash`.

        The text is padded with k - 1 blanks on each side, and all-blank s-mers rank lowest, so
        both ends are always anchored and even a single symbol has anchors. `position` is the
        zero-based index of the k-mer's last symbol. Null text or text without symbols has no
        anchors.
        """
        k, s = self.k, self.s
        padding = F.array_repeat(F.lit(""), k - 1)

        def select_anchors(symbols: Column) -> Column:
            def hash_ngram(start: Column, length: int) -> Column:
                return F.xxhash64(
                    symbols[start], *(symbols[start + i] for i in range(1, length))
                )

            def rank_smer(start: Column) -> Column:
                is_padding = (start < k - s) | (start > F.size(symbols) - k)
                return F.when(is_padding, -1).otherwise(
                    F.shiftrightunsigned(hash_ngram(start, s), 1)
                )

            def find_syncmer_starts(ranks: Column) -> Column:
                def is_closed_syncmer(start: Column) -> Column:
                    edge_min = F.least(ranks[start], ranks[start + (k - s)])
                    inner = [ranks[start + offset] for offset in range(1, k - s)]
                    return (
                        edge_min <= F.least(*inner, inner[0]) if inner else F.lit(True)
                    )

                return F.filter(indices(F.size(symbols) - k + 1), is_closed_syncmer)

            def build_anchor(start: Column) -> Column:
                hash32 = F.shiftrightunsigned(hash_ngram(start, k), 32)
                return F.struct(start.alias("position"), hash32.alias("hash"))

            ranks = F.transform(indices(F.size(symbols) - s + 1), rank_smer)
            return F.transform(let(ranks, find_syncmer_starts), build_anchor)

        def pad_symbols(symbols: Column) -> Column:
            return F.when(
                F.size(symbols) > 0, F.concat(padding, symbols, padding)
            ).otherwise(symbols)

        return let(
            let(find_matches(coalesce_empty(text), self.alphabet), pad_symbols),
            select_anchors,
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Serialize the anchors as space-separated hexadecimal `hash:position` entries."""

        def format_entry(anchor: Column) -> Column:
            return F.concat(
                F.hex(anchor["hash"]), F.lit(":"), F.hex(anchor["position"])
            )

        return F.concat_ws(" ", F.transform(self.anchors(text), format_entry))


def with_fingerprints(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add the `fingerprint` of each `text` without a shuffle; empty if the text has no symbols."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchor hashes, ignoring positions.

    Returns 1 if both fingerprints are empty, and null if either is null.
    """

    def extract_hashes(fingerprint: Column) -> Column:
        entries = _entries(fingerprint)
        keys = F.transform(
            entries, lambda entry: F.xxhash64(F.substring_index(entry, ":", 1))
        )
        return F.array_distinct(keys)

    def jaccard(left_hashes: Column, right_hashes: Column) -> Column:
        def divide_by_union(intersection_size: Column) -> Column:
            union_size = F.size(left_hashes) + F.size(right_hashes) - intersection_size
            return F.when(union_size == 0, 1.0).otherwise(
                intersection_size / union_size
            )

        return let(
            F.size(F.array_intersect(left_hashes, right_hashes)), divide_by_union
        )

    return let(
        extract_hashes(left),
        lambda a: let(extract_hashes(right), lambda b: jaccard(a, b)),
    )


def align_fingerprints(left: Column, right: Column) -> Column:
    """Return the best alignment of two fingerprints, or null if they share no anchor.

    Each anchor that occurs exactly once in both texts votes for the `shift` from its position in
    `left` to its position in `right`. The result is a struct describing the most common shift (the
    largest, in a tie): its number of `anchors`, the `shift` itself, and the `first` and `last`
    matching position in `left`.
    """

    def parse_anchors(fingerprint: Column, side: int) -> Column:
        def parse_entry(entry: Column) -> Column:
            position = F.conv(F.substring_index(entry, ":", -1), 16, 10).cast("int")
            key = F.substring_index(entry, ":", 1)
            return F.struct(
                key.alias("hash"), F.lit(side).alias("side"), position.alias("at")
            )

        return F.transform(_entries(fingerprint), parse_entry)

    def compute_votes(sorted_anchors: Column) -> Column:
        def build_vote(anchor: Column, index: Column) -> Column:
            before, candidate, after = (
                F.get(sorted_anchors, index + offset) for offset in (-1, 1, 2)
            )
            same_hash = anchor["hash"].eqNullSafe
            is_unique_pair = (
                same_hash(candidate["hash"])
                & ~same_hash(before["hash"])
                & ~same_hash(after["hash"])
            )
            vote = F.struct(
                (candidate["at"] - anchor["at"]).alias("shift"),
                anchor["at"].alias("at"),
            )
            return F.when(is_unique_pair & (anchor["side"] < candidate["side"]), vote)

        return F.sort_array(F.array_compact(F.transform(sorted_anchors, build_vote)))

    def select_best_shift(votes: Column) -> Column:
        def summarize_run(start: Column, end: Column) -> Column:
            return F.struct(
                (end - start + 1).alias("anchors"),
                votes[start]["shift"].alias("shift"),
                votes[start]["at"].alias("first"),
                votes[end]["at"].alias("last"),
            )

        def find_run_boundaries(offset: int) -> Column:
            def is_boundary(index: Column) -> Column:
                return ~votes[index]["shift"].eqNullSafe(
                    F.get(votes, index + offset)["shift"]
                )

            return F.filter(indices(F.size(votes)), is_boundary)

        return F.array_max(
            F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), summarize_run)
        )

    return let(
        let(
            F.sort_array(F.concat(parse_anchors(left, 0), parse_anchors(right, 1))),
            compute_votes,
        ),
        select_best_shift,
    )


def _entries(fingerprint: Column) -> Column:
    empty_array = F.array().cast("array<string>")
    return F.when(fingerprint == "", empty_array).otherwise(F.split(fingerprint, " "))
