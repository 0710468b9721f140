"""Combine markup signals with prose scores to compute the context used to classify each block.

Markup is unreliable: a teaser may be an `<article>`, and the main content may sit in a wrapper
named after the sidebar. The main region is therefore chosen by prose score, with markup signals
used only as weights. Boilerplate signals on its wrappers are then ignored where outweighed.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from zonecast.llm.html_blocks import Page
from zonecast.llm.html_marks import ContentSignal, BoilerplateSignal

_BOILERPLATE_WEIGHTS = {
    None: 0,
    BoilerplateSignal.HINT: 0,
    BoilerplateSignal.NAME: 1,
    BoilerplateSignal.FORM: 2,
    BoilerplateSignal.HEADER: 2,
    BoilerplateSignal.ELEMENT: 2,
    BoilerplateSignal.HIDDEN: 9,
}
# Factors for ranking main region candidates. The first line divides prose scores (per boilerplate
# point, and for a hint). The second boosts them (content signal, headline, uncontested headline).
_PER_DOUBT, _HINTED = 20, 2
_CLAIMED, _HEADED, _UNRIVALLED = 3, 4, 10


class BlockContext(NamedTuple):
    """A block's boilerplate score (`doubt`) and whether it is inside the article."""

    doubt: int = 0
    in_article: bool = False


class _InheritedSignals(NamedTuple):
    """Markup signals accumulated from a region and its ancestors."""

    doubt: int = 0
    hinted: bool = False
    hinted_without_heading: bool = False
    claimed: bool = False
    in_article_header: bool = False


def compute_block_contexts(
    page: Page, prose_scores: Sequence[float], is_good: Sequence[bool]
) -> list[BlockContext]:
    """Return the context of each block, given the results of context-free classification."""
    if not any(prose_scores):
        return [BlockContext()] * len(page.blocks)
    main_region_idx = _find_main_region(page, prose_scores)
    signals = _propagate_signals(
        page, _find_wrapper_regions(page, main_region_idx, prose_scores, is_good)
    )
    body_range = _find_body_range(page, main_region_idx)
    opening_heading = [i for i in body_range[:1] if page.blocks[i].heading]
    article_range = _find_article_range(
        page,
        main_region_idx,
        _find_headlines(page, prose_scores, signals, most_doubt=0) or opening_heading,
    )
    has_content_signal = signals[main_region_idx].claimed

    def build_context(block_idx: int) -> BlockContext:
        inherited = signals[page.blocks[block_idx].region]
        is_outside = (
            inherited.claimed
            if article_range is None
            else block_idx not in article_range
        )
        # Inside the article, a hint only penalises non-good blocks in containers with no heading.
        is_inset = inherited.hinted_without_heading and not is_good[block_idx]
        has_hint = (
            is_inset if block_idx in (article_range or body_range) else inherited.hinted
        )
        in_article = block_idx in (article_range or ()) and (
            inherited.claimed if has_content_signal else block_idx in body_range
        )
        return BlockContext(
            _score_boilerplate(page, signals, block_idx) + is_outside + has_hint,
            in_article,
        )

    return list(map(build_context, range(len(page.blocks))))


def _find_main_region(page: Page, prose_scores: Sequence[float]) -> int:
    """Return the index of the region with the highest weighted prose score.

    A container is scored on its own blocks. A region with a content signal also gets the blocks
    of its nested containers.
    """
    regions = page.regions
    signals = _propagate_signals(page, ())
    has_content_descendant = [False] * len(regions)
    for region_idx in range(len(regions) - 1, 0, -1):
        has_content_descendant[regions[region_idx].parent] |= has_content_descendant[
            region_idx
        ] or bool(regions[region_idx].claim)
    owners, content_regions = [0], set()
    for region_idx, region in enumerate(regions[1:], 1):
        if region.claim and not (
            region.claim is ContentSignal.MAIN and has_content_descendant[region_idx]
        ):
            content_regions.add(region_idx)
        is_candidate = (
            region_idx in content_regions
            or region.is_container
            and owners[region.parent] not in content_regions
        )
        owners.append(region_idx if is_candidate else owners[region.parent])

    prose_totals = Counter()
    for block_idx, block in enumerate(page.blocks):
        penalty = (
            _PER_DOUBT ** _score_boilerplate(page, signals, block_idx)
            * _HINTED ** signals[block.region].hinted
        )
        prose_totals[owners[block.region]] += prose_scores[block_idx] / penalty
    headlines = _find_headlines(page, prose_scores, signals, most_doubt=1)
    headline_counts = Counter(owners[page.blocks[i].region] for i in headlines)
    headline_regions = {
        owners[block.region] for i in headlines for block in page.blocks[i : i + 2]
    }
    is_only_heading = (
        len(_find_headings(page, prose_scores, signals, most_doubt=0))
        == len(headlines)
        == 1
    )

    def score_region(owner: int) -> float:
        has_content_signal = owner in content_regions
        has_headline = owner in headline_regions
        is_uncontested = has_headline and (
            is_only_heading
            or has_content_signal
            and headline_counts[owner] == len(headlines)
        )
        return (
            prose_totals[owner]
            * _CLAIMED**has_content_signal
            * _HEADED**has_headline
            * _UNRIVALLED**is_uncontested
        )

    return max(prose_totals, key=score_region)


def _find_wrapper_regions(
    page: Page,
    main_region_idx: int,
    prose_scores: Sequence[float],
    is_good: Sequence[bool],
) -> set[int]:
    """Return the regions on the main region's ancestor path whose boilerplate signals to ignore."""
    region = page.regions[main_region_idx]
    ancestors = list(_iter_ancestors(page, main_region_idx))
    num_good = sum(is_good[i] for i in region.blocks)
    has_headline = any(
        page.blocks[i].heading == 1 and prose_scores[i] for i in region.blocks
    )
    has_content_signal = any(page.regions[i].claim for i in ancestors)
    should_ignore = {
        BoilerplateSignal.HINT: True,
        BoilerplateSignal.FORM: has_content_signal or has_headline or num_good > 0,
        BoilerplateSignal.NAME: has_content_signal or has_headline or num_good > 1,
    }
    return {
        i
        for i in ancestors
        if should_ignore.get(page.regions[i].doubt, has_content_signal and has_headline)
    }


def _find_article_range(
    page: Page, main_region_idx: int, headlines: Sequence[int]
) -> range | None:
    """Return the block range of the enclosing article, or of the ancestor holding the headline."""
    ancestors = [page.regions[i] for i in _iter_ancestors(page, main_region_idx)]
    if article := next(
        (region for region in ancestors if region.claim is ContentSignal.ARTICLE), None
    ):
        return article.blocks
    main_range = ancestors[0].blocks
    if candidate_headlines := [i for i in headlines if i < main_range.stop]:
        return next(
            region.blocks
            for region in ancestors
            if candidate_headlines[-1] in region.blocks
        )
    if ancestors[0].claim is ContentSignal.BODY:
        return ancestors[1].blocks
    return next((region.blocks for region in ancestors if region.claim), None)


def _find_body_range(page: Page, main_region_idx: int) -> range:
    """Return the range spanning the main region's direct blocks and its sections with headings.

    The range is empty for the root region, where no container separates the body from the rest.
    """
    blocks = {
        i: page.blocks[i]
        for i in page.regions[main_region_idx].blocks
        if main_region_idx
    }
    sections = {
        main_region_idx,
        *(block.region for block in blocks.values() if block.heading),
    }
    indices = [i for i, block in blocks.items() if block.region in sections]
    return range(indices[0], indices[-1] + 1) if indices else range(0)


def _propagate_signals(
    page: Page, ignored_regions: Collection[int]
) -> list[_InheritedSignals]:
    signals = [_InheritedSignals()]
    heading_prefix_sums = [0, *accumulate(block.heading for block in page.blocks)]
    for region_idx, region in enumerate(page.regions[1:], 1):
        inherited = (
            _InheritedSignals()
            if region.claim is ContentSignal.MAIN
            else signals[region.parent]
        )
        boilerplate_signal = None if region_idx in ignored_regions else region.doubt
        is_article_header = (
            boilerplate_signal is BoilerplateSignal.HEADER and inherited.claimed
        )
        has_hint = boilerplate_signal is BoilerplateSignal.HINT and region.is_container
        has_heading = (
            heading_prefix_sums[region.blocks.stop]
            > heading_prefix_sums[region.blocks.start]
        )
        signals.append(
            _InheritedSignals(
                min(
                    inherited.doubt
                    + (
                        0
                        if is_article_header
                        else _BOILERPLATE_WEIGHTS[boilerplate_signal]
                    ),
                    _BOILERPLATE_WEIGHTS[BoilerplateSignal.HIDDEN],
                ),
                inherited.hinted or has_hint,
                inherited.hinted_without_heading or has_hint and not has_heading,
                inherited.claimed or bool(region.claim),
                inherited.in_article_header or is_article_header,
            )
        )
    return signals


def _score_boilerplate(
    page: Page, signals: Sequence[_InheritedSignals], block_idx: int
) -> int:
    """Return a block's boilerplate score, penalising non-heading blocks in an article header."""
    block = page.blocks[block_idx]
    is_header_boilerplate = (
        signals[block.region].in_article_header and not block.heading
    )
    return (
        signals[block.region].doubt
        + _BOILERPLATE_WEIGHTS[BoilerplateSignal.HEADER] * is_header_boilerplate
    )


def _find_headings(
    page: Page,
    prose_scores: Sequence[float],
    signals: Sequence[_InheritedSignals],
    most_doubt: int,
) -> list[int]:
    candidates = (
        i for i, block in enumerate(page.blocks) if block.heading and prose_scores[i]
    )
    return [i for i in candidates if _score_boilerplate(page, signals, i) <= most_doubt]


def _find_headlines(
    page: Page,
    prose_scores: Sequence[float],
    signals: Sequence[_InheritedSignals],
    most_doubt: int,
) -> list[int]:
    return [
        i
        for i in _find_headings(page, prose_scores, signals, most_doubt)
        if page.blocks[i].heading == 1
    ]


def _iter_ancestors(page: Page, region_idx: int) -> Iterator[int]:
    while region_idx:
        yield region_idx
        region_idx = page.regions[region_idx].parent
    yield 0
