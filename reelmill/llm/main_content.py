"""Main content extraction: identify the slots of a wrapper that contain the article.

Each slot is weighted by the amount of non-link text observed in it. Text that is identical on every page is treated
as template text and down-weighted. The article is the region where the weight is concentrated, excluding elements
that are marked up as boilerplate, consist mostly of links, or are repeated verbatim across the site.
"""

from collections.abc import Iterator

from reelmill.llm.html_tokens import HIDDEN_LABEL
from reelmill.llm.wrappers import PAGE, SLOT, Pattern

BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager header masthead footer contentinfo sidebar complementary widget"
    " related share sharing social newsletter subscribe signup login search cookie cookies consent notice popup"
    " modal dialog comment comments reply replies".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main center form table tbody tr td".split()
)

TEMPLATE_WEIGHT = 0.1

# Repeated containers are more often separate records, such as comments or teasers, than sections of the article.
RECORD_WEIGHT = 0.1

# The article search descends into a container that exceeds this fraction of its parent's weight.
DOMINANT_SHARE = 0.6


def find_article_blocks(wrapper: Pattern) -> list[int]:
    """Return the sorted indices of the article's blocks, given a wrapper aligned with the page."""
    parent, region = _narrow_region(*_find_semantic_region(wrapper))
    slots = list(_content_slots(region))
    if parent and parent.label != PAGE and not any(_headline_slots(region)):
        slots += _headline_slots(parent)
    # In a rare layout, content slots can look like template text because too few pages were seen for them to vary.
    variable_slots = [slot for slot in slots if not slot.is_template()]
    if 2 * sum(slot.chars for slot in variable_slots) > sum(
        slot.chars for slot in slots
    ):
        slots = variable_slots + list(_headline_slots(region))
    return sorted({block for slot in slots for block in slot.blocks})


def _tag_name(pattern: Pattern) -> str:
    return pattern.label.partition(" ")[0]


def _is_boilerplate(pattern: Pattern) -> bool:
    """Check whether the markup indicates boilerplate. A layout such as ``has-sidebar`` may still wrap the article."""
    tag, *words = pattern.label.split(" ")
    if pattern.label[0] == "[" or tag in ("h1", "main"):
        return False
    if HIDDEN_LABEL in words or (tag in BOILERPLATE_TAGS and tag != "form"):
        return True
    if tag != "form" and BOILERPLATE_WORDS.isdisjoint(words):
        return False
    descendant_tags = {
        _tag_name(descendant) for part in pattern.parts for descendant in part.walk()
    }
    return not ("main" in descendant_tags or {"h1", "p"} <= descendant_tags)


def _non_boilerplate_parts(pattern: Pattern) -> list[Pattern]:
    return [part for part in pattern.parts if not _is_boilerplate(part)]


def _content_weight(pattern: Pattern) -> float:
    """Return the total weight of the slots in this subtree that are filled on the current page."""
    if pattern.label == SLOT:
        avg_chars = (pattern.chars - pattern.link_chars) / pattern.texts
        return (
            len(pattern.blocks)
            * avg_chars
            * (1 if pattern.fixed_text is None else TEMPLATE_WEIGHT)
        )
    is_record = (
        pattern.repeated
        and _tag_name(pattern) in ("div", "li", "article")
        and len(pattern.parts) > 1
    )
    return sum(map(_content_weight, _non_boilerplate_parts(pattern))) * (
        RECORD_WEIGHT if is_record else 1
    )


def _find_semantic_region(wrapper: Pattern) -> tuple[Pattern | None, Pattern]:
    """Return (parent, region) for the highest-weighted ``<article>``, falling back to ``<main>``, then the page."""

    def find_outermost(parent: Pattern, tag: str) -> Iterator[tuple[Pattern, Pattern]]:
        for part in _non_boilerplate_parts(parent):
            # An optional part that is empty on this page belongs to a different layout of the same host.
            if not part.optional or any(slot.blocks for slot in part.walk()):
                yield from (
                    [(parent, part)]
                    if _tag_name(part) == tag
                    else find_outermost(part, tag)
                )

    for tag in ("article", "main"):
        candidates = [
            pair
            for pair in find_outermost(wrapper, tag)
            if _content_weight(pair[1]) or not pair[1].optional
        ]
        if candidates:
            return max(candidates, key=lambda pair: _content_weight(pair[1]))
    return None, wrapper


def _narrow_region(
    parent: Pattern | None, region: Pattern
) -> tuple[Pattern | None, Pattern]:
    """Descend into dominant containers until none dominates or the region has its own headline and paragraphs."""
    while _tag_name(region) != "article":
        weighted_parts = [
            (_content_weight(part), part) for part in _non_boilerplate_parts(region)
        ]
        containers = [
            pair for pair in weighted_parts if _tag_name(pair[1]) in CONTAINER_TAGS
        ]
        max_weight, best_container = max(
            containers, key=lambda pair: pair[0], default=(0, None)
        )
        child_tags = {_tag_name(part) for weight, part in weighted_parts if weight}
        if (
            max_weight <= DOMINANT_SHARE * sum(weight for weight, _ in weighted_parts)
            or {"h1", "p"} <= child_tags
        ):
            break
        parent, region = region, best_container
    return parent, region


def _content_slots(pattern: Pattern) -> Iterator[Pattern]:
    for part in pattern.parts:
        if part.label == SLOT:
            yield part
        elif _is_boilerplate(part):
            if "header" in part.label.split(" "):
                yield from _headline_slots(part)
        elif not _is_link_list(part):
            yield from _content_slots(part)


def _is_link_list(pattern: Pattern) -> bool:
    if _tag_name(pattern) not in ("ul", "ol", "div", "section"):
        return False
    return 3 * sum(slot.link_chars for slot in pattern.walk()) > 2 * sum(
        slot.chars for slot in pattern.walk()
    )


def _headline_slots(pattern: Pattern) -> Iterator[Pattern]:
    """Yield the filled slots of ``<h1>`` headings outside boilerplate."""
    for part in _non_boilerplate_parts(pattern):
        yield from (
            (slot for slot in part.walk() if slot.blocks)
            if _tag_name(part) == "h1"
            else _headline_slots(part)
        )
