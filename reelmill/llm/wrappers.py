"""Wrapper induction: infer union-free regular expressions over the token streams of a site's pages.

Follows Crescenzi, Mecca and Merialdo (2001). A single page serves as the initial wrapper. Aligning a wrapper with
another page or wrapper generalizes it to resolve their mismatches:

- text that differs becomes a text slot, while constant text stays part of the template;
- a sequence of tags that repeats consecutively becomes a repeated group, ``(...)+``;
- tags present on only one side become optional, ``(...)?``.

The expression mirrors the nesting of the tags, and alignment proceeds level by level.
"""

import json
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import xxhash

from reelmill.llm.html_tokens import StartTag, TextBlock, Token

PAGE, SLOT = "#page", "#text"

# Maximum number of siblings in one repetition of a repeated group.
MAX_GROUP_LENGTH = 4

# Text counts as template once it appears on this many distinct pages. Pages are fingerprinted by their longest text
# blocks, so an article crawled many times with different ads counts as one page.
TEMPLATE_PAGES = 5
TELLING_BLOCKS = 3


@dataclass
class Pattern:
    """A wrapper node and its text statistics: an element, a sibling group (bracketed label) or a text slot.

    ``fixed_text`` is the hash of a slot's text as long as all its ``texts`` occurrences are identical. ``witnesses``
    holds the smallest fingerprints of the pages containing that text. ``blocks`` holds the indices of the current
    page's text blocks that map to the slot, and is empty in a stored wrapper.
    """

    label: str
    parts: Sequence["Pattern"] = ()
    optional: bool = False
    repeated: bool = False
    texts: int = 0
    chars: int = 0
    link_chars: int = 0
    fixed_text: int | None = None
    witnesses: Sequence[int] = ()
    blocks: tuple[int, ...] = ()

    def is_template(self) -> bool:
        """Return whether this is a slot with constant text seen on at least ``TEMPLATE_PAGES`` distinct pages."""
        return len(self.witnesses) == TEMPLATE_PAGES

    def walk(self) -> Iterator["Pattern"]:
        """Yield this pattern and its descendants in document order."""
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.parts)

    def expression(self) -> str:
        """The pattern as text, such as ``<ul>(<li>#text</li>)+</ul>``."""
        inner = "".join([part.expression() for part in self.parts])
        if self.label == SLOT:
            inner = SLOT
        elif self.label[0].isalpha():
            inner = f"<{self.label}>{inner}</{self.label.partition(' ')[0]}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def parse_page(
    tokens: Iterable[Token], numbered: bool = True
) -> tuple[Pattern, list[str]]:
    """Parse a page into its wrapper and text blocks. If ``numbered``, slots record the indices of their blocks."""
    tokens = list(tokens)
    texts_by_length = sorted(
        [token.text for token in tokens if isinstance(token, TextBlock)], key=len
    )
    fingerprints = [
        xxhash.xxh32_intdigest("".join(texts_by_length[-TELLING_BLOCKS:]).encode())
    ]
    label_stack, sibling_stack, blocks = [], [[]], []
    for token in tokens:
        if token is None:
            parts = sibling_stack.pop()
            label = label_stack.pop()
            # Keep empty article and main elements, since they still locate the page's main content.
            if parts or label.startswith(("article", "main")):
                sibling_stack[-1].append(Pattern(label, _collapse_repeats(parts)))
        elif isinstance(token, StartTag):
            label_stack.append(token.label)
            sibling_stack.append([])
        else:
            stats = (
                1,
                len(token.text),
                token.link_chars,
                xxhash.xxh3_64_intdigest(token.text.encode()),
                fingerprints,
            )
            sibling_stack[-1].append(
                Pattern(
                    SLOT, (), False, False, *stats, (len(blocks),) if numbered else ()
                )
            )
            blocks.append(token.text)
    return Pattern(PAGE, _collapse_repeats(sibling_stack[0])), blocks


def align(first: Pattern, second: Pattern) -> Pattern:
    """Merge two patterns with the same label into one that matches everything either of them matches."""
    is_fixed = first.fixed_text is not None and first.fixed_text == second.fixed_text
    return Pattern(
        first.label,
        (
            _align_siblings(first.parts, second.parts)
            if first.parts or second.parts
            else ()
        ),
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.texts + second.texts,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        first.fixed_text if is_fixed else None,
        (
            sorted({*first.witnesses, *second.witnesses})[:TEMPLATE_PAGES]
            if is_fixed
            else ()
        ),
        first.blocks + second.blocks,
    )


def to_json(pattern: Pattern) -> str:
    """Serialize a pattern for storage in a table, omitting its ``blocks``."""
    return json.dumps(
        pattern,
        default=lambda part: list(vars(part).values())[:-1],
        separators=(",", ":"),
    )


def from_json(stored: str | bytes) -> Pattern:
    """Deserialize a pattern written by ``to_json``."""

    def build_pattern(label: str, parts: list, *fields) -> Pattern:
        return Pattern(label, [build_pattern(*part) for part in parts], *fields)

    return build_pattern(*json.loads(stored))


def _labels(siblings: Sequence[Pattern]) -> list[str]:
    return [sibling.label for sibling in siblings]


def _align_siblings(
    first: Sequence[Pattern], second: Sequence[Pattern]
) -> list[Pattern]:
    if _labels(first) == _labels(second):
        return list(map(align, first, second))
    first, second = _apply_matching_groups(second, first), _apply_matching_groups(
        first, second
    )
    aligned, first_pos, second_pos = [], 0, 0
    for first_match, second_match in [
        *_match_siblings(first, second),
        (len(first), len(second)),
    ]:
        unmatched = [*first[first_pos:first_match], *second[second_pos:second_match]]
        aligned += [
            part if part.optional else replace(part, optional=True)
            for part in unmatched
        ]
        first_pos = first_match + 1
        second_pos = second_match + 1
        aligned += map(
            align, first[first_match:first_pos], second[second_match:second_pos]
        )
    return aligned


def _match_siblings(
    first: Sequence[Pattern], second: Sequence[Pattern]
) -> list[tuple[int, int]]:
    """Return the (index in first, index in second) pairs of the siblings to align, in ascending order.

    Siblings with the same leading text are matched first as anchors, so fixed text maps to the right slot even when
    many siblings share a label. The gaps between anchors are matched by label.
    """
    anchors = _longest_common_subsequence(
        list(map(_leading_text_key, first)), list(map(_leading_text_key, second))
    )
    pairs, first_pos, second_pos = [], 0, 0
    for first_match, second_match in [*anchors, (len(first), len(second))]:
        gap_pairs = _longest_common_subsequence(
            _labels(first[first_pos:first_match]),
            _labels(second[second_pos:second_match]),
        )
        pairs += [(first_pos + i, second_pos + j) for i, j in gap_pairs]
        pairs.append((first_match, second_match))
        first_pos, second_pos = first_match + 1, second_match + 1
    return pairs[:-1]


def _leading_text_key(pattern: Pattern) -> tuple[str, int] | None:
    """Return the pattern's label and its first slot's text hash, or None if that text is not fixed."""
    slot = pattern
    while slot.parts:
        slot = slot.parts[0]
    return None if slot.fixed_text is None else (pattern.label, slot.fixed_text)


def _longest_common_subsequence(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, in ascending order. None never matches.

    Bit-parallel: each row of the DP table is one integer, with a zero bit where the length grows (Hyyrö, 2004).
    """
    common = set(first).intersection(second) - {None}
    if not common:
        return []
    first_indices, second_indices = (
        [i for i, key in enumerate(keys) if key in common] for keys in (first, second)
    )
    masks = dict.fromkeys(common, 0)
    for bit, i in enumerate(first_indices):
        masks[first[i]] |= 1 << bit
    rows = [(1 << len(first_indices)) - 1]
    for i in second_indices:
        matches = rows[-1] & masks[second[i]]
        rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & rows[0])

    pairs, width = [], len(first_indices)
    for i in reversed(second_indices):
        width = (~rows.pop() & ((1 << width) - 1)).bit_length()
        if width and (rows[-1] >> (width - 1)) & 1:
            width -= 1
            pairs.append((first_indices[width], i))
    return pairs[::-1]


def _make_group(siblings: Sequence[Pattern]) -> Pattern:
    return Pattern(f"[{','.join(_labels(siblings))}]", siblings)


def _apply_matching_groups(
    other: Sequence[Pattern], siblings: Sequence[Pattern]
) -> Sequence[Pattern]:
    """Group each run of siblings that matches one repetition of a repeated group in ``other``."""
    groups = {tuple(_labels(part.parts)) for part in other if part.label[0] == "["}
    if not groups:
        return siblings
    labels, grouped, pos = tuple(_labels(siblings)), [], 0
    while pos < len(siblings):
        length = max(
            (len(group) for group in groups if labels[pos : pos + len(group)] == group),
            default=1,
        )
        grouped.append(
            _make_group(siblings[pos : pos + length]) if length > 1 else siblings[pos]
        )
        pos += length
    return grouped


def _align_all(patterns: Sequence[Pattern]) -> Pattern:
    middle = len(patterns) // 2
    return (
        align(_align_all(patterns[:middle]), _align_all(patterns[middle:]))
        if middle
        else patterns[0]
    )


def _merge_repetitions(repetitions: Sequence[Pattern]) -> Pattern:
    """Merge one or more repetitions. Content repeated within a page is data, not template, even if identical."""
    merged = _align_all(repetitions)
    if len(repetitions) > 1:
        merged.repeated = True
        for part in merged.walk():
            part.fixed_text, part.witnesses = None, ()
    return merged


def _collapse_repeats(siblings: list[Pattern]) -> list[Pattern]:
    if len(siblings) < 2:
        return siblings
    siblings = [
        _merge_repetitions(list(run))
        for _, run in groupby(siblings, lambda sibling: sibling.label)
    ]
    for length in range(2, min(MAX_GROUP_LENGTH, len(siblings) // 2) + 1):
        labels, collapsed, pos = _labels(siblings), [], 0
        while pos < len(siblings):
            end = pos + length
            while (
                end < len(siblings)
                and labels[end : end + length] == labels[pos : pos + length]
            ):
                end += length
            if end > pos + length:
                collapsed.append(
                    _merge_repetitions(
                        [
                            _make_group(siblings[i : i + length])
                            for i in range(pos, end, length)
                        ]
                    )
                )
                pos = end
            else:
                collapsed.append(siblings[pos])
                pos += 1
        siblings = collapsed
    return siblings
