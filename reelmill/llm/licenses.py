"""Detect license notices using conditional compression.

1. Extract candidate blocks around cue words such as "license" or "copyright" and normalize them to lowercase words.
2. Compress each block using each template as a raw Zstandard dictionary. The more of a template a block contains,
   the more bytes are saved over compressing without a dictionary. Rank the templates by these savings.
3. Verify candidate templates in rank order with a word-level diff. Matches cannot overlap, so "CC BY-NC" is not
   also reported as "CC BY", while two separate notices in one block are both found.

The templates are the only shared data, and nothing is shuffled.
"""

import random
import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from reelmill.llm.frames import text_udf, expand_struct
from reelmill.llm.license_templates import (
    CUE_PATTERN,
    SIGNIFICANT_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

WORD = re.compile(rb"[a-z0-9]+")

# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text, with a
# tolerance for rounding in compressed sizes.
MIN_SAVINGS_RATIO = 0.25
ROUNDING_BYTES = 3
MIN_CONTEXT_BYTES = 128

# Zstandard encodes literals differently for very short inputs, which can outweigh the savings from a short notice.
# Padding every block with random characters keeps it above that size threshold.
FILLER = bytes(random.Random(0).choices(b"abcdefghijklmnopqrstuvwxyz0123456789", k=320))

# A match may have at most one missing word and one added word per this many template words.
WORDS_PER_DIFFERENCE = 8

NOTICE_SCHEMA = (
    "STRUCT<license: STRING, start: BIGINT, end: BIGINT, saved_bytes: INT,"
    " missing_words: ARRAY<STRING>, added_words: ARRAY<STRING>>"
)


class Notice(NamedTuple):
    """A license match in the byte range ``start`` to ``end``, with its word-level diff against the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    missing_words: list[bytes]
    added_words: list[bytes]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Add or replace the columns ``licenses`` (sorted and distinct) and ``notices`` (in text order).

    Both are empty if the text is null or has no notice. Each row is scanned independently and in full. Matching
    ignores case, punctuation, comment markers and line breaks. ``cue_pattern`` is a lowercase regex that every
    template must match.
    """
    if missing_cues := [
        name for name, text in templates if not re.search(cue_pattern, text.lower())
    ]:
        raise ValueError(f"no cue occurs in the templates of {missing_cues}")
    scanner_cache: list[LicenseScanner] = []

    def scan_batch(texts: list[bytes]):
        if not scanner_cache:
            scanner_cache.append(LicenseScanner(templates, cue_pattern))
        cue_mask = pc.match_substring_regex(
            pa.array(texts, pa.binary()), cue_pattern, ignore_case=True
        ).to_pylist()
        notices = [
            scanner_cache[0].notices(text) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return [
            sorted({notice.license for notice in doc_notices})
            for doc_notices in notices
        ], notices

    return expand_struct(
        docs,
        text_udf(scan_batch, f"licenses ARRAY<STRING>, notices ARRAY<{NOTICE_SCHEMA}>")(
            "text"
        ),
    )


class LicenseScanner:
    """Per-task scanner that groups templates by length, since short notices are hard to detect in long blocks."""

    def __init__(self, templates: Sequence[LicenseTemplate], cue_pattern: str):
        by_context: dict[int, list[LicenseTemplate]] = {}
        for template in templates:
            # A context of over twice the template length leaves room for indentation and comment markers.
            by_context.setdefault(
                max(MIN_CONTEXT_BYTES, 2 ** (2 * len(template.text)).bit_length()), []
            ).append(template)
        self.sets = [
            _TemplateSet(group, cue_pattern, context_bytes)
            for context_bytes, group in by_context.items()
        ]

    def notices(self, text: bytes) -> list[Notice]:
        """Return the verified notices in a text, resolving overlaps in favor of the higher-scoring match."""
        lower_text = text.lower()
        matches = [
            match
            for template_set in self.sets
            for match in template_set.search(lower_text)
        ]
        covered = np.zeros(len(text) if matches else 0, bool)
        selected = []
        for _, notice in sorted(
            matches, key=lambda match: (-match[0], -match[1].saved_bytes)
        ):
            if not covered[notice.start : notice.end].any():
                covered[notice.start : notice.end] = True
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start)


class _TemplateSet:
    """Templates used as compression dictionaries for blocks that extend ``context_bytes`` around their cues."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cue_pattern: str, context_bytes: int
    ):
        self.licenses = [template.license for template in templates]
        self.wordings = [
            WORD.findall(template.text.lower().encode()) for template in templates
        ]
        self.cues = re.compile(cue_pattern.encode())
        self.reach = context_bytes
        texts = [b" ".join(words) for words in self.wordings]
        self.plain = _build_compressor(None)
        self.primed = [_build_compressor(text) for text in texts]
        exact_match_savings = np.array(
            [self.savings(text)[i] for i, text in enumerate(texts)]
        )
        self.needed_savings = MIN_SAVINGS_RATIO * exact_match_savings - ROUNDING_BYTES

    def savings(self, block: bytes) -> np.ndarray:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        padded = b" ".join([b"", block, FILLER])
        return len(self.plain.compress(padded)) - np.array(
            [len(compressor.compress(padded)) for compressor in self.primed]
        )

    def search(self, lower_text: bytes) -> Iterator[tuple[int, Notice]]:
        """Yield (score, notice) for each verified match. The score is matching words minus missing and added words."""
        for start, end in self._blocks(lower_text):
            yield from self._confirmed(lower_text, start, end)

    def _blocks(self, lower_text: bytes) -> Iterator[tuple[int, int]]:
        """Yield size-bounded byte ranges such that each cue's full context lies within at least one range."""
        position = 0
        while cue := self.cues.search(lower_text, position):
            position = cue.start() + self.reach
            *_, last_cue = [
                cue,
                *self.cues.finditer(lower_text, cue.end(), position + self.reach),
            ]
            yield max(0, cue.start() - self.reach), min(
                last_cue.start(), position
            ) + self.reach

    def _confirmed(
        self, lower_text: bytes, start: int, end: int
    ) -> Iterator[tuple[int, Notice]]:
        words = WORD.findall(lower_text, start, end)
        savings = self.savings(b" ".join(words))
        candidates = np.flatnonzero(savings >= self.needed_savings)
        vocabulary, spans = set(words), None
        for candidate in candidates[np.argsort(-savings[candidates], kind="stable")]:
            template_words = self.wordings[candidate]
            if (
                sum(word not in vocabulary for word in template_words)
                > len(template_words) // WORDS_PER_DIFFERENCE
            ):
                continue
            for first, last, missing, added in _find_occurrences(template_words, words):
                spans = spans or [
                    word.span() for word in WORD.finditer(lower_text, start, end)
                ]
                byte_range = spans[first][0], spans[last][1]
                notice = Notice(
                    self.licenses[candidate],
                    *byte_range,
                    int(savings[candidate]),
                    missing,
                    added,
                )
                yield len(template_words) - 2 * len(missing) - len(added), notice


def _build_compressor(template: bytes | None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=2**12, min_match=5
    )
    if template is None:
        return zstandard.ZstdCompressor(compression_params=params)
    # The last eight bytes of a dictionary aren't indexed, hence the padding.
    dictionary = zstandard.ZstdCompressionDict(
        b" " + template + b" " * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_occurrences(
    template_words: list[bytes], words: list[bytes]
) -> Iterator[tuple[int, int, list[bytes], list[bytes]]]:
    """Yield (first word index, last word index, missing words, added words) for each fuzzy match of the template."""
    max_diffs = len(template_words) // WORDS_PER_DIFFERENCE
    min_anchor_size = max(1, (len(template_words) - max_diffs) // (2 * max_diffs + 1))
    matcher = SequenceMatcher(None, words, template_words, autojunk=False)
    pending_ranges = [(0, len(words))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        anchor = matcher.find_longest_match(low, high)
        if anchor.size < min_anchor_size:
            continue
        offset = anchor.a - anchor.b
        search_range = max(low, offset - max_diffs), min(
            high, offset + len(template_words) + max_diffs
        )
        matches = _matching_blocks(
            matcher, anchor, *search_range, 0, len(template_words)
        )
        start = matches[0].a
        end = matches[-1].a + matches[-1].size
        missing = _unmatched_positions(
            0, len(template_words), [(match.b, match.size) for match in matches]
        )
        added = _unmatched_positions(
            start, end, [(match.a, match.size) for match in matches]
        )
        if max(len(missing), len(added)) <= max_diffs and not _changes_meaning(
            template_words, missing, words, added
        ):
            yield start, end - 1, [template_words[i] for i in missing], [
                words[i] for i in added
            ]
        else:
            start, end = anchor.a, anchor.a + anchor.size
        pending_ranges += [(low, start), (end, high)]


def _matching_blocks(
    matcher: SequenceMatcher, match: Match, alo: int, ahi: int, blo: int, bhi: int
) -> list[Match]:
    """Return ``match`` and the matches around it, within ``[alo, ahi)`` of the text and ``[blo, bhi)`` of the template."""
    if not match.size:
        return []
    before = (alo, match.a, blo, match.b)
    after = (match.a + match.size, ahi, match.b + match.size, bhi)
    left, right = (
        _matching_blocks(matcher, matcher.find_longest_match(*bounds), *bounds)
        for bounds in (before, after)
    )
    return [*left, match, *right]


def _unmatched_positions(
    start: int, stop: int, matches: list[tuple[int, int]]
) -> list[int]:
    matched_positions = {
        i
        for match_start, size in matches
        for i in range(match_start, match_start + size)
    }
    return [i for i in range(start, stop) if i not in matched_positions]


def _changes_meaning(
    template_words: list[bytes],
    missing: list[int],
    words: list[bytes],
    added: list[int],
) -> bool:
    """Return whether a significant word or version number differs. Differences in clause numbering are ignored."""

    def is_significant(tokens: list[bytes], index: int) -> bool:
        if not tokens[index].isdigit():
            return tokens[index].decode() in SIGNIFICANT_WORDS
        neighbours = tokens[max(0, index - 1) : index] + tokens[index + 1 : index + 2]
        return any(
            word.isdigit() or word in (b"version", b"v", b"clause")
            for word in neighbours
        )

    return any(is_significant(template_words, i) for i in missing) or any(
        is_significant(words, i) for i in added
    )
