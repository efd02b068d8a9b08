"""Tokenize HTML into block-level tags and text blocks, repairing invalid nesting."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements that start a text block. All other tags are treated as inline markup.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BREAK_TAGS = frozenset(["br", "hr"])

# Elements excluded from the page text. Raw text elements contain no tags and extend to their end tag.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
SKIPPED_TAGS = frozenset("svg template select button object video audio canvas".split())

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search.
TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(TABLE_SECTION_TAGS, (TABLE_SECTION_TAGS, {"table"})),
}

# Elements beyond this depth still separate text blocks but add no further nesting.
MAX_DEPTH = 60

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in RAW_TEXT_TAGS | SKIPPED_TAGS
}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
HIDDEN_LABEL = "!hidden"


class StartTag(NamedTuple):
    """A start tag, labeled with its name followed by the words in its class, id, role and itemprop attributes."""

    label: str


class TextBlock(NamedTuple):
    """A text block with entities decoded and whitespace collapsed, and the number of its characters inside links."""

    text: str
    link_chars: int


# None represents the end tag of the innermost open element.
Token = StartTag | TextBlock | None


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize a page, tolerating malformed markup. Every start tag gets a matching end token."""
    open_tags: list[str] = []
    overflow_counts: dict[str, int] = {}
    for item in _iter_tags_and_text(page):
        if isinstance(item, TextBlock):
            yield item
            continue
        is_end, name, attributes = item
        if is_end and overflow_counts.get(name):
            overflow_counts[name] -= 1
            continue
        for _ in range(
            _count_closed_by_end_tag(open_tags, name)
            if is_end
            else _count_closed_by_start_tag(open_tags, name)
        ):
            open_tags.pop()
            overflow_counts.clear()
            yield None
        if not is_end and len(open_tags) == MAX_DEPTH:
            overflow_counts[name] = overflow_counts.get(name, 0) + 1
        elif not is_end:
            open_tags.append(name)
            yield StartTag(_build_label(name, attributes) if attributes else name)
    yield from [None] * len(open_tags)


def _iter_tags_and_text(page: str) -> Iterator[TextBlock | tuple[str, str, str]]:
    """Yield block-level tags as (slash, name, attributes) tuples, and the text blocks between them."""
    fragments: list[str] = []
    position = 0
    link_chars = 0
    in_link = False
    unclosed_tags = set()
    while True:
        tag = MARKUP.search(page, position)
        if fragment := page[position : tag.start() if tag else None]:
            fragments.append(
                html.unescape(fragment)
                if len(fragment) < 4000
                else _unescape_long(fragment)
            )
            link_chars += in_link * len(fragments[-1])
        is_end, name, attributes = tag.groups("") if tag else ("", "br", "")
        name = name.lower()
        position = tag.end() if tag else None

        if name in BLOCK_TAGS or name in BREAK_TAGS:
            if fragments and (text := " ".join("".join(fragments).split())):
                yield TextBlock(text, min(link_chars, len(text)))
            if not tag:
                return
            # An unclosed link that already contains text is closed at the end of its block.
            fragments, link_chars, in_link = (
                [],
                0,
                in_link and not (is_end and link_chars),
            )
            if name in BLOCK_TAGS:
                yield is_end, name, attributes
        elif name == "a":
            in_link = not is_end and "href" in attributes.lower()
        elif (
            name in END_TAGS
            and not is_end
            and name not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_tag := END_TAGS[name].search(page, position):
                position = end_tag.end()
            elif name in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(name)


def _unescape_long(fragment: str) -> str:
    """Unescape HTML after truncating oversized numeric character references.

    Python rejects integer strings with thousands of digits, and no valid code point is that large.
    """
    return html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", fragment))


def _count_closed_by_end_tag(open_tags: list[str], name: str) -> int:
    """Count the open elements closed by an end tag. Return 0 if it has no matching start tag."""
    for count, open_tag in enumerate(reversed(open_tags), 1):
        if open_tag == name or (name in HEADING_TAGS and open_tag in HEADING_TAGS):
            return count
    return 0


def _count_closed_by_start_tag(open_tags: list[str], name: str) -> int:
    """Count the open elements implicitly closed by a start tag, e.g. a ``<p>`` closing the previous paragraph."""
    if name in IMPLIED_END_TAGS:
        closable_tags, scope_tags = IMPLIED_END_TAGS[name]
        for count, open_tag in enumerate(reversed(open_tags), 1):
            if open_tag in closable_tags:
                return count
            if open_tag in scope_tags:
                break
    return int(
        bool(open_tags) and (open_tags[-1] == "p" or open_tags[-1] in HEADING_TAGS)
    )


def _build_label(name: str, attributes: str) -> str:
    """Build a tag's label, omitting digits because they usually identify a template's instances, not its parts."""
    words = set()
    for key, *value_groups in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role", "itemprop"):
            words.update(part.lower() for part in NAME_PART.findall(value))
        elif key == "hidden" or (key == "style" and HIDING_STYLE.search(value)):
            words.add(HIDDEN_LABEL)
    return " ".join([name, *sorted(words)])
