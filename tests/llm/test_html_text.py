"""Tests that inferred wrappers generalize across a site's pages and extract articles without boilerplate."""

import html
import re
from functools import reduce
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import html_text, wrappers
from reelmill.llm.html_text import extract_main_text, infer_wrappers, main_text
from reelmill.llm.html_tokens import tokenize
from reelmill.llm.tables import SCHEMAS
from reelmill.llm.wrappers import TEMPLATE_PAGES, align, from_json, parse_page, to_json
from tests.llm.corpus import generate_text, table_rows, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

# One layout uses semantic markup. The others give no hints, so content must be identified by comparing pages.
LAYOUTS = {
    "named": "<header><h1>Site</h1></header><nav>{links}</nav><div class='cookie-notice'>{fixed}</div><main><article>"
    "<header><h1>{title}</h1></header>{body}<div class=ad>{other}</div><footer>{other}</footer></article>"
    "<section id=comments>{comments}</section></main><aside>{fixed}</aside><form><p>{other}</p></form>",
    "opaque": "<div class=q>{links}</div><div class=w><div class=e><h1>{title}</h1>{body}<div class=z>{fixed}</div>"
    "</div><div class=r>{comments}</div></div><div class=t><p>{fixed} {fixed} {fixed} {fixed}</p></div>",
    "split": "<div class=has-sidebar><div class=k><h1>{title}</h1><div class=j>{body}</div><div class=l>{links}</div>"
    "</div><div class=sidebar>{other}</div></div>",
    "table": "<table><tr><td class=a>{links}<td class=b><h1>{title}</h1>{body}<td class=c>{fixed}</table>{other}",
}
MARKUP_FRAGMENTS = '<p> </p> <div> </div> <ul> <li> <h2> <h1> <br> <a <!-- --> <script> <svg> <td> </ > " = text &amp; &#'.split()


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [
        ("h2" if i % 3 == 2 else "p", generate_text(100 * page_id + i, 60))
        for i in range(2 + page_id % 6)
    ]
    comment_template = "<div class=u><div class=i>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        title=generate_text(page_id, 5),
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        links="<ul>"
        + "".join(
            f"<li><a href='/{i}'>{generate_text(page_id + i, 4)}</a>" for i in range(9)
        )
        + "</ul>",
        comments="".join(
            comment_template.format(
                generate_text(i + page_id, 2), generate_text(7 * page_id + i, 40)
            )
            for i in range(page_id % 4)
        ),
        fixed=generate_text(-1000, 40),
        other=generate_text(9000 + page_id, 12),
    )
    return f"<html><head><title>{page_id}</title></head><body>{page}", "\n".join(
        [generate_text(page_id, 5), *[text for _, text in blocks]]
    )


def make_irregular_blocks(
    page_id: int, block_count: int
) -> tuple[list[str], list[str]]:
    """Return HTML paragraphs with unique class attributes, along with their text."""
    texts = [generate_text(10_000 * page_id + i, 12) for i in range(block_count)]
    return [f"<p class='{text}'>{text}</p>" for text in texts], texts


def infer_wrapper(*pages: str):
    return reduce(
        align, [parse_page(tokenize(page), numbered=False)[0] for page in pages]
    )


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = infer_wrapper(
        "<h1>Books</h1><ul><li>A</ul>", "<h1>Books</h1><p>New!</p><ul><li>B<li>C</ul>"
    )
    assert (
        wrapper.expression()
        == "<h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul>"
    )
    assert [slot.fixed_text is None for slot in wrapper.walk() if slot.texts] == [
        False,
        False,
        True,
    ]
    assert from_json(to_json(wrapper)).expression() == wrapper.expression()
    nested_wrapper = infer_wrapper(
        "<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dd>e<dt>f<dd>g</dl>"
    )
    assert nested_wrapper.expression() == "<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_alignment_assigns_each_block_to_exactly_one_slot(pages):
    page_pattern, blocks = parse_page(tokenize(pages[0]))
    aligned = align(infer_wrapper(*pages[1:]), page_pattern)
    assert sorted(block for slot in aligned.walk() for block in slot.blocks) == list(
        range(len(blocks))
    )
    assert set(main_text(pages[0], infer_wrapper(*pages)).splitlines()) <= set(blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p>a &amp;amp;\n\t<b>b</b>old &lt;p&gt; &#233;<br>next<p> </p>end",
            "a &amp; bold <p> é\nnext\nend",
        ),
        (
            '<script>t="</p>"</script><!-- <p>no --><P title="a>b">1 < 2<STYLE>p{}</STYLE></p>',
            "1 < 2",
        ),
        (
            "<article><p>shown<p hidden>no<div style='display: none'>no</div><button>no</button>",
            "shown",
        ),
        (
            "<nav>Menu</nav><div>Buy this</div><article></article><footer>Legal</footer>",
            "",
        ),
        ("<nav>Menu</nav><footer>Legal</footer>", ""),
        (
            "<article><p>same<p>same<p>same<p>same<p>same<p>same",
            "\n".join(["same"] * 6),
        ),
        ("just text", "just text"),
        pytest.param(
            "<article>" + "<div>deep" * 3000, "\n".join(["deep"] * 3000), id="deep"
        ),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="long reference"),
    ],
)
def test_extracts_text_without_a_wrapper(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BROADCAST_BYTES": 0, "GROUPS_PER_HOST": 2, "WRAPPERS_PER_BATCH": 2}],
)
def test_extracts_articles_for_all_site_layouts(
    spark, like_a_cluster, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(html_text, name, value)
    samples = [
        (f"https://{layout}.example/{i}", *make_site_page(layout, i))
        for layout in LAYOUTS
        for i in range(1, 25)
    ]
    pages_df = create_df(
        spark, [(0, url, page) for url, page, _ in samples], SCHEMAS["pages"]
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("url", "text"),
        [(url, text) for url, _, text in samples],
    )
    assert collect_sorted_rows(infer_wrappers(pages_df)) == collect_sorted_rows(
        infer_wrappers(pages_df.repartition(5))
    )


@pytest.mark.parametrize(
    "page_count, block_count", [(80, 12), (6, 600)], ids=["many layouts", "large pages"]
)
def test_wrapper_inference_uses_every_page_of_a_heterogeneous_host(
    spark, page_count, block_count
):
    rows, expected = [], []
    for page_id in range(page_count):
        blocks, texts = make_irregular_blocks(page_id, block_count)
        # The notice is on exactly TEMPLATE_PAGES pages, so it is only removed as boilerplate if all are counted.
        notice = f"<div>{generate_text(-777, 20)}</div>" * (page_id < TEMPLATE_PAGES)
        rows.append(
            (
                page_id,
                f"https://varied.example/{page_id}",
                f"<article>{notice}{''.join(blocks)}</article>",
            )
        )
        expected.append((page_id, "\n".join(texts)))
    pages_df = create_df(spark, rows, SCHEMAS["pages"])
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)
    patterns = list(from_json(infer_wrappers(pages_df).first().wrapper).walk())
    assert (
        len(patterns) > 1_000
        and sum(slot.texts for slot in patterns)
        == page_count * block_count + TEMPLATE_PAGES
    )


@pytest.mark.parametrize("with_lookalikes", [False, True])
def test_removes_shared_boilerplate_from_short_and_long_pages(with_lookalikes):
    pages, articles = [], []
    for page_id, block_count in enumerate([4, 4, 4, 4, 4, 300, 1500, 700]):
        blocks, texts = make_irregular_blocks(page_id, block_count)
        if with_lookalikes:
            blocks[::4] = [f"<div>{text}</div>" for text in texts[::4]]
        blocks.insert(block_count // 8 * 4 + 2, f"<div>{generate_text(-777, 20)}</div>")
        pages.append(f"<article>{''.join(blocks)}</article>")
        articles.append(texts)
    wrapper = infer_wrapper(*pages)
    assert [main_text(page, wrapper).splitlines() for page in pages] == articles


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.sampled_from([None, *"abcd"]), max_size=40)] * 2)
def test_longest_common_subsequence_matches_reference(first, second):
    lengths = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for (i, left), (j, right) in product(enumerate(first), enumerate(second)):
        match_length = lengths[i][j] + (left is not None and left == right)
        lengths[i + 1][j + 1] = max(match_length, lengths[i][j + 1], lengths[i + 1][j])
    pairs = wrappers._longest_common_subsequence(first, second)
    assert len(pairs) == lengths[-1][-1] and all(
        first[left] == second[right] for left, right in pairs
    )
    assert all(
        previous[0] < current[0] and previous[1] < current[1]
        for previous, current in pairwise(pairs)
    )


def test_article_element_in_another_layout_does_not_suppress_text():
    samples = [
        make_site_page(layout, i) for layout in ("named", "split") for i in range(1, 9)
    ]
    wrapper = infer_wrapper(*[page for page, _ in samples])
    assert [main_text(page, wrapper) for page, _ in samples] == [
        text for _, text in samples
    ]


def test_recrawled_article_is_not_treated_as_boilerplate():
    page, text = make_site_page("named", 3)
    crawls = [
        page.replace(generate_text(9003, 12), generate_text(seed, 12))
        for seed in range(9)
    ]
    assert main_text(page, infer_wrapper(*crawls)) == text


def test_extracted_corpus_text_matches_article_elements(spark, large_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                [
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ],
            )
        )

    rows = table_rows(large_dir, "pages", "page_id", "url", "html")
    extracted_df = extract_main_text(create_df(spark, rows, SCHEMAS["pages"]))
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(page_id, extract_article_text(page)) for page_id, _, page in rows],
    )


def test_edge_case_rows_and_empty_table(spark):
    page, text = make_site_page("named", 3)
    lines = [generate_text(seed, 9) for seed in range(3000)]
    irregular_page = "<article>" + "".join(
        f"<p class='{line}'>{line}" for line in lines
    )
    rows = [
        (None, None, None),
        (1, None, ""),
        (2, "::", irregular_page),
        *[(3, "http://copies.example", page)] * 8,
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(create_df(spark, rows, SCHEMAS["pages"]), "text")
    )
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(None, ""), (1, ""), (2, "\n".join(lines)), *[(3, text)] * 8],
    )
    assert extract_main_text(create_df(spark, [], SCHEMAS["pages"])).collect() == []
