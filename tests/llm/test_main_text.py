"""Wrapper inference and main text extraction. All pages here are made up for the tests."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm import queries
from hearthlake.llm.article_slots import extract_article_blocks
from hearthlake.llm.html_pages import PageParser
from hearthlake.llm.main_text import extract_main_text, infer_wrappers
from hearthlake.llm.wrappers import MAX_PARTS, Part, generalise, prune_wrapper
from tests.llm.support import generate_text
from tests.support import query_duckdb, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def build_wrapper(*pages):
    wrapper = reduce(generalise, (PageParser().read(page).expression for page in pages))
    return Part.from_lists(prune_wrapper(wrapper).as_lists())


def extract_page_blocks(page, wrapper=None):
    expression, blocks = PageParser().read(page)
    return extract_article_blocks(
        generalise(wrapper or build_wrapper(page), expression), blocks
    )


def test_mismatches_generalise_to_text_slots_optionals_and_repetitions():
    article_pages = ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"]
    assert (
        str(build_wrapper(*article_pages))
        == "<page><h1>#text</>(<h2>#text</>)?<p>#text</></>"
    )
    assert (
        str(build_wrapper("<div>a</div>", "<div>a</div><div>b</div>"))
        == "<page>(<div>#text</>)+</>"
    )
    list_pages = [f"<dl>{'<dt>term<dd>meaning' * count}</dl>" for count in (1, 3, 2, 1)]
    assert (
        str(build_wrapper(*list_pages)) == "<page><dl>(<dt>#text</><dd>#text</>)+</></>"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("plain  text", ["plain text"]),
        (
            "<p>a <b>b</b>c&nbsp;\n d<br>e<p>1 < 2 &amp;lt; &#x1F3E0; &copy",
            ["a bc d e", "1 < 2 &lt; 🏠 ©"],
        ),
        ("<div>one<br> <br>two<hr>three</div>", ["one", "two", "three"]),
        (
            "<P title='>'>a<SCRIPT>x='</p>'</SCRIPT>b<!-- <p>c --><style>p{}</style><button>d</button></P>",
            ["ab"],
        ),
        (
            "<title>t</title><nav>menu</nav><footer>legal</footer><script>never closed <p>a",
            [],
        ),
        (
            "<article><header><h1>a</h1><p>by me</header><p>b<p hidden>c<form>d</form><footer>e</footer>",
            ["a", "b"],
        ),
        (
            "<article><h2 id=comments>a</h2><ul><li>b<li>c</ul><table><td>d<td>e</table><pre>f\n g",
            [*"abcde", "f g"],
        ),
        (
            "<form><div class=menu>m</div><div class=has-sidebar><h1>a</h1><p>the story</form>",
            ["a", "the story"],
        ),
        (
            "<h1>a</h1><div class=lead>b</div><div class=x><p>cc</div><div class=y>d</div>",
            ["a", "b", "cc"],
        ),
        (
            "<p>a<section id=comments><article><p>a far longer remark</article></section>",
            ["a"],
        ),
        (
            "<p>a <span class=ad>buy <span>now</span>!</span><span class=comment>b</span>",
            ["a b"],
        ),
        (
            "<article><p>a<div><h3>2 Comments</h3><p>a far longer remark<p>another</div>",
            ["a"],
        ),
        (
            "<section><p>a</section><section><h2>b</h2><p>the story</section><div>c</div>",
            ["a", "b", "the story"],
        ),
        ("<header>site<article><p>the story</article>", ["the story"]),
        (
            "<article><p>a <a href=x>rather long link</a></article>",
            ["a rather long link"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>&#" + "9" * 5000 + ";&#0000000065;", ["\ufffdA"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_blocks_from_single_page(page, blocks):
    assert extract_page_blocks(page) == blocks


TOKENS = (
    "<div> </div> <p> </p> <li> <h1> </h1> <td> <a> <nav> <article> <br> < x".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TOKENS), max_size=40).map("y".join),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_assigns_every_block_exactly_once(pages):
    wrapper = build_wrapper(*pages)
    for page in pages:
        expression, blocks = PageParser().read(page)
        aligned = generalise(wrapper, expression)
        block_indices = [
            index
            for part in aligned.walk()
            if not part.children
            for index in part.blocks
        ]
        assert sorted(block_indices) == list(range(len(blocks)))
        assert set(extract_article_blocks(aligned, blocks)) <= set(blocks)


# Layouts with progressively fewer semantic hints in the markup. Each placeholder's content may be absent or repeated.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{body}</article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside><footer>{legal}</footer>""",
    "named": """<div id="top-menu">{menu}</div><div class="cookieNotice">{legal}</div><div class="wrap">
        <h1>{title}</h1><div class="entry-content">{body}<div class="ad-slot">{teaser}</div></div>
        <div class="comment-list">{comments}</div></div><div class="sidebar"><p>{teaser}</p></div>""",
    "opaque": """<div class="q">{menu}</div>{advert}<div class="r"><div class="s"><h1>{title}</h1>{body}<p>{legal}</p>
        <div class="t">{comments}</div></div><div class="u"><h3>More</h3><p>{teaser}</p></div></div>""",
    "anonymous": """<div><h1>Site</h1>{menu}</div>{advert}<div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{legal} {legal} {legal} {legal} {legal} {legal}</p></div>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2"><p>{teaser}</p></div>
        <div class="c3"><h1>{title}</h1>{body}</div><div class="c4"><p>{teaser}</p></div>
        <div class="c5"><ul>{remarks}</ul></div>""",
    "table": """<table><tr><td>{menu}</td><td><h2>{title}</h2>{body}</td><td>{teaser}</td></tr>
        <tr><td>{legal}</td></tr></table>""",
}


def generate_site(rng, layout, num_pages):
    """Generate (page HTML, expected article blocks) pairs that share one layout."""
    legal_notice, site = generate_text(rng, 40), []
    for _ in range(num_pages):
        tags = [
            "p",
            *rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(0, 7)),
            "p",
        ]
        title, texts = generate_text(rng, 5), [
            generate_text(rng, 4 if tag == "h2" else rng.randint(3, 80)) for tag in tags
        ]
        comment_template = '<div class="v"><div class="w">{}</div><p>{}</p></div>'
        page = layout.format(
            title=title,
            body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts)),
            menu="<ul>"
            + "".join(
                f"<li><a href='/'>{generate_text(rng, 1)}</a>"
                for _ in range(rng.randint(2, 9))
            )
            + "</ul>",
            comments="".join(
                comment_template.format(generate_text(rng, 1), generate_text(rng, 60))
                for _ in range(rng.randint(0, 9))
            ),
            remarks="".join(
                f"<li><b>{generate_text(rng, 1)}</b> {generate_text(rng, 60)}"
                for _ in range(rng.randint(2, 6))
            ),
            advert=f"<div>{generate_text(rng, 15)}</div>" * rng.randint(0, 1),
            teaser=generate_text(rng, 25),
            legal=legal_notice,
        )
        site.append((page, [title, *texts]))
    return site


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("size", [4, 60])
def test_wrapper_extracts_article_blocks(rng, layout, size):
    site = generate_site(rng, LAYOUTS[layout], size)
    wrapper = build_wrapper(*(page for page, _ in site))
    for page, blocks in site:
        assert extract_page_blocks(page, wrapper) == blocks


def test_wrapper_handles_multiple_layouts_per_host(rng):
    site = [
        page
        for name in ("semantic", "named", "opaque", "table")
        for page in generate_site(rng, LAYOUTS[name], 8)
    ]
    rng.shuffle(site)
    wrapper = build_wrapper(*(page for page, _ in site))
    assert [extract_page_blocks(page, wrapper) for page, _ in site] == [
        blocks for _, blocks in site
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    duplicate_pages = [
        f"<div class=ad>{n}</div><h1>Title</h1><p>The same story<p>The end"
        for n in range(9)
    ]
    retitled_pages = [f"<h1>{n}</h1><p>The same story" for n in range(9)]
    assert extract_page_blocks(duplicate_pages[0], build_wrapper(*duplicate_pages)) == [
        "Title",
        "The same story",
        "The end",
    ]
    assert extract_page_blocks(retitled_pages[0], build_wrapper(*retitled_pages)) == [
        "0",
        "The same story",
    ]


@pytest.mark.parametrize("place", range(7))
def test_removes_boilerplate_notices_at_any_position(rng, place):
    articles = [[generate_text(rng, 30) for _ in range(6)] for _ in range(4)]
    notices = ["Support our work", "All rights reserved", "Prices may change"]
    pages = [
        "<article><p>" + "<p>".join([*texts[:place], *notices, *texts[place:]])
        for texts in articles
    ]
    wrapper = build_wrapper(*pages)
    assert [extract_page_blocks(page, wrapper) for page in pages] == articles


@pytest.mark.parametrize("depth", [0, 62, 63, 64, 100, 5000])
@pytest.mark.parametrize(
    "page",
    [
        "<nav>menu</nav><h1>a</h1><p>the story</p><div class=comment><p>remark</div><footer>legal</footer>",
        "<form><nav>menu</nav><div><h1>a</h1><p>the story</div></form>",
        "<h1>a</h1><p>the story</p><footer>" + "<div>legal" * 500,
        "<h1>a</h1><p>the story</p>" + "<div class=comment><p>remark" * 500,
        "<article><h1>a</h1><p>the story<div><h3>Comments</h3>"
        + "<div><p>remark" * 500,
    ],
    ids=["siblings", "frame", "deep footer", "nested comments", "comments by heading"],
)
def test_removes_boilerplate_inside_unclosed_elements(depth, page):
    assert extract_page_blocks("<div>" * depth + page) == ["a", "the story"]


def test_serialized_wrapper_retains_boilerplate_but_not_article_text(frame):
    pages = [f"<article><p>a{n}<p>b{n}<p>ad<p>c{n}<p>d{n}" for n in range(4)]
    pages.append("<main>" + "".join(f"<p>line {n}" for n in range(2000)))
    pages_df = frame(
        ((n, "http://site.example", page) for n, page in enumerate(pages)), PAGE_SCHEMA
    )
    wrappers_df = infer_wrappers(pages_df)
    assert len(wrappers_df.first()["wrapper"]) < 1000
    assert min(collect_tuples(extract_main_text(pages_df, wrappers_df)))[2].split() == [
        "a0",
        "b0",
        "c0",
        "d0",
    ]


def test_page_exceeding_wrapper_size_limit_retains_all_blocks(rng):
    tags = rng.choices(["p", "h2", "h3", "pre", "blockquote"], k=10 * MAX_PARTS)
    page = "<article>" + "".join(
        f"<{tag}>{index}</{tag}>" for index, tag in enumerate(tags)
    )
    wrapper = build_wrapper(page, "<article><h2>a</h2><p>b")
    assert sum(1 for _ in wrapper.walk()) <= MAX_PARTS
    assert extract_page_blocks(page, wrapper) == [
        str(index) for index in range(len(tags))
    ]


def test_extracts_main_text_from_edge_case_rows(frame, rng):
    site = generate_site(rng, LAYOUTS["opaque"], 12)
    format_url = "https://me@Site.Example:80{}/page".format
    cases = [
        ((n, format_url(n), page), "\n\n".join(blocks))
        for n, (page, blocks) in enumerate(site)
    ]
    cases += [
        cases[0],
        ((20, "http://site.example", None), ""),
        ((21, "http://other.example", ""), ""),
    ]
    cases += [
        ((22, None, "<p>a"), "a"),
        ((None, "no url", "<p>b" * 50_000), "\n\n".join("b" * 50_000)),
    ]
    actual = collect_tuples(
        extract_main_text(frame((row for row, _ in cases), PAGE_SCHEMA))
    )
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], text) for row, text in cases), key=str
    )
    assert extract_main_text(frame([], PAGE_SCHEMA)).isEmpty()


def test_wrapper_inference_is_independent_of_partitioning(frame, rng):
    site = generate_site(rng, LAYOUTS["anonymous"], 60)
    pages_df = frame(
        ((n, "http://site.example", page) for n, (page, _) in enumerate(site * 2)),
        PAGE_SCHEMA,
    )
    assert collect_tuples(infer_wrappers(pages_df.coalesce(1))) == collect_tuples(
        infer_wrappers(pages_df.repartition(5, "page_id"))
    )


def test_main_text_of_crawled_pages_matches_article_elements(spark, data_dir):
    def extract_article_text(markup):
        parts = re.split(
            "<p>|</p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = query_duckdb(data_dir, "FROM pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(collect_tuples(queries.html_main_text(spark, data_dir))) == sorted(
        expected
    )
