"""Tests for template inference and main text extraction. All pages are synthetic."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwave.llm.articles import PageLayout, Template
from cellwave.llm.queries import main_texts
from cellwave.llm.rows import read_table
from cellwave.llm.templates import infer_templates, extract_main_text
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns

BODY = generate_text("body", 40)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def make_non_semantic_page(at):
    """Return the HTML and expected article text for a page without semantic markup."""
    n_paragraphs, n_words = (1, 8) if at == 0 else (2 + at % 3, 60)
    blocks = [generate_text(f"{at} {n}", n_words) for n in range(n_paragraphs)]
    blocks += ["A line that many articles have."] * (at % 2)
    comments = "".join(
        f"<div><p>{generate_text(f'remark {at} {n}', 45)}</p></div>"
        for n in range(at < 3)
    )
    source = (
        f"<div>{MENU}</div><div><p>{generate_text('about us', 300)}</p></div>"
        f"<div>{''.join(f'<p>{block}</p>' for block in blocks)}<p>Tell your friends!</p>"
        f"<div>Support our work</div></div><div>{comments}</div><div>{generate_text(f'ad {at}', 9)}</div>"
    )
    return source, "\n\n".join(blocks)


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    result = collect_by_id(main_texts(spark, larger_sample_dir))
    for page_id, url, source in read_table(spark, larger_sample_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in fragments))
        )
        assert result[page_id] == (page_id, url, text, len(text))


def test_inferred_template_locates_articles_without_semantic_markup(spark, as_if_large):
    sources, articles = zip(*map(make_non_semantic_page, range(60)))
    rows = [
        (i, f"https://Site.example:80/{i}", source) for i, source in enumerate(sources)
    ]
    result = collect_by_id(extract_main_text(create_pages_df(spark, rows)))
    assert tuple(result[i].text for i in range(60)) == articles
    assert PageLayout(sources[5]).article(Template()) == [
        generate_text("about us", 300)
    ]


def make_styled_page(seed, markup_style, paragraph_format, comments_inside):
    """Return the HTML and expected article text for a page with boilerplate in the given style."""
    rng = random.Random(seed)
    tags = {"header": "header", "menu": "nav", "story": "article", "sidebar": "aside"}

    def wrap(name, content):
        if markup_style == "tags" and (tag := tags.get(name)):
            return f"<{tag}>{content}</{tag}>"
        attributes = {"neutral": f" class={name[::-1]}x", "none": ""}.get(
            markup_style, f" class={name}"
        )
        return f"<div{attributes}>{content}</div>"

    def make_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    blocks = [make_text(3, 9), *(make_text(20, 120) for _ in range(rng.randint(2, 7)))]
    body = [paragraph_format.format(block) for block in blocks[1:]]
    body.insert(1, wrap("advert", f"<p>{generate_text(rng.randrange(3), 12)}</p>"))
    replies = (
        f"<h4>{make_text(1, 2)}</h4><p>{make_text(5, 150)}</p>"
        for _ in range(rng.randint(0, 6))
    )
    comments = wrap(
        "comments", "<h3>Comments</h3>" + "".join(wrap("reply", r) for r in replies)
    )
    article = wrap(
        "story", f"<h1>{blocks[0]}</h1>{''.join(body)}{comments * comments_inside}"
    )
    teasers = "".join(
        f"<h3><a href=/x>{make_text(3, 6)}</a></h3><p>{make_text(10, 40)}"
        for _ in range(3)
    )
    page = (
        wrap("notice", f"<p>{generate_text('cookies', 40)}</p><button>OK</button>")
        + wrap("header", f"<p>{make_text(4, 8)}</p>{wrap('menu', MENU)}")
        + wrap(
            "page",
            article + comments * (not comments_inside) + wrap("sidebar", teasers),
        )
        + wrap(
            "footer", f"<form><p>{make_text(5, 9)}</p></form><p>{make_text(10, 30)}</p>"
        )
    )
    return page, "\n\n".join(blocks)


def test_extracts_articles_for_all_markup_styles(spark):
    paragraph_formats = (
        "<p>{}</p>",
        "<div>{}</div>",
        "<div class=text>{}</div>",
        "{}<br> <br>",
    )
    styles = list(
        product(
            ("tags", "classes", "neutral", "none"), paragraph_formats, (False, True)
        )
    )
    cases = [
        make_styled_page(i, *styles[i % len(styles)]) for i in range(25 * len(styles))
    ]
    rows = [
        (i, f"//{i % len(styles)}.example", page) for i, (page, _) in enumerate(cases)
    ]
    result = extract_main_text(create_pages_df(spark, rows)).collect()
    failed_styles = [
        row.page_id % len(styles) for row in result if row.text != cases[row.page_id][1]
    ]
    assert not {styles[style]: failed_styles.count(style) for style in failed_styles}


def test_template_classes_nest_optional_elements_and_exclude_reordered_elements(spark):
    def make_page(page_id):
        optional = "<section><h2>Offer</h2></section>" * (page_id % 2)
        reordered = ["<pre>left</pre>", "<address>right</address>"][
            :: 1 if page_id % 2 else -1
        ]
        return f"<div><p>{generate_text(page_id, 30)}</p>{optional}{''.join(reordered) * (page_id < 6)}</div>"

    rows = [(page_id, "//site.example", make_page(page_id)) for page_id in range(10)]
    classes = {}
    for row in infer_templates(create_pages_df(spark, rows)).collect():
        classes.setdefault((row.outer_class_id, row.class_id), []).append(row.kind)
    (_, root_id), (parent_id, optional_id) = sorted(
        classes, key=lambda ids: ids[0] is not None
    )
    assert sorted(classes[None, root_id]) == ["container", "container", "prose"]
    assert parent_id == root_id and sorted(classes[root_id, optional_id]) == [
        "container",
        "heading",
        "text",
    ]


def test_handles_edge_case_rows_and_hosts_with_near_duplicate_pages(spark):
    long_text = generate_text(0, 100_000)
    edge_cases = [
        (0, None, None),
        (1, "", ""),
        (None, "no url", f"<p>{long_text}"),
        *[(2, "//a", "x")] * 4,
    ]
    near_duplicates = [
        (
            i,
            "http://copies.example",
            f"<nav>{i}</nav><div><p>{BODY}</p><p>Seen {i}</p></div>",
        )
        for i in range(10, 30)
    ]
    result = extract_main_text(
        with_clashing_columns(create_pages_df(spark, edge_cases + near_duplicates))
    ).collect()
    expected = {i: f"{BODY}\n\nSeen {i}" for i in range(10, 30)}
    expected |= {0: "", 1: "", None: long_text, 2: "x"}
    assert {row.page_id: row.text for row in result} == expected
    assert len(result) == len(edge_cases + near_duplicates)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>a &amp;lt; &#x1F600;&nbsp;\n <b>b</b>c<br>1 < 2", ["a &lt; 😀 bc 1 < 2"]),
        (
            "<P title='>'>a<script>'</p>'</script><!-- <p>x -->b<hr>c<ul><li>d<li>e",
            ["ab", *"cde"],
        ),
        (f"<nav>{MENU}</nav><footer>{BODY}</footer><form><p>Sign up</form>", []),
        (
            f"<form><h1>Title</h1><p>{BODY}</p><button>Send</button></form>",
            ["Title", BODY],
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><section>"
            f"<p>{BODY}</section><aside>See also</aside><section><p>More</section>"
            f"<div id=comments><article><p>{BODY} {BODY}</article></div></article>",
            ["Title", BODY, "More"],
        ),
        (
            f"<div class='page has-sidebar'><div class=cookieBanner>We use cookies</div>{MENU}"
            f"<div class=a><h1>Title</h1><div class=b><p>{BODY}</div><div class=c>Buy now</div>"
            f"<div class=b><p>More<p hidden>Secret</div></div></div>",
            ["Title", BODY, "More"],
        ),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, ["deep �"]),
    ],
    ids=[
        "references",
        "markup",
        "no article",
        "in a form",
        "sections",
        "classes",
        "deep",
    ],
)
def test_extracts_article_with_empty_template(source, expected):
    assert PageLayout(source).article(Template()) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > / p div h1 a svg li td <p> </p> <div> <h1> = ' &".split())
    )
)
def test_parses_arbitrary_markup(fragments):
    layout = PageLayout("".join(fragments))
    assert layout.tokens() and all(layout.article(Template()))
