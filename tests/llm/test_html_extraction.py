import html
import random
import re
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jobs
from leadsieve.llm.html_extraction import extract_main_text, main_text
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

# The pages in this file are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, covered the lower meadows, and reached the mill before anyone had woken."
SECOND_PARAGRAPH = "By noon, the miller had moved his flour, his tools, and two offended hens into the loft."
UNRELATED_TEXT = (
    "Unrelated words, with commas, many commas, that go on, and on, for longer than the article itself does. "
    * 4
)
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOTH = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long headline, that you may like</a>" * 6
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        STORY,
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main>{STORY}</main><footer><p>{UNRELATED_TEXT}</p></footer>",
        f"<div class=x1>{LINK_LIST_HTML}</div><div class=x2>{STORY}</div><div class=x3>All rights reserved.</div>",
        f"<div>{STORY}</div><div id='reader-comments'><article><p>{UNRELATED_TEXT}</p></article></div>",
        f"<div class='cookieNotice'><p>{UNRELATED_TEXT}</div><div>{STORY}</div><aside><p>{UNRELATED_TEXT}</aside>",
        f"<article><p>{FIRST_PARAGRAPH}<div class=ad>Buy now</div>{LINK_LIST_HTML}<p>{SECOND_PARAGRAPH}<form><p>Sign up<input></form></article>",
        f"<article>{STORY}<p hidden>no</p><p style='display: none'>no<b>pe</b></p></article><div><p>Short note.</div>",
        f"<form><div class='page has-sidebar'><div id=content>{STORY}</div><div class=sidebar>Hi</div></div></form>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<div><div class=a><p>{FIRST_PARAGRAPH}</div><div class=b>{LINK_LIST_HTML}</div><div class=a><p>{SECOND_PARAGRAPH}</div></div>",
        f"<div><p>{FIRST_PARAGRAPH}</p><div><p>{SECOND_PARAGRAPH}</p></div>{LINK_LIST_HTML}</div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><blockquote><p>{SECOND_PARAGRAPH}</blockquote></section></article>",
        f"<div class='post has-comments'><h1></h1>{STORY}<div class=comments><p class=text>{UNRELATED_TEXT}</div></div>",
        f"<div class=c3ad7f>{STORY}</div><div class=c4>{'<div class=c5><p>Well said, and true, I think.</div>' * 4}",
        f"<div><h1>Site</h1><p>News of the valley</p></div><div>{STORY}</div>",
        f"<article>{STORY}<section><h2>3 Comments</h2><div><p>{UNRELATED_TEXT}</div></section></article>",
        f"<article>{STORY}<div><h3>Leave a reply</h3></div><div><p>{UNRELATED_TEXT}</div><p>{UNRELATED_TEXT}</article>",
        f"<article>{STORY}<section id=related><h2>More</h2>{LINK_LIST_HTML}</section><div class=share-it>Share</div></article>",
        f"<article>{STORY}<section class=related><div><p>{UNRELATED_TEXT}</div></section><section class=notice><p>{FIRST_PARAGRAPH}",
        f"<main><div>{STORY}</div><section class=responses><h2>Your views</h2><p>{UNRELATED_TEXT}</section></main>",
        f"<p>News of the valley, and of the hills</p><article class='post sponsored'>{STORY}</article>",
        f"<div class=cookie-law><p>{UNRELATED_TEXT}</div><div>{STORY}</div>",
        f"<title>a<p>b</title><SCRIPT>x = '</p><p>no, no'</SCRIPT ><style>p{{}}</style><!-- <p>no -->{STORY}<script>y",
        f"<p title='a > b' data-x=\"<p>\"><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></div><a href='unfinished",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_content():
    page = f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<p>Of.<p>Of.<p><a href=x>A link</a>
        <ul><li>one<li>two <a href=y>too</a> far</ul><pre>a\n  b</pre><table><tr><td>1<td>2</table>tail</article>"""
    assert (
        main_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nOf.\nOf.\nA link\none\ntwo too far\na b\n1\n2\ntail"
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            f"<section id=side-effects><p>{FIRST_PARAGRAPH}</section><section id=related-work><p>{SECOND_PARAGRAPH}</section>",
            BOTH,
        ),
        (
            f"<section id=discussion><h2>Discussion</h2>{STORY}</section>",
            f"Discussion\n{BOTH}",
        ),
        (f"<div class=social-history>{STORY}</div>", BOTH),
        (f"<section class=social>{STORY * 2}</section>", f"{BOTH}\n{BOTH}"),
        (
            f"<div class=section id=widgets><h2>Widgets</h2><p>{SECOND_PARAGRAPH}</div>",
            f"Widgets\n{SECOND_PARAGRAPH}",
        ),
        (
            "<section id=head-injuries><p id=ad-hoc>None, <em class=side>so far</em>.</section>",
            "None, so far.",
        ),
        (
            "<table><tr class=header><th>Mill<tr><td class=comment>wet<td class=share>5%</table>",
            "Mill\nwet\n5%",
        ),
        ("<header><h2>Later</h2></header><div class=share-it>Share</div>", "Later"),
        (
            "<h2 id=social-history>Then</h2><h2><span id=Ads>Ads</span></h2>",
            "Then\nAds",
        ),
        (
            "<h2>Comments</h2><pre><code>x <span class=hljs-comment># one</span></code></pre>",
            "Comments\nx # one",
        ),
        (
            "<h2>2 comments</h2><p>First!<h2>Aftermath</h2><p>All dried.",
            "Aftermath\nAll dried.",
        ),
    ],
)
def test_boilerplate_keyword_alone_does_not_remove_article_content(part, text):
    assert (
        main_text(f"<article><p>{FIRST_PARAGRAPH}</p>{part}</article>")
        == f"{FIRST_PARAGRAPH}\n{text}"
    )


def test_category_class_does_not_mark_article_as_boilerplate():
    page = f"<p>News of the valley</p><article class='post category-social'><h2>Flood</h2>{STORY}</article>"
    assert main_text(page) == f"Flood\n{BOTH}"


def random_html_element(rng, depth):
    if depth and rng.random() < 0.7:
        inner_html = "".join(
            random_html_element(rng, depth - 1) for _ in range(rng.randint(2, 4))
        )
        return f'<div id="k{rng.getrandbits(40)}">{inner_html}</div>'
    text = "x" * rng.randint(5, 400) + "," * rng.randint(0, 6)
    return f'<p><a href="/">{text}</a></p>' if rng.random() < 0.25 else f"<p>{text}</p>"


def reference_tree_scoring(page):
    def get_texts(node):
        return list(node.itertext())

    def link_density(node):
        return sum(len(link.text) for link in node.iter("a")) / len(
            "".join(get_texts(node))
        )

    def score_node(node, level_weights=(1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)):
        weighted_texts = (
            (weight, get_texts(p)[0])
            for level, weight in enumerate(level_weights)
            for p in node.findall("div/" * level + "p")
        )
        content_score = sum(
            weight * (min(len(t) / 25, 1) + t.count(",") + min(len(t) / 100, 3))
            for weight, t in weighted_texts
        )
        return content_score * (1 - link_density(node))

    def extract_content(node):
        children = (
            child for child in node if child.tag == "p" or link_density(child) <= 0.5
        )
        return (
            get_texts(node)
            if node.tag == "p"
            else [text for child in children for text in extract_content(child)]
        )

    root = ElementTree.fromstring(f"<div>{page}</div>")
    top_candidate = max(root.iter("div"), key=score_node)
    siblings = next(
        (list(node) for node in root.iter() if top_candidate in list(node)),
        [top_candidate],
    )
    min_score = max(10, score_node(top_candidate) / 5)
    selected = (
        node
        for node in siblings
        if node is top_candidate
        or score_node(node, [1]) >= min_score
        or node.tag == "p"
        and link_density(node) < 0.5
    )
    return "\n".join(text for node in selected for text in extract_content(node))


def test_matches_reference_scorer_without_class_or_id_hints():
    rng = random.Random(1)
    for page in (
        random_html_element(rng, 4) + random_html_element(rng, 3) for _ in range(200)
    ):
        assert main_text(page) == reference_tree_scoring(page)


def test_score_tie_selects_first_article():
    assert (
        main_text(
            "<div><article><p>One</article>a</div><div><article><p>Two</article>b</div>"
        )
        == "One"
    )


def test_keeps_only_headline_from_article_header_and_drops_page_header():
    header = "<header><h1>Flood</h1><p>By our reporter</header>"
    assert (
        main_text(f"<div class=post>{header}<div class=post-body>{STORY}</div></div>")
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        main_text(
            f"{header}<nav>{LINK_LIST_HTML}</nav><div class=cookies><p>{UNRELATED_TEXT}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "body",
    [
        f"<div class=k7>{STORY}</div>",
        f"<div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div>",
        f"<div class=k7><p>{FIRST_PARAGRAPH}</div><div class=k8><a href=x>Buy now</a></div><div class=k9><p>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_headline_identifies_article_container_without_class_or_id_hints(body):
    comments_html = (
        "<h3>Your views</h3>"
        + "<div class=k3><a href=u>Ann</a><p>Well said, and true, I think.</div>" * 3
    )
    page = f"<div><div class=k1><h1>Flood</h1>{body}</div><div class=k2>{comments_html}</div>{LINK_LIST_HTML}</div><p>Imprint"
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_includes_high_scoring_sibling_of_top_candidate():
    assert (
        main_text(
            f"<div id=a>{STORY * 3}</div><div id=b>Hello</div><div id=c>{STORY * 2}</div>"
        ).count("\n")
        == 9
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = f"<p> a&amp;amp;b &lt;p&gt;\t\n&#233;&#x1F600;&nbsp;c<i>d</i> 1 < 2 &#{'0' * 5000}65;&#{'9' * 5000};</p>"
    assert main_text(page) == "a&amp;b <p> é😀 cd 1 < 2 A�"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "</div>", "<ul><li>", "<span><div></span>"]
)
def test_parses_deeply_nested_pages(opening):
    assert (
        main_text(opening * 20_000 + STORY) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> ' = &# <p> </p> <a> </a> <li> <td> <h1> <nav> <article> x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_job_extracts_article_from_every_page(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            row["html"].partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, medium_dir)) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "😀"),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", "<nav>x"),
        *[(4, "u", STORY * 5000)] * 2,
    ]
    pages_df = create_local_table(
        spark, rows, "page_id bigint, url string, html string"
    )
    pages_df = with_conflicting_columns(pages_df, "text", "n_chars")
    long_text = "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)
    expected = [
        (None, None, "😀", 1),
        *((page_id, "u", "", 0) for page_id in (1, 2, 3)),
        *[(4, "u", long_text, len(long_text))] * 2,
    ]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
