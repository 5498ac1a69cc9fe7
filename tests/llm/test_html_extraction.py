import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    records,
)
from wardledger.llm.html_extraction import (
    extract_main_text,
    main_text,
    compute_densities,
)
from wardledger.llm.html_tree import parse_html

TITLE = "A headline"
FIRST = generate_text(1, 70)
SHORT = "Yes."
LAST = generate_text(2, 50)
EXPECTED_ARTICLE_TEXT = "\n\n".join([TITLE, FIRST, SHORT, LAST])
H1 = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
NOISE = generate_text(3, 25)
REPLIES = "".join(
    f'<div><a href="/u">user</a><p>{generate_text(i, 20)}</p></div>' for i in range(4)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{H1}</header>{PARAGRAPHS}
        <aside>{NOISE}</aside><form>{NOISE}</form><footer>{NOISE}</footer></article>
        <section id="comments"><article>{generate_text(4, 900)}</article></section></main><p hidden>{NOISE}</p>""",
    "named boxes": f"""<div class="page has-sidebar"><div class="cookie-bar">{NOISE}</div><div class=post>{H1}
        <p>{FIRST}</p><div class="ad slot">{NOISE}</div><p>{SHORT}</p><p>{LAST}</p></div>
        <div id="right-sidebar">{generate_text(5, 300)}</div></div>""",
    "nameless boxes": f"""<div>{LINKS}</div><div>{NOISE}</div><div><div>{H1}{PARAGRAPHS}<div>{LINKS}</div></div>
        <div>{REPLIES}</div></div><div>{NOISE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{H1}{PARAGRAPHS}<tr><td>{NOISE}</table>",
    "headline apart": f"<div>{LINKS}</div><div>{H1}</div><div class=x>{PARAGRAPHS}</div><div>{NOISE[:40]}</div>",
    "in two parts": f"""{LINKS}<div class=part>{H1}<p>{FIRST}</p></div><div>{LINKS}</div>
        <div class=part><p>{SHORT}</p><p>{LAST}</p></div>""",
    "sibling articles": f"""{LINKS}<article>{H1}<p>{FIRST}</p></article>
        <article class=more><p>{SHORT}</p><p>{LAST}</p></article><div>{REPLIES}</div>""",
    "after the closing tag": f"{LINKS}<article>{H1}<p>{FIRST}</p></article><p>{SHORT}</p><p>{LAST}</p><p>Top</p>",
    "loose after the closing tag": f"{LINKS}<article>{H1}<p>{FIRST}</p><p>{SHORT}</p></article>{LAST}",
    "lead beside body": f"""{LINKS}<div class=lead>{H1}<p>{FIRST}</p></div>
        <div class=body><div><p>{SHORT}</p><p>{LAST}</p></div></div><div>{NOISE}</div>""",
    "article among unnamed furniture": f"""{LINKS}<div>{NOISE}</div><article>{H1}{PARAGRAPHS}</article>
        <article><h2><a href="/next">Next</a></h2><p>{NOISE}</p></article><div>{REPLIES * 2}</div>""",
    "line breaks": f"{LINKS}<div>{H1}{FIRST}<br><br>{SHORT}<br> <br/>{LAST.replace(' ', '<br>', 1)}</div>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{H1}{PARAGRAPHS}</div></form>",
    "unclosed": f"""<title>T</title><script>a = "</p><p>x"</script><!-- <p>x --><ARTICLE title="a>b">{H1}
        <p><b>{FIRST}<br><p>{SHORT}<style>p{{}}</style><p>{LAST}</article><footer>{NOISE}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == EXPECTED_ARTICLE_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_short_lead_before_long_body(tag):
    html = f"{LINKS}{H1}<div class=lead><p>{LAST}</p></div><{tag} class=body>{f'<p>{FIRST}</p>' * 6}</{tag}>"
    assert main_text(html) == "\n\n".join([TITLE, LAST, *[FIRST] * 6])


def test_separates_blocks_decodes_entities_and_normalizes_whitespace():
    html = """<article><h2> a&amp;b\n\t&#233;&nbsp;&lt;p&gt; </h2><p>in<i>line</i> <a href=x>link</a>, 1 < 2</p><p> </p>
        <ul><li>one<li>two</ul><pre>x\n  <span class=comment>y</span></pre></article>"""
    assert main_text(html) == "a&b é <p>\n\ninline link, 1 < 2\n\none\n\ntwo\n\nx y"


def test_densities_match_hand_computed_values():
    body = parse_html(
        f"<div><p>{'a' * 60}</p><p>{'b' * 30}</p></div><div><a href=x>{'c' * 10}</a></div>"
    )
    metrics, (article, menu) = compute_densities(body), body.children
    paragraph_densities = [
        n * math.log(n) / math.log(math.log(n / 10 + math.e)) for n in (60, 30)
    ]
    assert metrics[article].density_sum == pytest.approx(sum(paragraph_densities))
    assert metrics[menu].density == 0
    assert metrics[body].peak is article


@pytest.mark.parametrize(
    "html",
    ["", "<html></html>", f"<div>{LINKS}</div>", f"<nav>{NOISE}</nav>", "<script>x"],
)
def test_returns_empty_text_for_pages_without_article(html):
    assert main_text(html) == ""


@pytest.mark.parametrize(
    "piece", ["<div>", "<b><p>", "<a ", "<!--", "</i>", '<a b="', "<![", "&#99999"]
)
def test_handles_deeply_nested_and_malformed_markup(piece):
    assert main_text(f"<article><p>{FIRST}</p>" + piece * 20_000).startswith(FIRST)


def test_out_of_range_numeric_entity_decodes_to_replacement_character():
    assert main_text(f"a&#{'9' * 5_000};b&#{'0' * 5_000}99;") == "a�bc"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <h1> </h2> </a> <main> <nav> <br> x < > &".split()
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip() and "\n\n\n" not in text


def test_handles_edge_cases_and_empty_input(spark):
    pages = create_documents_df(
        spark, [(1, LAYOUTS["semantic"]), *EDGE_CASE_DOCUMENTS]
    ).withColumn("html", col("text"))
    expected = [
        EXPECTED_ARTICLE_TEXT,
        *[" ".join((text or "").split()) for _, text in EDGE_CASE_DOCUMENTS],
    ]
    assert [row["text"] for row in records(extract_main_text(pages))] == expected
    assert records(extract_main_text(pages.limit(0))) == []
