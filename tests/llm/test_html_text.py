import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.html_text import extract_text, render
from tests.llm.corpora import make_documents, sort_rows, collect_sorted
from tests.support.comparison import physical_plan

LAYOUTS = {
    "<h1>Title</h1><p>One\n  two<p>Three<br>four<div>five</div><div>six</div>": (
        "Title\n\nOne two\n\nThree\nfour\n\nfive\nsix"
    ),
    "a<b>b</b> <i> c </i> d&nbsp;&amp;&#x41;&copy; 1 < 2": "ab c d &A© 1 < 2",
    "<pre>\n a\n\n  b</pre>c": " a\n\n  b\n\nc",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n  10. d\n      e\n- f"
    ),
    "<ol reversed><li>a<li hidden>b<li>c</ol>": "2. a\n1. c",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>q</blockquote>": (
        "term\n  meaning\nother\n\n  q"
    ),
    "<table><caption>C<tr><th>name<th>n<tr><td>a<td>10<tr><td><td>7</table>": (
        "C\nname  n\na     10\n      7"
    ),
    "<table><td rowspan=2>tall<td>b<td>c<tr><td colspan=2>wide cell<td>d</table>": (
        "tall  b  c\n      wide cell  d"
    ),
    "<table><tr><td>東京<td>x<tr><td>a<br>b<td>y</table>": "東京  x\na     y\nb",
    "<table><tfoot><td>foot<tbody><td><table><td>a<td>b</table><td>c</table>": "a  b  c\nfoot",
    "<table>stray<tr><td>cell</td><b>bold</b></table>": "straybold\n\ncell",
    "<b><p>one</b> two</p>three</p>four<td>five": "one two\n\nthree\n\nfourfive",
    '<a title="a > b" href=x>link</a><span style="display:block">own line</span>': "link\nown line",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p{}</style><meta charset=utf-8><p>yes",
    '<script>if (a < b) document.write("<p>no</p>")</script>yes',
    "<!DOCTYPE html><!-- <p>no</p> --><?php no ?>yes<!-- no",
    "<p hidden>no<p>yes",
    '<div style="color: red; DISPLAY : none"><p>no</div>yes',
    '<div style="visibility:hidden">no<i style="visibility: visible">yes</i>no</div>',
    "<template><td>no</template><noscript>no</noscript><dialog>no</dialog>yes",
    "<details>no<summary>yes</summary><p>no</details>",
    "<svg><desc/><title>no</title><text>yes</text></svg>",
    "<table hidden><td>no</table><input value=no><img alt=no>yes<a href='",
    "<div>" * 500 + "<span hidden>no<b>no</b>no</span>yes",
]


@pytest.mark.parametrize("html", LAYOUTS)
def test_layout(html):
    assert render(html) == LAYOUTS[html]


@pytest.mark.parametrize(
    "html", HIDDEN_CONTENT_CASES, ids=range(len(HIDDEN_CONTENT_CASES))
)
def test_only_visible_text_is_emitted(html):
    assert render(html) == "yes"


TAGS = "p div b a ul ol li table tr td th tbody caption pre h1 dd br select option button".split()
HTML_FRAGMENTS = ["{}"] * 8 + [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_preserves_all_words_in_malformed_html(parts):
    text = render("".join(part.format(f" w{n}w ") for n, part in enumerate(parts)))
    assert all(
        text.count(f"w{n}w") == 1 for n, part in enumerate(parts) if part == "{}"
    )


@pytest.mark.parametrize(
    "opening", ["<b>", "<div>", "<ul><li>", "<table><td>", "<table><b>"]
)
def test_preserves_deeply_nested_text(opening):
    assert render(f"{opening}x " * 3000).count("x") == 3000


def test_handles_edge_case_rows(spark):
    long_html = "<p>word " * 100_000
    rows = [(1, None), (2, ""), (None, "<p>a"), (3, "b"), (3, "b"), (4, long_html)]
    rows.append((5, "&#" + "9" * 5000))
    pages = make_documents(spark, rows, names=("page_id", "html"))
    extracted = extract_text(pages.withColumn("text", pages.key))
    expected = ["", "", "a", "b", "b", "\n\n".join(["word"] * 100_000), "\ufffd"]
    assert collect_sorted(extracted, "page_id", "text") == sort_rows(
        zip((page_id for page_id, _ in rows), expected)
    )
    assert collect_sorted(extract_text(pages.limit(0)), "page_id", "text") == []


def test_extraction_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(
        extract_text(spark.range(9).selectExpr("'x' AS html"))
    )
