"""Test article extraction and boilerplate removal across layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.main_text import extract_main_text, main_text
from quayside.operators.columns import create_local_dataframe
from tests.llm.corpora import get_physical_plan, with_conflicting_columns

A = "The harbour opened at dawn, and the first cranes, tall and slow, began to turn."
B = "By noon, with the tide at its height, forty containers stood on the quay."
COMMENTS_HTML = (
    "<p>I agree, truly, with all of this, and more, and I shall say so at length.</p>"
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another section, number {n}</a>' for n in range(30)
)
TAG_PATTERN = r"</?(p|a href=x|li|td|tr|div|nav|svg|h1|main|article|script)/?>"

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article><header>"
        f"<h1>Title</h1></header><p>{A}</p><aside>{B}</aside><div class=ad-slot>Buy</div><p>No.</p>"
        f"<form><p>Write to us</p><input></form></article><section id=comments><article>{COMMENTS_HTML}"
        f"</article></section></main><footer>{A}</footer>",
        ["Title", A, "No."],
    ),
    "classes only": (
        f'<div class="page has-sidebar"><div class="cookieBanner"><p>{B}</p></div><div id="story">'
        f'<h2>Title</h2><p>{A}<p>{B}</div><div class="sidebar">{COMMENTS_HTML}</div></div>',
        ["Title", A, B],
    ),
    "no hints": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><p>{A}</p><p>{B}</p></div><div>All rights kept</div>",
        [A, B],
    ),
    "siblings": (
        f"<div><h1>Title</h1><div><p>{A}<p>{A}<p>{A}</div><div><a href=/>{B}</a></div>"
        f"<div><p>{B}</div><p>End.</p></div>",
        ["Title", A, A, A, B, "End."],
    ),
    "lists, quotes and tables": (
        f"<article><p>Intro</p><section><ul><li>{A}<li>{B}</ul></section><blockquote>Said"
        "</blockquote><table><tr><td>1<td>2<tr><td>3</table><pre> a\n  b </pre></article>",
        ["Intro", A, B, "Said", "1", "2", "3", "a b"],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul></td><td><p>{A}</p><p>{B}</p></td></tr></table>",
        [A, B],
    ),
    "form around the page": (
        f"<form><div><h1>Title</h1><p>{A}</p></div></form>",
        ["Title", A],
    ),
    "inline markup": (
        "<p>Fish&nbsp;&amp; <b>chi</b>ps<br>cost <a href=x>&#163;5</a>&#x21; &lt;b&gt;"
        '<script>a("</p>")</script><!-- <p>no</p> --><span hidden>no</span> &amp;amp;</p>',
        ["Fish & chips cost £5! <b> &amp;"],
    ),
    "deep and unclosed": ("<div>" * 5000 + f"<p><b>{A}<p>{B}</i></span>", [A, B]),
    "odd declarations": (f"<![what]><p>{A} &#{'9' * 5000};</p>", [f"{A} \ufffd"]),
    "bare text": ("just words", ["just words"]),
    "no article": (
        f"<title>T</title><nav>{A}</nav><ul>{LINKS_HTML}</ul><footer>{B}</footer>",
        [],
    ),
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.values(), ids=PAGES)
def test_extracts_article_text(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.from_regex(TAG_PATTERN, fullmatch=True)
        | st.sampled_from([A, " ", "<", "&", "<!--", "-->", "<![", "<?", "&#x", "\x00"])
    )
)
def test_malformed_html_yields_normalized_non_empty_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_returns_one_row_per_input_row(spark):
    rows = [(1, None), (None, ""), (2, A), (2, A), (3, f"<p>{A}" * 20_000)]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, html string")
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df["word"]))
    expected_texts = ["", "", A, A, "\n\n".join([A] * 20_000)]
    assert result_df["page_id", "text"].collect() == [
        (page_id, text) for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_every_sample_article(spark, sample_dir):
    html_by_id = dict(
        spark.read.parquet(f"{sample_dir}/pages.parquet")["page_id", "html"].collect()
    )
    rows = jobs.html_extraction(spark, sample_dir).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
