"""Main-text extraction on pages made up for these tests."""

from __future__ import annotations

import pytest

from kestrel.llm import extraction

PAGES = "page_id long, url string, html string, text string, blocks int"
LONG = "The river rose all night, and by the morning the lower fields were a single sheet of brown water."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>No text</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a<b>b</b>c<br>d &amp;amp; e&nbsp;&nbsp;f", ["abc d &amp; e f"]),
        ("<p>one<p>two<div>three</div>four", ["one", "two", "three", "four"]),
        ("<script>var t='</p><p>no';</script>yes<!-- <p>no</p> -->", ["yes"]),
        ("1 < 2 <p title='>'>x</p><p title=\">", ["1 < 2", "x"]),
        ("<p>x</p><script>never closed", ["x"]),
        ("</div></p>x<button>no</button><button>y", ["x y"]),
        ("", []),
        (None, []),
    ],
)
def test_text_blocks(html, texts):
    assert [b[0] for b in extraction.text_blocks(html)] == texts


def test_broken_markup_takes_no_longer():
    for piece in ("<b ", "<p>", '<a href="', "</p>", "<!--", "<button>", "<div class='"):
        extraction.text_blocks(piece * 200_000)


def test_link_shares():
    (menu, text) = extraction.text_blocks("<li><a>one two</a> three</li><p>four</p>")
    assert menu[1:3] == (3, 2 / 3) and text[1:3] == (1, 0.0)


def test_main_text(spark):
    """Each page is a layout that the labelled pages do not have word for word."""
    news = f"<nav><a href=/>Home</a></nav><header>The Paper</header><div class='ad'>{LONG}</div><article><h1>Flood</h1><p>{LONG}<p>Yes.<p><b>It fell.<br></article><footer>{LONG}</footer>"
    plain = f"<table><tr><td><a href=/1>First page</a><td><a href=/2>Second page</a></table><h1>Flood</h1><p>{LONG}</p><p>{LONG}</p><p><a href=/3>To the third page</a></p>"
    talk = f"<form id=f><main class='has-sidebar'><p>{LONG}</p><div id=comments><article><p>{LONG}</p></article></div><aside>{LONG}</aside></main></form>"
    rows = [(0, "u", page(news)), (1, "u", page(plain)), (2, None, page(talk)), (3, "u", None), (4, "u", ""), (0, "u", page(news)), (None, None, page(f"<article>{LONG * 20_000}</article>"))]
    found = extraction.extract(spark.createDataFrame([(*r, "", 1) for r in rows], PAGES)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts[0] == f"Flood {LONG} Yes. It fell."
    assert texts[1] == f"Flood {LONG} {LONG}"
    assert texts[2] == LONG
    assert texts[3] == texts[4] == "" and all(r.n_chars == len(r.text) for r in found)
    assert texts[None] == LONG * 20_000
    assert extraction.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_left_out_pages(spark):
    """Every third labelled page is judged by a tree that learned from all others."""
    pages = extraction.labelled_pages(spark).collect()
    right = total = 0
    for k, kept_out in list(enumerate(pages))[::3]:
        others = spark.createDataFrame(pages[:k] + pages[k + 1 :], "html string, main array<string>")
        found = extraction.extract(spark.createDataFrame([(k, "", kept_out.html, "", 0)], PAGES), others).first().text
        main = " ".join(b[0] for b in extraction.text_blocks("\n".join(kept_out.main)))
        shared = len(set(found.split()) & set(main.split()))
        right, total = right + shared, total + max(len(set(found.split())), len(set(main.split())))
    assert right / total > 0.85
