"""Main text of made-up web pages."""

import pytest

from tickline.llm.web_text import extract_text, main_text

LONG = "It was the best of times and it was the worst of times, and that is all that we know of it."
OTHER = "And so it was that they had to go to the city with all of their things in the back of a car."
NOTICE = "We use cookies on this site so that you have the best of all that the web has to offer to you."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("no markup", ""),
        (LONG, LONG),
        (f"<article><h1>Day &amp; night</h1><p>Short.<p>{LONG}</article>", f"Day & night\nShort.\n{LONG}"),
        ("<article><p>One.</p></article>", "One."),
        ("<article><p>Слова на языке без известных частых слов, но их больше двенадцати в этом абзаце</article>", "Слова на языке без известных частых слов, но их больше двенадцати в этом абзаце"),
        (f"<div class='cookie-notice'>{NOTICE}</div><p>{LONG}</p><div id=comments><p>{OTHER}</div>", LONG),
        (f"<p class=ad><b>{NOTICE}<br><p>{LONG}", LONG),
        (f"<div class='page no-sidebar'><p>{LONG}</div><div class=sidebar>{OTHER}</div>", LONG),
        (f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>{LONG}</main><footer>{OTHER}</footer>", f"Title\n{LONG}"),
        (f"<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><h1>Title</h1><p>{LONG}<p>Yes.<p>{OTHER}<p>Imprint", f"Title\n{LONG}\nYes.\n{OTHER}"),
        (f"<article><p>{LONG}<ul><li><a href=x>{OTHER}</a></ul></article>", LONG),
        (f"<title>{OTHER}</title><script>var t='</p>{OTHER}';</script><style>p</style><form>{OTHER}</form><p>{LONG}", LONG),
        (f"<article><p> a\n\t&nbsp;b<br>c<i>d</i><!-- x -->e <![foo[ y ]]>f &am &quot;</article><p>{LONG}", 'a b cde f &am "'),
        (f"<article><p hidden>{OTHER}<p>{LONG}<article class=comment>{OTHER}</article></article>", LONG),
        (f"</div></p></article><p>{LONG}</b></div><a name=x>{OTHER}", f"{LONG}\n{OTHER}"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_whole_pages_and_other_columns(spark):
    body = "<p>Word</p>" * 60_000  # beyond the size at which texts are cut into batches
    rows = [(1, None, "u", "x"), (1, "", None, "x"), (2, f"<article>{body}</article>", "u", "x"), (2, f"<article>{body}</article>", "u", "x"), (None, "<article>é😀", "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, n_chars string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    whole = "\n".join(["Word"] * 60_000)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "u", "", 0), (1, None, "", 0), (2, "u", whole, len(whole)), (2, "u", whole, len(whole)), (None, "u", "é😀", 2)], key=repr)
    assert extract_text(pages.limit(0)).count() == 0
