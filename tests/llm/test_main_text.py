import time

import pytest

from ridgeline.llm.main_text import extract_main_text, main_text

# Pages are made up for the tests.
AROUND = '<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy a very long list of things here today, only today and tomorrow!</div>%s<footer>&copy; me</footer></body></html>'


@pytest.mark.parametrize(
    "body, want",
    [
        ("<article><h1>A &amp; B</h1><p>One\n  <b>two</b><br>three.<p>Yes.</p></article>", "A & B\nOne two three.\nYes."),
        ("<article><p>Start.</p><div class='ad banner'>Buy!</div><aside>More</aside><p>End.</p></article>", "Start.\nEnd."),
        ("<div id=text><p>No article element, but a text.</p><p>Ok</p></div>", "No article element, but a text.\nOk"),
        ("<main><p>Body.</p><section class='comments'><p>First comment, much longer than the text!</p></section></main>", "Body."),
        ("<div><p>A</p><div class='ad'>Buy!</div><p>B</p><svg><text>x</text></svg><p>C</p></div>", "A\nB\nC"),
        ("<article><p>First.</p></article><article><p>The second one.</p></article>", "First.\nThe second one."),
        (f"<div><p>{'one ' * 30}</p></div><nav>Menu</nav><div>Log in</div><nav>Menu</nav><div><p>{'two ' * 40}</p></div>", f"{'one ' * 30}".strip() + "\n" + f"{'two ' * 40}".strip()),
        ("<form><p>Name</p></form><!-- nothing else -->", ""),
        ("<div><p>Alpha.</p></div><nav>Menu</nav><div><p>A longer beta text.</p></div>", "Alpha.\nA longer beta text."),
        ("<div class='has-sidebar'><article><p>Yes.</p></article></div>", "Yes."),
        ("<div class='no-sidebar'><article class='post related'><p>Yes.</p></article></div>", "Yes."),
        (f"<form><div class='menu-page'><h1>Title</h1><p>{'wrapped ' * 40}</p></div><nav>Menu</nav></form>", "Title\n" + f"{'wrapped ' * 40}".strip()),
        ("<article><p class='notice'>Hint<p>One.</p><ul><li class='share'>Share<li>Two.</ul><p>Three.</p></article>", "One.\nTwo.\nThree."),
        ("<article><ul><li class='share'>Share</ul><p>Four.</p></article>", "Four."),
        ("<article><p>Cut off &lt;here", "Cut off <here"),
        ("<article><p>" + "long " * 50_000 + "</p></article>", "long " * 49_999 + "long"),
    ],
)
def test_article_without_its_surroundings(body, want):
    page = AROUND % body if not body.endswith("here") else AROUND.split("%s")[0] + body
    assert main_text(page) == want


def test_null_and_empty_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("plain text",)], "html string")
    assert [r[0] for r in pages.select(extract_main_text("html")).collect()] == ["", "", "plain text"]
    assert pages.limit(0).select(extract_main_text("html")).count() == 0


def test_page_without_end_of_head():
    assert main_text("<html><head><title>T</title><body><p>Some text.</p>") == "Some text."


@pytest.mark.parametrize("bad", ["<a ", "<b>", "<form>", "<script>", "<!--", "<div class=ad>"])
def test_long_runs_of_unclosed_tags(bad):
    start = time.perf_counter()
    main_text(bad * 50_000 + "text")
    assert time.perf_counter() - start < 5
