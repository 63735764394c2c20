import html
import random
import re
import time

from shopflow.llm.main_text import main_text, page_texts, with_main_text

# A made-up page.
PAGE = """<html class="no-js"><body class="has-sidebar"><header><h1>Site name</h1></header><div class="cookie-notice">We use cookies on this
site, please accept them all before you read on.</div><div id="wrap"><div id="content"><h2>Title &amp; more</h2>
<p>First paragraph with <a href="#">a link</a> and enough words to be
taken for real prose by anyone.<p>Yes.<ul><li>One<li>Two</ul><script>var a = "<p>no</p>";</script><p>Last paragraph, again with
quite a number of words&nbsp;in it.<br>Next line.</p></div><div class="left-sidebar"><p>Links and other things that nobody wants.</p></div>
<section id="comments"><p>I liked this article very much, thank you for writing it!</p></section></div><form>Name <input></form>
<footer>Imprint and a long line about copyrights and such things.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n\n") == [
        "Title & more", "First paragraph with a link and enough words to be taken for real prose by anyone.", "Yes.", "One", "Two",
        "Last paragraph, again with quite a number of words in it. Next line."]


def test_articles_with_nested_parts_are_whole():
    # Made-up articles.
    long = [f"Paragraph {i} with enough words to be taken for real prose by anyone who reads it." for i in range(40)]
    body = "".join(f"<p>{p}</p>" for p in long)
    rows = "".join(f"<tr><td>{p}</td></tr>" for p in long)
    other = "<div><p>Read on: a line about other things.</p></div>"
    for inner in (f"<div>{body}</div>", f"<section>{body}</section>", f"<table>{rows}</table>"):
        whole = f"<h1>The headline</h1><p>The lead, a sentence of some length.</p>{inner}<p>The end.</p>"
        expected = ["The headline", "The lead, a sentence of some length.", *long, "The end."]
        for page in (f"<body>{other}<article>{whole}</article></body>", f"<body>{other}<main><div>{whole}</div></main></body>",
                     f"<body><nav>Menu</nav><div>{whole}</div></body>"):
            assert main_text(page).split("\n\n") == expected


def test_text_inside_wrappers():
    """Made-up pages whose article lies in an element that looks like something else."""
    text = [f"Paragraph {i} with enough words to be taken for real prose by anyone." for i in range(9)]
    body = "".join(f"<p>{p}</p>" for p in text)
    side = "<div class='sidebar'><p>A line about other things, next to the article.</p></div><ul class='menu'><li>Home<li>News</ul>"
    comments = "<section class='comments'>" + "<article><p>I have a very long opinion about this article.</p></article>" * 30 + "</section>"
    for before, after in (("<form action='x'>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"), ("<form><div id='nav-wrap'>", "</div></form>"),
                          ("<div class='cookie-page'><main>", "</main></div>")):
        for own in (f"<article>{body}</article>", f"<div>{body}</div>"):
            assert main_text(f"<body>{before}{own}{'' if 'main' in before else side}{after}<footer>Imprint</footer></body>").split("\n\n") == text
    assert main_text(f"<body><div>{body}</div>{comments}<form><p>Leave a comment of your own here.</p></form></body>").split("\n\n") == text


def test_any_markup_is_read_in_time_proportional_to_its_length():
    bits = ("<![foo[b]]> <![CDATA[x]]> <! <![ <!-- --> <div> </div> <p <b> </i> a word &amp; &#x110000; &#0; <script> </script> <form> <li> </ul> <ul> "
            "<?x </ =\" ' > <main> </main> <a\thref= <!DOCTYPE ]]> <article> <textarea> <title> <plaintext> <table><td>").split(" ")
    rng = random.Random(1)
    for _ in range(5000):
        main_text("".join(rng.choice(bits) for _ in range(rng.randrange(25))))
    for part in ["<div>a", "<a ", "<a b=\"", "</a b=\"", "<!--", "<b>", *bits]:
        start = time.process_time()
        main_text(part * 30_000)
        main_text("<p><div>" + part * 15_000 + "<div>x</div></i>" * 15_000)
        assert time.process_time() - start < 20


def test_odd_pages():
    assert [main_text(page) for page in (None, "", "<p>", "  plain &lt;text ", "<div>a<b>b</div>c", "<!-- x -->", "<script>")] == [
        "", "", "", "plain <text", "ab\n\nc", "", ""]
    assert len(main_text("<p>word " * 100_000).split("\n\n")) == 100_000


def test_whole_articles_of_the_pages_table(spark, data_dir):
    rows = page_texts(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "html"), "page_id").collect()
    assert len(rows) == 250
    for r in rows:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_no_rows(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string, text int")).count() == 0
