"""Main text of hand-made pages."""

import time

from waitlens.llm.pages import extract_text, main_text

LONG = "Running text that goes on for a while, with commas and all, as articles do. " * 3


def test_article_alone_is_kept():
    page = f"""<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header>Site</header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="ad">Buy {LONG}</div>
    <article><header><h1>T &amp;\n t</h1></header><p>{LONG}<p>Short.<div class="article-comments"><p>{LONG}</p></div>
    <p><b>Bold<br>line &eacute;&#233;&nbsp;x</p><form>Name <input></form><aside>{LONG}</aside></article>
    <div id="comments">{LONG}</div><footer>&copy; site</footer></body></html>"""
    assert main_text(page).split("\n") == ["T & t", LONG.strip(), "Short.", "Bold line éé x"]


def test_page_without_article_tag():
    links = "".join(f"<div><a href={i}>Link {i}</a></div>" for i in range(12))
    page = f"<body><div>{links}</div><div id=text><h2>Head</h2><p>{LONG}</p><p>Ok.</p><p>{LONG}</p></div><div>{links}</div>"
    assert main_text(page).split("\n") == ["Head", LONG.strip(), "Ok.", LONG.strip()]


def test_blocks_in_their_own_containers():
    blocks = ["Short head", LONG.strip(), "Short words.", f"{LONG}{LONG}".strip()]
    assert main_text("".join(f"<div>{x}</div>" for x in blocks)).split("\n") == blocks
    # Each block may have more than one container, and one may be a link.
    blocks[2] = "<a href=x>A link.</a>"
    nested = "".join(f"<div><section><p>{x}</p></section></div>" for x in blocks)
    links = "".join(f"<div><a href={i}>Link {i}</a></div>" for i in range(12))
    expected = [*blocks[:2], "A link.", blocks[3]]
    assert main_text(f"<body>{links}{nested}{links}").split("\n") == expected


def test_many_short_blocks_beside_a_very_long_one():
    blocks = [LONG * 50, *(f"He said {i} words and left." for i in range(30)), LONG]
    links = "<div><a href=a>Home</a> <a href=b>News</a></div>"
    page = links + "".join(f"<div>{x}</div>" for x in blocks) + links
    assert main_text(page).split("\n") == [x.strip() for x in blocks]


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (None, None, "<article>a", "x"), (2, "v", "<p>just text</p", "x"), (3, "v", "<<>&", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [r.text for r in got][:4] == ["", "", "a", "just text"]
    assert len(got) == 5


def test_names_made_from_headings_do_not_remove_them():
    page = f"""<article><h2 id="related-work">Related work</h2><section id="social-history"><p>{LONG}</p></section>
    <h3 id="comments">Comments</h3><p>{LONG}</p><div class="share-buttons">Share {LONG}</div><section id="comments"><p>{LONG}</p></section></article>"""
    assert main_text(page).split("\n") == ["Related work", LONG.strip(), "Comments", LONG.strip()]


def test_end_tags_without_start_cost_little():
    seconds = []
    for n in (4_000, 16_000):
        before = time.process_time()
        assert main_text("<article>" + "<b>" * n + "text" + "</i>" * n) == "text"
        seconds.append(time.process_time() - before)
    assert seconds[1] < 10 * max(seconds[0], 0.01)
