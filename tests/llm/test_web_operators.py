"""Page text, URL verdicts and components on small made-up pages."""

from __future__ import annotations

import random

from wattline.llm import page_text, url_filters
from wattline.llm.components import connected_components

PAGES = "page_id long, url string, html string, host string, block string"


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(400, 400 + i) for i in range(50)] + [(7, 7), (None, 3)]
    low = {x: x for e in edges for x in e}
    for _ in range(300):
        for a, b in edges[:-1]:
            low[a] = low[b] = min(low[a], low[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: c for x, c in low.items() if x is not None and c != x}


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randrange(9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(page_text.common_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_page_text_drops_template_and_marked_regions(spark):
    site = "<html><head><title>T</title></head><body><div>Site name</div>{}<div>All rights reserved</div></body></html>"
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two <b>bold</b>text</p><div class='comments'>Nice</div></article><footer>F</footer>"
    rows = [
        (1, "http://a.com/x/1", site.format("<p>First story, told at length.</p>")),
        (2, "http://a.com/x/2", site.format("<p>Second story, also told at length.</p><script>var a='</p>';</script>")),
        (3, "http://b.com/1", article),
        (4, "http://b.com/2", article),
        (5, None, None),
        (6, "no address", "<p>Lone &lt;text&gt;</p><![odd[ x ]]><p>unclosed <b>end &am"),
        (7, "http://c.com/", "<p>" + "long " * 40_000),
    ]
    pages = spark.createDataFrame([(*r, "h", "b") for r in rows], PAGES)
    for size in (128, 1):
        text = {r.page_id: r.text for r in page_text.extract_main_text(pages, block_pages=size).collect()}
        assert text[1] == "First story, told at length." and text[2] == "Second story, also told at length."
        assert text[3] == text[4] == "A & B\nOne two boldtext"
        assert text[5] == "" and text[6].startswith("Lone <text>\n") and len(text[7]) == 199_999
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_shared_lines_go_beside_an_article_and_over_short_texts(spark):
    menu = "<div>" + "</div><div>".join(f"Section {i} of the site" for i in range(30)) + "</div>"
    story = "<p>" + "A story of some length that two addresses carry. " * 9 + "</p>"
    rows = [(i, f"http://a.com/{i}", f"{menu}<article><p>Story {i}</p></article><div>Notice</div>") for i in range(2)]
    rows += [(10 + i, f"http://b.com/{i}", f"{menu}<p>Short {i}</p>") for i in range(4)]
    rows += [(20 + i, f"http://c.com/{i}", f"<div>Menu</div>{story if i < 2 else f'<p>Other {i}</p>'}<p>Seen {i} times</p>") for i in range(4)]
    rows += [(30 + i, f"http://d.com/{i}", story) for i in range(4)]
    pages = spark.createDataFrame([(*r, "h", "b") for r in rows], PAGES)
    text, *others = ({r.page_id: r.text for r in page_text.extract_main_text(pages, block_pages=size).collect()} for size in (128, 1, 3))
    assert others == [text, text]
    assert [text[i] for i in range(2)] == ["Story 0", "Story 1"]
    assert [text[10 + i] for i in range(4)] == [f"Short {i}" for i in range(4)]
    carried = story[3:-5]
    assert [text[20 + i] for i in range(4)] == [f"{carried}\nSeen 0 times", f"{carried}\nSeen 1 times", "Other 2\nSeen 2 times", "Other 3\nSeen 3 times"]
    assert all(text[30 + i] == carried for i in range(4))


def test_left_out_regions_end_where_html_implies_it():
    for html, kept in {
        "<head><title>T</title><body><p>Text": ["Text"],
        "<head><title>T</title><p>Text": ["Text"],
        "<head><title>T</title>Text": ["Text"],
        "<p class=ad>Buy<p>One<p>Two": ["One", "Two"],
        "<p class=ad>Buy <b>now</b><div>One</div>": ["One"],
        "<ul><li class=share>Share<li>One<li class=share>Share<ul><li>Inner</ul></ul>Two": ["One", "Two"],
        "<section><span class=ad>Buy</section>One": ["One"],
        "<section><nav>Menu<div>More</section><p>One": ["One"],
        "<table><tr><td class=menu>Menu<td>One<tr class=ad><td>Buy<tr><td>Two</table>Three": ["One", "Two", "Three"],
        "<dl><dt class=ad>Buy<dd>One</dl>": ["One"],
        "<div class=ad>Buy<div>more</div>still</div>One": ["One"],
        "<a class=share><div>Share</a>One</div>Two": ["One", "Two"],
    }.items():
        assert [line[1:] for line in page_text.page_lines(html) if line[0] != page_text.ASIDE] == kept, html


def test_frames_with_a_menus_name_keep_what_they_hold():
    story = "A story told at some length. " * 5
    for html, kept in {
        '<form id="aspnetForm"><nav>Menu</nav><article>Story</article><input></form>': ["Story"],
        f'<div class="sidebar-right site"><p>{story}</p><nav>Menu</nav></div>': [story],
        f'<div class="menu-closed"><div class="menu">Menu</div><article>{story}</article><div class="comments">Nice</div></div>': [story],
        '<article><h1 class="header-title">Head</h1><section class="related-work">Work</section><div class="related-posts">More</div></article>': ["Head", "Work"],
        f'<article>{story}</article><div class="related"><article>Another story</article></div>': [story],
        f'<p>{story}</p><form><p>Name</p></form><div class="comments">{story * 9}</div>': [story],
        '<div class="ad"><span>Buy<p>more</span>now</div>One<b class="share">Share</b>Two': ["One", "Two"],
    }.items():
        assert [line[1:] for line in page_text.page_lines(html) if line[0] != page_text.ASIDE] == [k.strip() for k in kept], html


def test_aliases_keep_query_strings_apart_and_follow_relative_targets(spark):
    rules = spark.createDataFrame([("spam.net", "/", "block")], "host string, path string, verdict string")
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://a.com/view?id=1", link.format("http://spam.net/b?x=1#top")),
        (2, "http://a.com/view?id=2", None),
        (3, "https://a.com/view?id=1#part", None),
        (4, "http://a.com/old.html", refresh.format("view?id=1")),
        (5, "http://a.com/x/y/old.html", refresh.format("../.././view?id=1")),
        (6, "http://a.com/view?id=3", refresh.format("?id=1")),
        (7, "http://a.com/mail", link.format("mailto:view?id=1")),
        (8, "http://a.com", refresh.format("view?id=1")),
        (9, "http://a.com/", None),
    ]
    found = url_filters.judge_urls(spark.createDataFrame([(*r, "h", "b") for r in rows], PAGES), rules)
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 3, 4, 5, 6, 8, 9}


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("bad.org", "/es/", "block"), ("spam.net", "/", "block"), ("good.net", "/", "allow")],
        "host string, path string, verdict string",
    )
    link = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://www.Bad.ORG/es/1?q", None),
        (2, "https://notbad.org/es/1", ""),
        (3, "http://other.com/a", link.format("http://spam.net/b")),
        (4, "http://other.com/c", "<META http-equiv=refresh content='0; url=/a'>"),
        (5, "http://mixed.com/a", link.format("http://spam.net/z")),
        (6, "http://good.net/a", link.format("//mixed.com/a")),
        (7, None, link.format("/x")),
        (8, "nothing", None),
        (9, "x://h.org", None),
    ]
    pages = spark.createDataFrame([(*r, "h", "b") for r in rows] + [(*rows[0], "h", "b")], PAGES)
    found = url_filters.judge_urls(pages, rules)
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert found.count() == 10
    assert by_id[1] == ("www.bad.org", "/es/1", "bad.org/es/", "block") and by_id[2][2:] == ("org/", "allow")
    assert by_id[3][2:] == by_id[4][2:] == (None, "block")
    assert by_id[5][3] == by_id[6][3] == "allow"
    assert by_id[7] == by_id[8] == ("", "", None, "allow") and by_id[9] == ("h.org", "", None, "allow")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
