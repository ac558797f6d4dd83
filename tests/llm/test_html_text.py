"""Page layout against hand-written renderings."""

import re

from tillroll.llm.html_text import extract_text, page_text


def test_blocks_lists_and_breaks():
    html = "<html><head><title>t</title></head><body><h1>Top</h1>one <b>bold</b>\n word<p>two<br>three<p>four<ul><li>a<li>b<ol><li>x<li>y</ol></ul><div>end</div>"
    assert page_text(html) == "Top\n\none bold word\n\ntwo\nthree\n\nfour\n\n- a\n- b\n  1. x\n  2. y\n\nend"


def test_tables_are_aligned():
    html = "<table><tr><th>Name<th>Units<tr><td>Tea<td>12<tr><td colspan=2>all of it</table>after"
    assert page_text(html) == "Name       Units\nTea        12\nall of it\n\nafter"


def test_hidden_text_is_left_out():
    html = "a<script>var t='</p>'</script><p hidden>b</p><div style='color:red; display : none'>c<p>d</div><style>p{}</style>e<!-- f -->&amp;&#233;"
    assert page_text(html) == "ae&é"


def test_a_head_ends_where_the_page_begins():
    head = "<head>\n<meta charset=utf-8><title>T</title><bgsound src=x><style>p{}</style><noscript><p>n</p></noscript>\n"
    for start in ("", "</head>", "<body>", "</head><body>"):
        assert page_text(f"<html>{head}{start}<p>Hello<p>you") == "Hello\n\nyou"
        assert page_text(f"{head}{start}Hello <b>you</b>") == "Hello you"
    assert page_text("<head><br>a<title>T</title></head><body>b") == "a\nb"
    assert page_text("<head><html><title>T</title><img src=x>a") == "a"


def test_preformatted_text_keeps_its_spaces():
    assert page_text("<pre>a  b\n   c</pre>d") == "a  b\n   c\n\nd"


def test_odd_pages():
    assert [page_text(x) for x in (None, "", "  ", "</div></p>x", "<p", "<td>x</td>y")] == ["", "", "", "x", "<p", "x\ny"]
    assert page_text("<div>" * 20_000 + "deep" + "</div>" * 9) == "deep"


def test_no_visible_word_is_lost():
    words = [f"w{i}" for i in range(400)]
    tags = ["<p>", "</div>", "<td>", "<tr>", "<li>", "<table>", "</table>", "<b>", "</b>", "<ul>", "</ul>", "<div>", "<dd>", "</p>", "<ol>", "</tr>"]
    for step in (3, 5, 7, 11):
        html = " ".join(word + " " + tags[i * step % len(tags)] for i, word in enumerate(words))
        assert sorted(re.findall(r"w\d+", page_text(html))) == sorted(words)


def test_every_row_is_kept(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "y"), (None, None, "z")], "page_id long, html string, text string")
    assert sorted(map(str, extract_text(pages).collect())) == sorted(["Row(page_id=1, text='a')"] * 2 + ["Row(page_id=None, text='')"])
    assert extract_text(pages.limit(0)).count() == 0


def test_deeply_nested_elements_take_time_in_proportion():
    """Made-up pages; with a search of all open elements for every tag each would take minutes."""
    depth = 200_000
    assert page_text("<button><p>a" + "<div>" * depth + "b").split() == ["a", "b"]
    assert page_text("<button>" + "<div>x" * depth) == "\n".join("x" * depth)
    assert page_text("<b>x" * depth) == "x" * depth
