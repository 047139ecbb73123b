import pytest

from qualitas.llm import html_text as H


@pytest.mark.parametrize("page, text", [
    (None, None), ("", ""), ("plain  &amp;\n text", "plain & text"), ("<p>a<p>b</p>c", "a\n\nb\n\nc"), ("a<br>b<div>c</div>d", "a\nb\nc\nd"),
    ("<head><title>t</title></head><body>x<script>'<p>'</script><!-- y -->z", "xz"), ("<div hidden>a<div>b</div></div>c<i style='display: none'>d</i>", "c"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>d", "- a\n- b\n  1. c\n\nd"), ("<pre>a\n  b</pre>", "a\n  b"),
    ("<table><tr><th>name<th>n<tr><td>x<td>10</table>", "name  n\nx     10"), ("1 < 2 &lt;b&gt;", "1 < 2 <b>"),
    ("</td></table></p><td>a", "a"), ("<a href='>'>x</a><b", "x<b"), ("<table><tr><td>a<table><tr><td>b<td>c</table></table>", "a\n\nb  c"),
])
def test_layout(page, text):
    assert H.visible_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>t</title><body><p>Hello", "Hello"), ("<!doctype html><head>\n<meta charset=utf-8>\n<title>t</title>\n<p>a<p>b", "a\n\nb"),
    ("<head><style>p {}</style>text<b>c</b>", "textc"), ("<head><head><title>t</title><div>a</div></head>b", "a\nb"), ("<title>t</title>a", "a"),
    ("<head><noscript><img src=x>n</noscript><script>s</script></head><body>a", "a"), ("<html hidden><head><title>t</title><body>a", ""),
    ("<html><head><title>t</title><body><table><tr><td>a<td>b<tr><td>c<td>d</table><dl><dt>e<dd>f</dl>", "a  b\nc  d\n\ne\nf"),
])
def test_optional_tags_left_out(page, text):
    assert H.visible_text(page) == text


@pytest.mark.parametrize("attributes, shown", [
    ('class="nav hidden md:flex"', True), ('title="a hidden gem"', True), ("data-hidden=1 aria-hidden='true'", True), ("class=hidden", True),
    ('title="style=display:none"', True), ('data-style="display:none"', True), ('style="display:none;display:block"', True), ('style="x-display:none"', True),
    ("HIDDEN", False), ('class="a"hidden', False), ('hidden=""', False), ("id=x hidden=until-found", False), ("style=display:none", False),
    ('style="color: red; Display : None !important; display: block"', False), ("style = 'visibility:hidden'", False),
])
def test_only_attributes_that_hide_do(attributes, shown):
    assert H.visible_text(f"<div {attributes}>a<p>b</p></div>c") == ("a\n\nb\n\nc" if shown else "c")


def test_deep_and_long_pages():
    assert H.visible_text("<div><b>" * 30_000 + "x") == "x"
    assert H.visible_text("<p>a" * 30_000).count("a") == 30_000
    wide = H.visible_text("<table>" + f"<tr><td>{'w' * 10_000}<td>1" + "<tr><td>a<td>2" * 2000 + "</table>")
    assert len(wide) < 200_000


def test_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [r.text for r in H.add_visible_text(pages).collect()] == ["a", "a", None]
    assert H.add_visible_text(pages.limit(0)).count() == 0
