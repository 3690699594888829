"""The HTML reader and selector matcher used inside the parsing stage."""

from __future__ import annotations

import random

import pytest

from ringside.functions import markup
from ringside.functions.markup import Pick


def texts(html, selector, first=False):
    doc = markup.parse_html(html)
    found = markup.select(doc, markup.parse_selector(selector), first=first)
    return [doc.text(n) for n in found]


def test_scripts_comments_and_styles_give_no_text():
    html = '<p>a<script>var x = "</p>";</script><!-- c --><style>p{}</style>b</p>'
    assert texts(html, "p") == ["ab"]


def test_entities_are_decoded():
    html = "<p>A &amp; B &copy; &nbsp;&#x27;q&#39;</p>"
    assert texts(html, "p") == ["A & B ©  'q'"]


def test_class_tokens_are_whole():
    html = '<i class="item item_first">1</i><i class="item">2</i><i class="item_first">3</i>'
    assert texts(html, ".item") == ["1", "2"]
    assert texts(html, ".item_first") == ["1", "3"]
    assert texts(html, "i.item.item_first") == ["1"]


def test_descendant_and_child_combinators():
    html = "<div><ul><li>a</li></ul><li>b</li></div><li>c</li>"
    assert texts(html, "div li") == ["a", "b"]
    assert texts(html, "div > li") == ["b"]


def test_nth_child_and_nth_of_type():
    html = "<ul><li>1</li><b>x</b><li>2</li><li>3</li></ul>"
    assert texts(html, "li:nth-child(1)") == ["1"]
    assert texts(html, "li:nth-child(2)") == []
    assert texts(html, "li:nth-of-type(2)") == ["2"]


def test_unclosed_and_stray_tags_are_forgiven():
    html = "<div><p>one<p>two</div></span><p>three"
    assert texts(html, "p") == ["onetwo", "two", "three"]


def test_void_elements_close_at_once():
    html = "<p>a<br>b<img src=x>c</p>"
    assert texts(html, "p") == ["abc"]


def test_attribute_selectors():
    html = '<a href="x">1</a><a>2</a><a href="y" data-k="v">3</a>'
    assert texts(html, "a[href]") == ["1", "3"]
    assert texts(html, "a[data-k=v]") == ["3"]


def test_extract_with_nested_picks():
    html = '<tr class="r" data-link="u1"><td>a</td><td>b</td></tr><tr class="r"><td>c</td></tr>'
    picks = (Pick("rows", "tr.r", text=False, attrs=("data-link",), children=(Pick("cells", "td"),)),)
    out = markup.extract(html, tuple(p.compiled() for p in picks))
    rows = out["rows"]
    assert [r[markup.attr_field("data-link")] for r in rows] == ["u1", None]
    assert [[c["text"] for c in r["cells"]] for r in rows] == [["a", "b"], ["c"]]


def test_first_pick_is_none_without_match():
    out = markup.extract("<p>x</p>", (Pick("h", "h2", first=True).compiled(),))
    assert out["h"] is None


@pytest.mark.parametrize("bad", ["", "a >", "p:hover", "[x"])
def test_unsupported_selectors_are_refused(bad):
    with pytest.raises(ValueError):
        markup.parse_selector(bad)


PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><script>if (a < b) { x = "</p>"; }</script><style>p{}</style></head>
<body><!-- made - up --><p class="a b" data-k='1 > 0'>x &lt; y<br>z<img src=i.png/></p><td>1<td>2</tr></b><a HREF="u?a=1&amp;b=2"/>end</body>"""


def shape(doc):
    return [(e.tag, e.attrs, doc.parent[i], doc.last[i], doc.text(i)) for i, e in enumerate(doc.nodes)]


def test_plain_pages_are_read_the_fast_way_with_the_same_result():
    plain = PAGE.replace("<img src=i.png/>", "<img src=i.png>")
    assert shape(markup.parse_plain(plain)) == shape(markup.parse_any(plain))


@pytest.mark.parametrize("odd", ["<", "<!-- a -- b -->", "<!--", "<a b = c>", "<SCRIPT>a<b</SCRIPT>", "<script/>", "</p x>", "<![CDATA[x]]>", "<a b'c>", "<?php ?>", "<script>"])
def test_oddly_written_pages_give_what_the_tolerant_reader_finds(odd):
    """Damage made up for the test, at every place between two characters of a page."""
    for at in range(len(PAGE)):
        html = PAGE[:at] + odd + PAGE[at:]
        assert shape(markup.parse_html(html)) == shape(markup.parse_any(html))


def test_a_pick_gives_no_more_matches_than_asked_for():
    html = '<ul class="a"><li>1</li><li>2<i>x</i><i>y</i></li><li>3</li></ul><li>4</li>'
    pick = Pick("items", ".a li", most=2, children=(Pick("marks", "i", most=1),))
    (items,) = markup.extract(html, (pick.compiled(),)).values()
    assert [(i["text"], [m["text"] for m in i["marks"]]) for i in items] == [("1", []), ("2xy", ["x"])]


READER_PICKS = (
    Pick("title", "div p.t", first=True, attrs=("data-k",)),
    Pick("rows", "table.a tr", text=False, attrs=("data-link", "id"), children=(
        Pick("cells", "td", children=(Pick("links", "a", attrs=("href",), most=2),), most=3), Pick("third", "td.x:nth-of-type(3)", first=True),
    )),
    Pick("second", "tr > td:nth-child(2)"),
)


def test_pages_are_read_in_one_pass_without_a_document(monkeypatch):
    cells = "<td>1 &lt; 2<a href='p'>l</a></td><td class='x y'>2<a class=\"l\" href=\"u?a=1&amp;b\">m</a><br></td><td class=\"x\">3</td>"
    html = f'<div><p class="t" data-k>A &amp; B</p></div><table class="a"><tr data-link="r" id=5>{cells}</tr><tr>{cells}</tr></table>'
    picks = tuple(p.compiled() for p in READER_PICKS)
    expected = markup.extract(html, picks)
    monkeypatch.delattr(markup, "parse_html")
    assert markup.PageReader(picks).read(html) == expected
    assert expected["title"] == {"text": "A & B", "attr_data_k": ""} and len(expected["rows"]) == len(expected["second"]) == 2


def test_one_pass_gives_what_the_document_gives():
    """Pages of tags in any order, open, stray and within each other, made up for the test."""
    tags = ["<div>", "</div>", '<p class="t">', '<p data-k="v" class="t u">', "</p>", '<table class="a">', "</table>", '<tr data-link="r&amp;s">', "<tr>", "</tr>",
            "<td>", '<td class="x">', "</td>", '<a href="u">', "<a href>", "<a href=v/>", "</a>", "<br>", "<!-- c -->", "text", " &amp; ", "<i id='n'>", "</i>"]
    picks, chance = tuple(p.compiled() for p in READER_PICKS), random.Random(5)
    reader, in_one_pass = markup.PageReader(picks), 0
    for _ in range(5000):
        html = "".join(chance.choices(tags, k=chance.randint(0, 30)))
        assert reader.read(html) == markup.extract(html, picks), html
        in_one_pass += reader._plain(html) is not None
    assert in_one_pass > 1000
