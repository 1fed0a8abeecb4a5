"""Test main-text extraction on synthetic pages, and min-cut labelling against brute force."""

import cProfile
import html
import re
from html.parser import HTMLParser
from itertools import combinations, product
from unittest.mock import Mock

import pyarrow as pa

from kerbside.llm import html_blocks, html_extraction
from kerbside.llm.documents import read_corpus_table
from kerbside.llm.html_blocks import parse_blocks
from kerbside.llm.html_extraction import extract_main_text
from kerbside.llm.html_tags import TagParser
from kerbside.llm.min_cut import label_by_min_cut
from kerbside.llm.queries import page_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import table

FIRST_PARAGRAPH = "The harbour council met on a wet evening and argued for hours about the old swing bridge."
SECOND_PARAGRAPH = "In the end it voted to repaint the bridge, and to look at the gears again in the spring."
READER_COMMENT = "I have crossed that bridge every day for thirty years and never once seen it swing."
ARTICLE_HTML = (
    f"<h1>Bridge vote</h1><p>{FIRST_PARAGRAPH}</p><p>So.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Bridge vote\n\n{FIRST_PARAGRAPH}\n\nSo.\n\n{SECOND_PARAGRAPH}"
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(4))

LAYOUTS = {
    "semantic": (
        f"""<header><h1>The Daily Example</h1><p>{READER_COMMENT}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under bridges.</footer></article>
        <section id="comments"><article><p>{READER_COMMENT * 9}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><label>Your name</label><input></form>""",
        ARTICLE_TEXT,
    ),
    "named divs": (
        f"""<body class="comments-open"><div class="page sidebar-left"><div id="topMenu">Home</div>
        <div class="cookie-banner">{READER_COMMENT}</div><div class="post-content tag-social">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
        ARTICLE_TEXT,
    ),
    "nameless divs": (
        f"""<div><ul>{LINKS}</ul></div><div>This site uses cookies, as every site does.</div>
        <div>{ARTICLE_HTML}</div><div><h3>Two replies</h3><div><b>ann</b><p>{READER_COMMENT}</p></div>
        <div><b>bo</b><p>{READER_COMMENT}</p></div></div><div>&copy; Example. All rights reserved.</div>""",
        ARTICLE_TEXT,
    ),
    "short story, long notices": (
        f"""<div>{READER_COMMENT}</div><div><h1>Vote</h1><p>{FIRST_PARAGRAPH}</p></div><div>{READER_COMMENT}</div>
        <div><h2>3 Comments</h2><p>{READER_COMMENT * 3}</p><p>{READER_COMMENT * 3}</p><p>{READER_COMMENT}</p></div>""",
        f"Vote\n\n{FIRST_PARAGRAPH}",
    ),
    "title in the masthead": (
        f"""<header><h1>The Daily Example</h1></header><div><h2>Vote</h2><div>{FIRST_PARAGRAPH}</div>
        <div>{SECOND_PARAGRAPH}</div></div><div><p>{READER_COMMENT}</p></div>""",
        f"Vote\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ),
    "table": (
        f"""<table><tr><td><a href="/">Home</a><br><a href="/b">Back</a>
        <td>{FIRST_PARAGRAPH}<br>\n<br>{SECOND_PARAGRAPH}<tr><td>Copyright Example</table>""",
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ),
    "interrupted": (
        f"""<article><header><h1>Bridge vote</h1><span>3 min read</span></header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">{READER_COMMENT}</div><p>So.<aside>{READER_COMMENT}</aside><p hidden>Draft.
        <script>document.write("<p>No.</p>")</script><p>{SECOND_PARAGRAPH}<button>Share</button>
        <ul>{LINKS}</ul></article>""",
        ARTICLE_TEXT,
    ),
    "structured": (
        f"""<article><section><h2>First</h2><p>{FIRST_PARAGRAPH}<ul><li>paint<li>gears</ul></section>
        <section><h2>Second</h2><blockquote>Aye</blockquote><p><a href="/m">The minutes</a>
        <p>{SECOND_PARAGRAPH}<table><tr><td>for<td>9</table></section></article>""",
        f"First|{FIRST_PARAGRAPH}|paint|gears|Second|Aye|The minutes|{SECOND_PARAGRAPH}|for|9".replace(
            "|", "\n\n"
        ),
    ),
    "characters": (
        "<main><p> a&amp;b\t&lt;i&gt;\r\n c<b>af</b>&eacute;<br>&#x1F697;&nbsp;1 < 2 <!-- x -->",
        "a&b <i> café \U0001f697 1 < 2",
    ),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{READER_COMMENT}</footer>", ""),
    "deep": ("<div><b>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
    "long": (
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
    "empty": ("", ""),
    None: (None, ""),
}


def make_pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def test_min_cut_finds_optimal_labelling(rng):
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randrange(8))]
        pairs = combinations(range(len(gains)), 2)
        edges = [(a, b, rng.randrange(7)) for a, b in pairs if rng.random() < 0.4]
        scores = {
            labels: sum(gain * label for gain, label in zip(gains, labels))
            - sum(weight for a, b, weight in edges if labels[a] != labels[b])
            for labels in product([False, True], repeat=len(gains))
        }
        assert tuple(label_by_min_cut(gains, edges)) == max(scores, key=scores.get)


def test_pages_are_labelled_independently_and_boilerplate_does_not_affect_neighbours():
    # Each node is [gain, parent, DOM distance from the previous node].
    strong = [90, 1, 2]
    weak = [5, 1, 2]
    borderline = [-5, 1, 2]
    boilerplate = [-100, 1, 2]
    graphs = [
        [strong],
        [],
        [borderline, strong],
        [borderline],
        [],
        [weak, boilerplate, borderline],
    ]
    expected = [[True], [], [True, True], [False], [], [True, False, False]]
    batch = pa.array(graphs, pa.list_(pa.list_(pa.int32())))
    for start in range(len(graphs) + 1):
        assert (
            html_extraction._label_pages(batch[start:]).to_pylist() == expected[start:]
        )


def test_labelling_makes_few_python_calls_per_block():
    num_blocks = 1000
    batch = pa.array([[[90, 1, 2]] * num_blocks], pa.list_(pa.list_(pa.int32())))
    with cProfile.Profile(builtins=False) as profile:
        html_extraction._label_pages(batch)
    assert sum(entry.callcount for entry in profile.getstats()) < 3 * num_blocks


def test_extracts_article_from_every_layout(spark):
    rows = [(None, name, page) for name, (page, _) in LAYOUTS.items()]
    actual = (
        extract_main_text(make_pages(spark, rows + rows[:1]))
        .select("url", "text")
        .collect()
    )
    assert len(actual) == len(rows) + 1
    assert dict(actual) == {name: text for name, (_, text) in LAYOUTS.items()}


def test_parser_handles_malformed_html(rng):
    tags = (
        "p div a li td table b h1 svg script article form br select span title".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += ["<![x", "<!--", "-->", "<", "&#x110000;", "&#", "w "]
    fragments += ["<p class>", "<p/>", '<a href="']
    for _ in range(2000):
        blocks = parse_blocks("".join(rng.choices(fragments, k=30)))
        assert all(block.text.strip() and block.steps >= 0 for block in blocks)
    assert parse_blocks(f"<p>a &#{'9' * 5000}; b")[0].text == "a � b"


def parser_events(parser_cls: type[HTMLParser], page: str) -> list[tuple]:
    events = []

    class EventRecorder(parser_cls):
        def handle_starttag(self, tag, attrs):
            events.append(
                ("start", tag, [(name, value or "") for name, value in attrs])
            )

        def handle_endtag(self, tag):
            events.append(("end", tag))

        def handle_data(self, data):
            events.append(("text", data))

    parser = EventRecorder()
    parser.feed(page)
    parser.close()
    return events


def test_tag_parser_matches_stdlib_parser(rng):
    # The markup is synthetic, and much of it is intentionally malformed.
    tag_names = [
        "p",
        "DIV",
        "a",
        "br",
        "x-y",
        "o:p",
        "a.b",
        "script",
        "Style",
        "title",
        "é",
        "",
    ]
    attributes = [
        " hidden",
        " ID=a/",
        ' class="a &amp; b"',
        " href='>'",
        ' a=""',
        " b=c'd",
        " /",
    ]
    attributes += [
        " b =x",
        " b= x",
        " b==x",
        'c="d"',
        " id=",
        "\xa0id=a",
        " id=a\xa0b",
        ' a="',
    ]
    texts = [
        "",
        "",
        "w ",
        "\n",
        "&amp",
        "&#10;",
        "&",
        "<",
        "<!-- <p> -->",
        "<?x?>",
        "<!doctype>",
    ]

    def generate_fragment() -> str:
        tag_body = rng.choice(tag_names) + "".join(
            rng.choices(attributes, k=rng.choice([0, 0, 1, 2]))
        )
        tag_end = rng.choice([">"] * 8 + [" >", "/>", " />", "/ >", ""])
        return rng.choice(["<", "<", "</"]) + tag_body + tag_end + rng.choice(texts)

    for _ in range(3000):
        page = "".join(generate_fragment() for _ in range(8))
        assert parser_events(TagParser, page) == parser_events(HTMLParser, page), page


def test_only_irregular_and_raw_text_tags_fall_back_to_stdlib_parser(monkeypatch):
    fallback_tags = []

    def parse_starttag(parser, start, original_parse=HTMLParser.parse_starttag):
        end = original_parse(parser, start)
        fallback_tags.append(parser.rawdata[start:end])
        return end

    monkeypatch.setattr(HTMLParser, "parse_starttag", parse_starttag)
    parse_blocks(
        f"<ul id=menu>{LINKS}</ul><script>1<b</script><div class = odd>{ARTICLE_HTML}<br/></div>"
    )
    assert fallback_tags == ["<script>", "<div class = odd>"]


def test_zone_lookup_skips_elements_without_naming_attributes(monkeypatch):
    monkeypatch.setattr(
        html_blocks, "_own_zone", own_zone_spy := Mock(wraps=html_blocks._own_zone)
    )
    blocks = parse_blocks(
        f'<nav>{LINKS}</nav><main>{ARTICLE_HTML}<p class="ad">{READER_COMMENT}</main><p>{FIRST_PARAGRAPH}'
    )
    expected_zones = ["furniture"] * 4 + ["article"] * 4 + ["furniture", "unmarked"]
    assert [block.zone for block in blocks] == expected_zones
    own_zone_spy.assert_called_once_with("p", "ad")


def test_collapses_only_ascii_whitespace(rng):
    for _ in range(500):
        text = "".join(
            rng.choices("a  \t\n\v\f\r\x1c\x85\xa0\u2003", k=rng.randrange(9))
        )
        expected = [re.sub(r"[\t-\r ]+", " ", text).strip(" ")] if text.strip() else []
        assert [block.text for block in parse_blocks(f"<p>{text}</p>")] == expected


def test_extracts_articles_from_sample_pages(spark, larger_sample):
    expected = []
    for page_id, url, page in read_corpus_table(
        spark, larger_sample, "pages"
    ).collect():
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        [row[:4] for row in page_texts(spark, larger_sample).collect()], expected
    )


def test_empty_input(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []
