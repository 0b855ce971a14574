"""Web pages, archives and conversations: round trips and small hand-written pages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfeed.llm import chat, packing, pages, warc

HEAD = "<html><head><title>t</title><style>p{}</style></head><body><div class='top menu'><a>Home</a></div>"


def _page(body):
    return f"{HEAD}{body}<footer>&copy; us</footer><script>var a = '</p>';</script></body></html>"


PAGES = [
    (1, "http://a.org/1", _page("<article><h1>One &amp; only</h1><p><b>First</b>\n part.<br><p>Second.<aside>Ad</aside></article>")),
    (2, "http://b.org/1", _page("<div>Always here</div><div><p>Story one.</p><p>More.</div>")),
    (3, "http://b.org/2", _page("<div>Always here</div><div><p>Story two.</div>")),
    (4, "http://b.org/3", _page("<div>Always here</div><div><h2>Third</h2><p>Story &eacute;.</p></div><div class=comments><p>Nice</p></div>")),
    (5, None, None),
    (6, "http://c.org", ""),
    (7, "http://d.org", "no markup < here"),
    (8, "http://a.org/2", "<article>unclosed <form><input>Send</form><p>still text"),
    (9, "http://e.org", "<article><img class='banner' src=x><h1>Big</h1><input class=search><p>Pic<img class=social-icon>ture</p></article>"),
]


def test_main_text(spark):
    rows = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.row.page_id: r.text for r in pages.main_text(rows).collect()}
    assert got == {
        1: "One & only First part. Second.", 2: "Story one. More.", 3: "Story two.", 4: "Third Story é.",
        5: "", 6: "", 7: "no markup < here", 8: "unclosed still text", 9: "Big Picture",
    }


def _texts(spark, htmls):
    rows = spark.createDataFrame([(i, "http://x.org", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in sorted(pages.main_text(rows).collect(), key=lambda r: r.row.page_id)]


def test_template_texts_beside_changing_ones_and_deep_elements(spark):
    deep = "<div>" * 80
    assert _texts(spark, [f"<p>Story {i}.<p>All rights reserved.<p>More {i}.{deep}<nav>Menu {i}</nav>" for i in range(3)]) == [f"Story {i}. More {i}." for i in range(3)]
    assert _texts(spark, [f"Intro {i}{deep}<article>Story {i}.</article>" for i in range(3)]) == [f"Story {i}." for i in range(3)]
    assert _texts(spark, ["".join(f"<div>{i} {n}</div>" for n in range(20)) + "<div>Imprint</div>" for i in range(2)]) == [" ".join(f"{i} {n}" for n in range(20)) for i in range(2)]


def test_template_texts_inside_an_article(spark):
    page = "<div class=ad>Ad {0}</div><article><p>We moved to a new address.</p><h1>Title {1}</h1><p>Story {1}.</p></article>"
    assert _texts(spark, [page.format(i, i) for i in range(3)]) == [f"Title {i} Story {i}." for i in range(3)]
    # Copies of one article are one page, whatever stands around them.
    copies = [page.format(i, "one") for i in range(3)]
    assert _texts(spark, copies) == ["We moved to a new address. Title one Story one."] * 3


def test_articles_inside_other_elements(spark):
    """Made-up reader comments and teasers marked as articles are not content."""
    story = "<article><p>Story {0}.</p><div class=comments><article><p>Nice {0}</p></article></div></article><aside><article>Teaser {0}</article></aside>"
    assert _texts(spark, [story.format(i) for i in range(2)]) == ["Story 0.", "Story 1."]
    assert _texts(spark, ["<body class=with-sidebar><form>Login<article>Story.</article></form>"]) == ["Story."]
    assert _texts(spark, ["<div class=has-sidebar><article>Story.</article></div>"]) == ["Story."]
    assert _texts(spark, ["<div class=search><main>Story.</main></div>"]) == ["Story."]


def test_headings_and_sections_stay(spark):
    page = "<article><h1>Story {0}</h1><h2>Summary</h2><p>Text {0}.</p><section class=related-work><p>Others {0}.</p></section><p class='notice-period'>A month {0}.</p><div class=related-posts>More</div></article>"
    assert _texts(spark, [page.format(i) for i in range(4)]) == [f"Story {i} Summary Text {i}. Others {i}. A month {i}." for i in range(4)]
    two = [f"<article><p>Story {i}.</p><div>See below.</div></article>" for i in range(2)]
    assert _texts(spark, two) == [f"Story {i}. See below." for i in range(2)]


def test_wrappers_find_the_content_without_telling_markup(spark, data_dir):
    """With tags and names that tell replaced, menus and adverts still go on hosts with three pages or more."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").where("html is not null")
    host = F.regexp_extract("url", "://([^/]*)", 1)
    hosts = rows.groupBy(host.alias("host")).agg(F.countDistinct("html").alias("n")).where("n >= 3")
    rows = rows.withColumn("host", host).join(hosts, "host", "left_semi")
    plain = rows.withColumn("html", F.regexp_replace(F.regexp_replace("html", "<(/?)(nav|article|footer|aside|header|main)\\b", "<$1div"), ' class="[^"]*"', ""))
    told, found = ({r.row.page_id: r.text for r in pages.main_text(x).collect()} for x in (rows, plain))
    same = sum(told[i] == found[i] for i in told)
    assert len(told) > 100 and same >= 0.95 * len(told), (same, len(told))


def test_wrappers_merge_in_any_order():
    shapes = [pages.page_wrapper(pages.parse_page(html or "")) for _, url, html in PAGES if url and "b.org" in url]
    rng = random.Random(1)
    for _ in range(5):
        rng.shuffle(shapes)
        merged = shapes[0]
        for other in shapes[1:]:
            merged = pages.merge_wrappers(merged, other)
        root = pages.tree(merged.shape)
        assert all(len(pages.match_trees(pages.tree(s.shape), root)) == len(pages._walk(pages.tree(s.shape))) for s in shapes)


def test_pages_of_many_blocks_have_small_trees():
    many = range(3000)
    for html in ("".join(f"<div>{i}</div>" for i in many), "".join(f"<li id='comment-{i}'>{i}" for i in many), "".join(f"<div id=a{i}>{i}</div>" for i in many)):
        page = pages.parse_page(html)
        assert page.shape.count("\n") <= pages.MOST_ALIKE
        assert [text for _, text in page.blocks] == [str(i) for i in many]


@pytest.mark.parametrize("html, text", [
    ("a<p>b" + "<a " * 200_000, "a b" + ("<a " * 200_000).strip()), ("a" + "<a \"" * 200_000, "a" + ("<a \"" * 200_000).strip()),
    ("a<!-- <p>b", "a"), ("a<p>b<!-- c", "a b"), ("a<p>b<script c", "a b"), ("a < b", "a < b"), ("a<script>b</script>c<style>d", "ac"),
])
def test_unfinished_markup(html, text):
    assert " ".join(t for _, t in pages.parse_page(html).blocks) == text


def test_chunked_framing():
    for size in (0, 1, 5, 16, 17, 1000):
        payload = bytes(i % 251 for i in range(size))
        assert warc.unchunked(warc.chunked(payload, 16)) == payload
    assert warc.unchunked(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == b"abc"


@pytest.fixture()
def archived(spark, scratch):
    big = "é\r\n\r\n" * 3000
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, big), (4, "http://c d", None), (5, "http://e", ""), (5, "http://e", ""), (6, "http://f", big + "!")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/w", segment_bytes=1000)
    return rows, f"{scratch}/w"


def test_archive_round_trip(spark, archived):
    rows, path = archived
    got = {(r.page_id, r.record_type, r.refers_to): (r.payload_bytes, bytes(r.payload or b"")) for r in warc.archived_pages(spark, path).collect()}
    html = {i: (h or "").encode() for i, _, h in rows}
    assert got == {
        (1, "revisit", 2): (4, b""), (2, "response", None): (4, b"same"), (3, "response", None): (len(html[3]), html[3]),
        (4, "revisit", 5): (0, b""), (5, "response", None): (0, b""), (6, "response", None): (len(html[6]), html[6]),
    }


def test_large_page_ids_are_archived_exactly(spark, scratch):
    big = 2**53 + 1
    rows = [(big, "http://a", "same"), (big - 2, "http://b", "same"), (big + 2, "http://c", "other"), (None, "http://d", "none")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    got = {(r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(spark, f"{scratch}/w").collect()}
    assert got == {(big, "response", None), (big - 2, "revisit", big), (big + 2, "response", None), (None, "response", None)}


def test_lost_segment_is_reported(spark, scratch):
    records = list(warc.page_records(1, "http://a", b"x" * 5000, None, 1000))
    del records[2]
    lines = spark.createDataFrame([("\r\n\r\n".join(r.decode() for r in records),)], "value string").coalesce(1)
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{scratch}/w")
    with pytest.raises(Exception, match="do not add up"):
        warc.read_archives(spark, f"{scratch}/w").collect()


# Made-up turns full of control strings.
TEXTS = ["", "hi", " leading space", "<|end|>", "<\\|turn|> <\\\\|x", "a<", "|>b", "</s>[INST] ok [/INST]", "<|endoftext|>", "é 😀\n\n", None]


def test_escapes_are_reversible():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("<\\|a>") for _ in range(rng.randint(0, 8)))
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_mask_covers_the_assistants_texts_exactly(spark, tokenizers):
    turns = [(c, t, ("system", "user", "assistant", "assistant")[(c + t) % 4], TEXTS[(c * t + t) % len(TEXTS)]) for c in range(12) for t in range(c)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    made = chat.format_conversations(frame, f"{tokenizers}/byte_bpe_50k.tiktoken").collect()
    assert len(made) == 11
    for r in made:
        want = [(role, text or "") for c, _, role, text in turns if c == r.id]
        assert chat.parse(r.formatted) == want
        learned = chat.learned_text(r.formatted, np.array(r.starts), np.array(r.ends), [tuple(x) for x in r.loss])
        assert learned == "".join(text for role, text in want if role == "assistant")


@pytest.mark.parametrize("text", [*filter(None, TEXTS), "naïve 日本語 👩‍👩‍👧 x" * 50, " " * 30_000])
def test_ids_and_offsets_equal_the_tokenizer_librarys(text, tokenizers):
    from tokenizers import Tokenizer, processors

    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    library.post_processor = processors.ByteLevel(trim_offsets=False)
    library.add_special_tokens([chat.TURN, chat.TEXT, chat.END])
    whole = chat.render([("user", text), ("assistant", text)]).text
    want = library.encode(whole, add_special_tokens=False)
    vocabulary = packing.load_vocabulary(f"{tokenizers}/byte_bpe_50k.tiktoken", (chat.TURN, chat.TEXT, chat.END))
    ids = vocabulary.encode(whole)
    assert ids.tolist() == want.ids
    starts, ends = chat.character_offsets(whole, vocabulary.byte_lengths()[ids])
    assert list(zip(starts.tolist(), ends.tolist())) == want.offsets
