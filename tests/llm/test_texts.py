"""Personal data, page texts, quality rules and chat formatting on small made-up inputs."""

import hashlib
import os
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordstats.llm.chat_format import CONTROL, escape, format_turns, read_conversations, unescape
from recordstats.llm.disclosure import generalised, identifiers, passes_luhn, sanitise
from recordstats.llm.quality_rules import drop_poor_texts, held_out
from recordstats.llm.site_templates import extract_text, main_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_identifiers(text):
    """The same rules, written down one by one."""
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield kind, *m.span()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b.c", "1", "25", "256", "+", "+49", " ", "-", "(", ")", "x@y.z", "4111 1111 1111 1111", "é"]), max_size=25))
def test_identifiers_follow_the_plain_patterns(parts):
    text = "".join(parts)
    assert [tuple(s) for s in identifiers(text)] == list(_plain_identifiers(text))


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_terms_that_give_an_identifier_away_are_removed(spark):
    # Made up: the nickname stands beside one address in many contexts and once alone.
    draw = random.Random(2)
    word = lambda: "w" + str(draw.randrange(500))
    rows = [(i, f"{word()} {word()} {word()} zorblax q@example.org {word()} {word()} {word()}") for i in range(8)]
    rows += [(100 + i, " ".join(word() for _ in range(30))) for i in range(200)]
    rows += [(900, "seen: Zorblax, again"), (901, None), (902, "")]
    found = {r.id: r for r in sanitise(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()}
    assert len(found) == len(rows)
    assert found[900].text == "seen: <term>, again"
    assert found[0].text.count("<email>") == 1 and "zorblax" not in found[0].text
    assert found[901].text == found[902].text == "" and found[100].spans == []


def test_a_name_in_a_fixed_signature_is_removed_but_not_the_words_of_one_copied_text(spark):
    # Made up: one signature under different messages, and one notice that is copied with a word changed.
    draw = random.Random(3)
    some = lambda n: " ".join("w" + str(draw.randrange(500)) for _ in range(n))
    notice = some(80) + " quembly m@example.net " + some(80)
    rows = [(i, f"{some(20)} Regards Mirka Zorblax z@example.org Acme Ltd Berlin") for i in range(8)]
    rows += [(100 + i, f"{notice} v{i}") for i in range(8)] + [(200 + i, some(30)) for i in range(200)]
    rows += [(900, "seen: Zorblax"), (901, "seen: quembly")]
    found = {r.id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[900] == "seen: <term>" and "Zorblax" not in found[0]
    assert found[901] == "seen: quembly"


def test_overlapping_spans_are_replaced_once():
    text = "call +49 30 1234567 or 10.0.0.1"
    assert generalised(text, identifiers(text)) == "call <phone> or <ip>"


def test_page_text_leaves_furniture_out():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
    <article><h1>A &amp; B</h1><p>One <b>bo</b>ld
    line<p>Two&nbsp;x<script>if (a < b) "</p>"</script><div class="ad">Buy</div></article>
    <section class="comments"><p>Reader</p></section><footer>End</footer></body></html>"""
    assert main_text(page) == "A & B One bold line Two x"
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_a_class_word_does_not_remove_the_article_or_its_heading():
    story = "<p>" + "story " * 20 + "</p>"
    told = " ".join(["story"] * 20)
    assert main_text(f'<div class="content has-sidebar">{story}</div><div class="sidebar">Links</div>') == told
    assert main_text(f'<article class="post comments-open">{story}</article><p>Other</p>') == told
    assert main_text(f'<form id="page"><div class="with-menu">{story}<div class="menu">Menu</div></div></form>') == told
    assert main_text(f'<article><div class="entry-header"><h1>Title</h1></div>{story}</article>') == f"Title {told}"
    assert main_text(f'<article><p>Short</p><div class="comments">{story}</div></article>') == "Short"


def test_articles_inside_furniture_are_no_main_text():
    teasers = '<section class="comments"><article>Reader</article></section><aside><article>Teaser</article></aside>'
    assert main_text(f"<article><p>A long enough story</p></article>{teasers}") == "A long enough story"
    assert main_text(f"<div><p>A long enough story</p></div>{teasers}") == "A long enough story"


def test_text_that_recurs_on_a_host_is_a_template(spark):
    pages = [(i, f"http://a.example/{i}", f"<body><div>Read our <i>terms</i></div><div><p>Story {i}</p></div></body>") for i in range(12)]
    pages += [(20, None, "<p>No host</p>"), (21, "http://b.example/", None)]
    found = {r.id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(12)} | {20: "No host", 21: ""}


def _graded(n):
    """Made up: good texts are prose, poor ones are shouted signs."""
    draw = random.Random(4)
    for i in range(n):
        good = i % 3 > 0
        words = ["".join(draw.choice("abcdefgh" if good else "AB#$%1") for _ in range(draw.randrange(2, 8))) for _ in range(60)]
        yield i, " ".join(words) + ".", int(good)


def test_quality_of_held_out_texts(spark):
    rows = list(_graded(600))
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows] + [(7000, None, None)], "doc_id bigint, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    kept = drop_poor_texts(docs, labels, 0.7)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.where(held_out(F.col("doc_id"))).collect()}
    asked = [r.doc_id for r in docs.where(held_out(F.col("doc_id"))).where("text is not null").collect()]
    assert sum((i in ids) == (i % 3 > 0) for i in asked) >= 0.95 * len(asked)


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert drop_poor_texts(docs, labels, 0.5).count() == 2 and drop_poor_texts(docs, labels, 0.7).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "<", "\\", "s>", "/s>", "[", "INST]", "a"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_complete(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


def test_conversations_read_back_as_they_were(spark):
    # Made up: turns that hold control strings, escapes, nulls and emoji.
    turns = [
        (1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<\\s> ok 🙂</s>"), (1, 2, "user", None), (1, 3, "assistant", " two\n"),
        (2, 0, None, "x"),
    ]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    formatted = format_turns(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), ranks)
    found = {r.conv_id: r for r in read_conversations(formatted, ranks).collect()}
    for conv in (1, 2):
        own = [t for t in turns if t[0] == conv]
        said = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learned = "".join(text or "" for *_, role, text in own if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_block_on_ten_pages_goes_however_large_the_host_is(spark):
    """The pages are made up: of 200 on one host, 12 share a section's block and 4 share a sentence."""
    page = "<html><body><div><p>Story {0} tells of matter {0}.</p>{1}</div></body></html>"
    shared = lambda i: "<div><p>From our harbour desk</p></div>" if i < 12 else "<p>So it goes</p>" if i < 16 else ""
    pages = [(i, "http://news.example/a", page.format(i, shared(i))) for i in range(200)]
    found = {r.id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i} tells of matter {i}." + (" So it goes" if 12 <= i < 16 else "") for i in range(200)}
