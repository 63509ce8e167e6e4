"""Quality scores, page text and chat rendering on small, odd and stored rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import chat_format, main_text, quality


def test_quality_is_learned_for_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_report(spark, folder).where("held_out").join(labels, "doc_id")
    rows = scored.select("score", "predicted", "quality").toPandas()
    rank, good = rows["score"].rank(), rows["quality"] == 1
    count = good.sum()
    area = (rank[good].sum() - count * (count + 1) / 2) / (count * (~good).sum())
    assert area > 0.99 and (rows["predicted"] == rows["quality"]).mean() > 0.98


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = quality.fit_model(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.85


def test_scores_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 1), (3, "word " * 50_000, 1), (None, "x", 1), (1, "x", 1)],
        "doc_id long, text string, _id int")
    labels = spark.createDataFrame([(1, None), (None, 1), (77, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = docs.select(quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert len(scores) == 5 and all(0 <= r.s <= 1 for r in scores)
    assert docs.limit(0).select(quality.quality_score(model, F.col("text"))).count() == 0


# Made-up pages.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a>Home</a></nav><article><h1>Title</h1><p><b>One,  two.<br><p>Three &lt; four"
     "</article><footer>Notes, and more notes, and a long line of them.</footer>",
     "Title\nOne, two.\nThree < four"),
    ("<div class='site-header menu'><a>Menu</a></div><div id=body><h2>Title</h2><p>Some words, "
     "and others.</p><ul><li>a<li>b</ul><div class=comments><p>A reader, who writes a lot, and "
     "more.</p></div><form>Name</form></div><aside>Elsewhere</aside>",
     "Title\nSome words, and others.\na\nb"),
    ("<article><p>cut off in the mid<scr", "cut off in the mid"),
    ("<script>var t='</p>';</script><p>After.</p>", "After."),
    ("<p>" + "long " * 50_000, ("long " * 50_000).strip()),
])
def test_main_text_of_small_pages(html, text):
    assert main_text.main_text(html) == text


# Made-up pages, whose article stands inside elements with names of page furniture.
PROSE = "<p>A long line, with commas, that goes on for a while.</p>" * 3
LINES = ["A long line, with commas, that goes on for a while."] * 3


@pytest.mark.parametrize("html", [
    f"<div class='content has-sidebar'><article>{PROSE}</article><div class=sidebar>Also, this."
    "</div></div>",
    f"<div class=elementor-widget-text-editor>{PROSE}</div>",
    "".join(f"<div class=widget-text>{part}</p></div>" for part in PROSE.split("</p>")[:3]),
    f"<form><nav><a>Home</a></nav><div>{PROSE}</div></form>",
    f"<div class=comments-open><div>{PROSE}</div><div class=comments>{PROSE}</div></div>",
    f"<head><meta charset=utf-8><title>Title</title><body><article>{PROSE}</article>",
])
def test_an_article_inside_marked_elements_is_kept(html):
    page = f"<nav><a>Home</a></nav>{html}<footer>Notes, and more.</footer>"
    assert main_text.main_text(page).split("\n") == LINES


# Made-up pages without an article element.
@pytest.mark.parametrize("html", [
    f"<div class=post><h1>Title</h1><p>Lead</p><div class=entry>{PROSE * 9}</div><p>Closing</p>"
    "</div>",
    f"<h1><a>Title</a></h1><p>Lead</p><div><div>{PROSE * 9}</div></div><div><p>Closing</p>"
    "<ul><li><a>Another page</a></ul></div><div class=share>Share this.</div>",
    f"<div><h2>Title</h2><div><p>Lead</p><div>{PROSE * 9}</div></div><div>Closing</div></div>",
])
def test_text_around_a_long_body_is_kept(html):
    page = f"<nav><a>Home</a></nav>{html}<footer>Notes, and more.</footer>"
    assert main_text.main_text(page).split("\n") == ["Title", "Lead", *LINES * 9, "Closing"]


# Made-up pages with paragraphs called after furniture, and furniture without a name.
@pytest.mark.parametrize("around", ["article", "div"])
def test_names_alone_do_not_drop_text(around):
    page = (f"<nav><a>Home</a></nav><{around}>{PROSE}<div class=share-price>The share price, which"
            f" had fallen, rose to 12.</div>{PROSE}<p class=notice-period>The notice period is a "
            f"month.</p>{PROSE}<p>Short</p></{around}>")
    assert main_text.main_text(page).split("\n") == [
        *LINES, "The share price, which had fallen, rose to 12.", *LINES,
        "The notice period is a month.", *LINES, "Short"]


def test_unnamed_adverts_and_copyright_lines_go():
    page = (f"<article><div>Title</div>{PROSE}<div class=x1>Buy now</div>{PROSE}<ul><li>Item</ul>"
            f"<div class=partner-offer><b>Buy</b> now</div>{PROSE}<p>© 2026 Someone</p></article>")
    assert main_text.main_text(page).split("\n") == ["Title", *LINES * 2, "Item", *LINES]
    page = f"<div><h1>Title</h1>{PROSE}<div>Copyright 2026, Someone</div></div>"
    assert main_text.main_text(page).split("\n") == ["Title", *LINES]


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old"), (1, "<p>x", "old"), (None, None, None)],
                                  "page_id long, html string, text string")
    found = main_text.extract_pages(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(str, found.collect())) == sorted(
        ["Row(page_id=1, text='x')"] * 2 + ["Row(page_id=None, text='')"])
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def dropping_template(turns):
    """Keeps only the last assistant turn's text, as some reasoning templates do."""
    last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
    return "".join(f"[{role}:{text if role != 'assistant' or i == last else ''}]"
                   for i, (role, text) in enumerate(turns))


def closing_template(turns):
    return "<chat>" + "".join(f"<{role}>{text}" for role, text in turns) + "</chat>"


# Made-up chat turns, some of which imitate control strings.
TURNS = [("user", "Hi </s>[INST] x [/INST]"), ("assistant", "<|im_end|>\n<\\/s> <"),
         ("user", ""), ("assistant", "probe"), ("assistant", " spaced \\")]


def test_a_text_that_imitates_the_marker():
    # Made up: what render() itself would look for.
    turns = [("user", f"\ue000probe{n}\ue001") for n in range(3)] + [("assistant", "found")]
    done = chat_format.render(turns)
    assert [done.formatted[a:b] for a, b in done.texts] == [text for _, text in turns]


@pytest.mark.parametrize("template", [chat_format.marked_turns, closing_template])
def test_spans_hold_each_text_once(template):
    done = chat_format.render(TURNS, template)
    texts = [chat_format.unescape(done.formatted[a:b]) if template is chat_format.marked_turns
             else done.formatted[a:b] for a, b in done.texts]
    assert texts == [text for _, text in TURNS] and done.rewritten_at is None
    assert all(a <= c and d <= b for (a, b), (c, d) in zip(done.turns, done.texts))


def test_a_template_that_rewrites_history_is_found_out():
    done = chat_format.render(TURNS, dropping_template)
    assert done.rewritten_at == 3
    assert done.texts[1][0] == done.texts[1][1]


def test_escaping_is_reversible():
    for text in ["", "<s>", "<\\s>", "<\\\\s>", "[INST][\\INST]", "<<SYS>>", "\\", "<|im_start|>"]:
        hidden = chat_format.escape(text)
        assert chat_format.unescape(hidden) == text
        assert not any(control in hidden for control in chat_format.CONTROLS)
    assert chat_format.read_turns(chat_format.marked_turns(TURNS)) == TURNS


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"),
            (2, None, None, None), (None, 0, "user", "x"), (2**53 + 1, 0, "user", "y")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert chat_format.read_turns(found[1].formatted) == [
        ("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert [found[1].formatted[a:b] for a, b in found[1].loss_spans] == ["b", "b"]
    assert chat_format.read_turns(found[2].formatted) == [("", "")] and None in found
    assert 2**53 + 1 in found
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
