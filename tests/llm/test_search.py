"""Benchmark search, licences and page text."""

import random
import re

from pyspark.sql import functions as F

from carlake.llm import decontamination, jobs, licenses, page_text
from tests.llm.builders import documents, odd_documents, prose


def distance(item, text):
    """Least edit distance of the item to any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_by_bits():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (9, 30))
        assert decontamination.best_match(item, text, 99)[0] == distance(item, text)


def test_changed_items_are_found_and_others_not(spark):
    items = [prose(i, 30) for i in range(5)]
    changed = items[1][:50] + "X" + items[1][52:90] + items[1][91:]
    rows = [(1, prose(50, 99) + items[0].upper() + prose(51, 9), "a"), (2, f"{prose(52, 9)} {changed}", "a"),
            (3, items[2][:len(items[2]) // 2], "a"), (4, prose(53, 500), "a"), (5, None, "a")]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None), (10, "of")],
                                      "item_id long, text string")
    found = decontamination.find_items(documents(spark, rows), benchmark).collect()
    hits = {r.doc.doc_id: [(h.item_id, h.distance) for h in r.hits] for r in found}
    assert hits[1] == [(0, 0)] and hits[2][0][0] == 1 and 1 <= hits[2][0][1] <= 4
    assert hits[3] == hits[4] == hits[5] == []
    docs = odd_documents(spark)
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_and_items_without_blanks_are_found(spark):
    # Made-up questions.
    items = ["Who is Zorba?", "art", "水の沸点は何度ですか", "在标准大气压下水的沸点是多少摄氏度请写出你的答案", "photosynthesis means what", " "]
    texts = ["so: who is  zorba? he", "a party, smart", "modern art.", "問題：水の沸点は何度ですかと聞く", "题目在标准大气压下水的沸点是多少摄氏变请写出你的答案吧",
             "Photosynthesis meens what"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), benchmark)
    hits = {r.doc.doc_id: [(h.item_id, h.distance) for h in r.hits] for r in found.collect()}
    assert hits == {0: [(0, 0)], 1: [], 2: [(1, 0)], 3: [(2, 0)], 4: [(3, 1)], 5: [(4, 1)]}


def test_items_of_several_passes_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1)
    items = [prose(i, 12) for i in range(4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [(1, f"{items[3]} {items[0]}", "a"), (2, None, "a"), (3, items[2], "a")])
    found = {r.doc.doc_id: {h.item_id for h in r.hits} for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {1: {0, 3}, 2: set(), 3: {2}}


def test_licence_places_as_by_plain_search(spark):
    phrases = [n.phrase.split() for n in licenses.BASE]
    texts = ["Released under the MIT License. x", "CC BY-NC, cc-by-nc; CC\nBY NC", "apache licenseé version 2", None, "",
             "Licensed under the Apache License, Version 2.0, or under the mit license", "mit under the license",
             "GNU General Public License, version 3", prose(1, 3000) + " under the MIT license"]
    rows = licenses.scan_licenses(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.doc.text or ""))
        assert r.n_words == len(words)
        assert r.places == sorted(i for p in phrases for i in range(len(words)) if words[i:i + len(p)] == p)
    labels = {r.doc.doc_id: (r.base_labels, r.labels) for r in rows}
    assert labels[5] == (["apache-2", "mit"],) * 2 and labels[7] == ([], ["gpl-3"]) and labels[6] == ([], [])


def test_usual_notices_get_their_labels(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation{} version {} of the License.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction')
    texts = {gpl.format(", either", 3): "gpl-3", gpl.format("; either", 2): "gpl-2", gpl.format(",", 2): "gpl-2",
             gpl.format(";", 3): "gpl-3", mit: "mit", "Mozilla Public License Version 2.0": "mpl-2",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
             "the Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
             mit + " Released under the MIT license": "mit"}
    rows = licenses.scan_licenses(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc.text: r.labels for r in rows} == {t: [label] for t, label in texts.items()}
    assert [r.base_labels for r in rows if r.base_labels] == [["mit"]] and all(r.score > 0.5 for r in rows)


def test_main_text_of_a_made_up_page():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
      <nav><ul><li><a href=/a>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>First <b>bold
      text.<br>More<p>Second.</p><div class="ad">Buy</div><p>Third &lt;x&gt;.</p></article>
      <div id="comments"><p>Nice post, a long comment by a reader</p></div><aside>Side</aside>
      <form><input>Mail</form><footer>&copy; 2020</footer></body></html>"""
    assert page_text.main_text(page) == "Head & line\n\nFirst bold text. More\n\nSecond.\n\nThird <x>."
    assert page_text.main_text(None) == page_text.main_text("<nav>a</nav>") == ""
    assert page_text.main_text("just text") == "just text"


def test_all_of_an_article_is_kept():
    # Made-up pages.
    links = "".join(f"<li><a href=/{i}>Source {i}</a>" for i in range(5))
    page = f"""<p>Beside</p><main><h1>Head</h1><article><p>First part.</p><ul>{links}</ul><p>Second, longer part.</p>
      </article><article>Another</article></main><ul>{links}</ul>"""
    sources = [f"Source {i}" for i in range(5)]
    assert page_text.main_text(page).split("\n\n") == ["Head", "First part.", *sources, "Second, longer part.", "Another"]
    assert page_text.main_text(f"<p>Short</p><ul>{links}</ul><p>Some more text</p>") == "Some more text"


def test_wrappers_are_not_taken_for_what_their_class_names():
    # Made-up pages.
    article = "<article><p>The text.</p></article>"
    comments = "<div id=comments><article class=comment>A reader's comment, longer than the text</article></div>"
    for wrapper in ("site has-sidebar", "post comments-open", "widget", "main-sidebar"):
        for body in (article, "<p>The text.</p>"):
            page = f"<div class='{wrapper}'>{body}<div class='cookie-notice'>Cookies</div></div><div class=ad>Buy</div>"
            assert page_text.main_text(page) == "The text."
        assert page_text.main_text(f'<div class="{wrapper}">{article}{comments}</div>') == "The text."
    assert page_text.main_text(f"<form>{article}<input></form>{comments}") == "The text."
    teaser = "<div class=sidebar><article>Read on</article></div>"
    assert page_text.main_text(f"<div><p>A text without an article element.</p></div>{teaser}") == (
        "A text without an article element.")


def test_pages_with_tags_left_out_and_ordinary_names_in_articles():
    # Made-up pages.
    assert page_text.main_text("<html><head><title>T</title><meta charset=utf-8><body><p>The text.") == "The text."
    assert page_text.main_text("<head><link rel=x><p>The text.") == page_text.main_text("<head>The text.") == "The text."
    parts = ["<p class=share-price>The share price fell.</p>", "<section class=social-history><p>A social history.</p></section>"]
    beside = ["<div class=social-links><a href=/>Tell others</a></div>", "<div class='share'>Share this</div>",
              "<div class=ad-slot>Buy</div>", "<div class=newsletter-signup>Our newsletter</div>"]
    page = f"<article><h1>Head</h1>{beside[0]}{parts[0]}{beside[1]}{beside[2]}{parts[1]}{beside[3]}</article><p>Beside"
    assert page_text.main_text(page) == "Head\n\nThe share price fell.\n\nA social history."


def test_page_report(spark, scratch_dir):
    # Made-up pages, among them an empty and a repeated one.
    rows = [(1, "u", "<p>é\n x</p>"), (2, None, None), (3, "v", ""), (3, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("main", F.lit(1))
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    found = sorted(map(tuple, jobs.extract_page_text(spark, scratch_dir).collect()), key=str)
    assert found == [(1, "u", "é x", 3), (2, None, "", 0), (3, "v", "", 0), (3, "v", "", 0)]
    assert page_text.extract_text(pages.limit(0)).count() == 0
