"""Corpus operators against brute force, the libraries themselves and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest

from paycast.llm import contamination, languages, licenses, near_duplicates, pages, pieces, quality, quotes, token_files, urls
from paycast.llm.text import find_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


# Made-up texts with the odd cases every operator has to take.
ODD = [None, "", " \n\t", "!?", "Straße 12, ÉTÉ x", "a", "under the MIT License", "x" * 5000, "one two\nthree", "one two\nthree"]


def documents(spark, texts):
    rows = [(i, t, "keep") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.mark.parametrize("spaced", [True, False])
def test_words_follow_their_rule(spaced):
    words = find_words(pa.array(ODD, pa.string()), spaced=spaced)
    rule = SPACED if spaced else WORD
    got = [[words.text(i) for i in range(words.first[t], words.first[t + 1])] for t in range(len(ODD))]
    assert got == [rule.findall(lowered(t)) for t in ODD]


def test_license_phrases_at_every_place(spark):
    texts = [*ODD, "CC-BY-NC and cc by nc; Apache License, Version 2.0", "mit license under the mit",
             "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated"
             " documentation files, to deal in the software without restriction"]
    got = {r.doc_id: r.spans for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [(s.label, s.first) for s in got[10]] == [("apache-2", 7), ("cc-by-nc", 0), ("cc-by-nc", 4)]
    assert got[11] == [] and [s.label for s in got[12]] == ["mit"] and not got[12][0].phrase
    assert licenses.find_licenses(documents(spark, [])).count() == 0


def test_the_best_matching_license_wins(spark):
    texts = dict(licenses.license_texts())
    gnu = licenses.NOTICES[0][1]
    shared = "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."
    cases = [("general public license " * 3, []), (gnu, ["gpl"]), (gnu.replace("General", "Affero General"), ["agpl"]),
             (gnu.replace("General", "Lesser General"), ["lgpl"]), (shared, ["cc-by-nc-sa"]), (texts["mit"][-500:], ["mit"]),
             *((text, [label]) for label, text in texts.items()), (texts["bsd"] + " word " * 50 + texts["mit"], ["bsd", "mit"]),
             (" ".join(w for i, w in enumerate(texts["isc"].split()) if i % 12), ["isc"])]
    got = {r.doc_id: r.spans for r in licenses.find_licenses(documents(spark, [text for text, _ in cases])).collect()}
    assert [sorted({s.label for s in got[i] if not s.phrase}) for i in range(len(cases))] == [labels for _, labels in cases]


def test_license_report_equals_brute_force(spark, tmp_path):
    pick = random.Random(6)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = ODD + [" ".join(pick.choices([*phrases, "the", "Under the", "MIT", "license", "CC-BY", "nc", "x,"], k=12)) for _ in range(200)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in licenses.license_scan(spark, str(tmp_path)).collect():
        words = WORD.findall(lowered(texts[row.doc_id]))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places, labels = [i for i, _ in found], {label for _, label in found}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1 and (row.score == 1 or not found)


def test_language_of_held_out_documents(spark, sf_dir):
    found = languages.document_languages(spark, os.path.dirname(sf_dir) + "/sf0.01").where("held_out")
    docs = spark.read.parquet(sf_dir + "/documents.parquet").select("doc_id", "lang")
    pairs = [(r.lang, r.lang_pred) for r in found.join(docs, "doc_id").collect()]
    assert np.mean([a == b for a, b in pairs]) > 0.97


def test_language_mixture_and_texts_without_letters(spark):
    # Two made-up languages.
    learn = spark.createDataFrame([("abab baba abba " * 20, "ab"), ("xyxy yxyx xyyx " * 20, "xy"), ("zz", None)], "text string, lang string")
    model = languages.fit_languages(learn)
    texts = [None, "", "12 !", "abba abab baba", "abba abab baba xyyx xyxy " * 10]
    got = languages.identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "ab", "ab"]
    assert got[4].languages == ["ab", "xy"] and abs(got[4].score - 0.6) < 0.05
    nothing = languages.fit_languages(learn.where("lang = 'none'"))
    assert {r.lang_pred for r in languages.identify_languages(documents(spark, texts), nothing).collect()} == {"und"}


def brute_groups(rows):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = SPACED.findall(lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {doc: (len(sets[i]), rows[root(i)][0]) for i, (doc, _) in enumerate(rows)}


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(4)
    # A made-up text with many copies, each with a few words changed.
    base = [f"w{pick.randint(0, 300)}" for _ in range(150)]
    copies = [" ".join(f"z{pick.randint(0, 99)}" if pick.random() < rate else w for w in base)
              for rate in pick.choices([0, 0.005, 0.01, 0.02, 0.04], k=120)]
    texts = [*ODD, *copies, *copies[:20]]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(list(enumerate(texts)))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_repeated_rows(spark):
    # Made-up texts: two that are alike share changes to the first, and each of their rows is given many times.
    words = [f"w{i}" for i in range(204)]
    shared = [f"s{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    texts = [words, [*shared[:170], "x", *shared[171:]], [*shared[:180], "y", *shared[181:]]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows + rows[1:] * 9, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows)
    assert [r.component_id for r in got if r.doc_id == 2] == [1] * 10


def test_one_row_of_each_group_is_left(spark):
    # Made-up rows: a repeated row, an id shared by a copy and another text, and copies without an id.
    first, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(5, first), (5, first), (7, first), (7, other), (None, third), (None, third), (None, first), (9, None), (9, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(5, first), (7, other), (None, third), (9, None), (9, None)], key=str)


def test_url_rules_and_model(spark):
    rows = [(i, u) for i, u in enumerate([None, "no scheme", "http://A.NET/x", "http://net", "https://example.net/en/1?q",
                                          "http://m.example.com/de/", "http://x.org/fr/a#b", "http://anet/en/"])]
    rows += [(100 + i, f"http://good{i}.org/fr/{i}") for i in range(60)] + [(200 + i, f"http://bad{i}.net/zz/{i}") for i in range(60)]
    rows += [(300, "http://good7.info/fr/7"), (301, "http://bad7.info/zz/7"), (301, "http://bad7.info/zz/7")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(got) == len(rows)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.net", "/x", "net/", "block") and found[3][2] is None and found[7][2] is None
    assert found[4][2:] == ("example.net/en/", "allow") and found[5][2:] == ("example.com/de/", "block")
    assert found[6] == ("x.org", "/fr/a", "org/fr/", "allow")
    assert found[300][3] == "allow" and found[301][3] == "block"


def test_url_model_reads_query_and_numbers(spark):
    # Made-up URLs whose verdict shows in the query alone, or in a number.
    rows = [(i, f"http://a{i}.org/fr/?from=friends&id=70417") for i in range(60)]
    rows += [(100 + i, f"http://a{i}.net/fr/?from=casinos&id=41707") for i in range(60)]
    rows += [(300, "http://b.info/x?from=friends"), (301, "http://b.info/x?from=casinos"), (302, "http://b.info/&id=70417"), (303, "http://b.info/&id=41707")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[300].gain > got[301].gain and got[302].gain > got[303].gain
    assert got[300].verdict == "allow" and got[301].verdict == "block"


def test_quality_measures_and_order(spark):
    texts = [*ODD, "a b c d e f g h " * 4, "Same line\nSame line\n# $ *", " ".join(f"word{i}" for i in range(40))]
    got = quality.judge_quality(documents(spark, texts), measures=quality.MEASURES).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [len(SPACED.findall(t or "")) for t in texts]
    assert got[10].n_repeat_words == 32 and (got[11].n_dup_lines, got[11].n_symbols) == (1, 3)
    assert [r.doc_id for r in got if r.kept] == [12] and got[12].score == "keep"
    array = pa.array(texts, pa.string())
    kept = [quality.cascade(quality.Texts(array), list(rules)) for rules in (quality.RULES, quality.RULES[::-1])]
    assert (kept[0] == kept[1]).all()


def test_quality_report_equals_brute_force(spark, tmp_path):
    pick = random.Random(3)
    texts = [*ODD, *("".join(pick.choice(["a ", "bé ", "c\n", "word ", "$ ", "\n", "a b a b a b a b c "]) for _ in range(pick.randint(0, 90)))
                     for _ in range(300)), " ".join(f"word{i}" for i in range(40))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words, lines = SPACED.findall(text or ""), [line for line in (text or "").split("\n") if SPACED.search(line)]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality.MEASURES) == want
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (got[i].base_failed and got[i].kept)
    assert len(got) == len(texts) and any(r.kept for r in got.values())


def test_pieces_equal_the_library(spark, tokenizers_dir):
    import sentencepiece

    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choices("aabcdehinorst   .,\nßé日☃XY01'-", k=pick.randint(1, 50))) for _ in range(2000)]
    got = pieces.decode_pieces(pieces.encode_pieces(documents(spark, texts), model), model).orderBy("doc_id").collect()
    assert [r.piece_ids for r in got] == library.encode([t or "" for t in texts])
    assert [r.decoded for r in got] == [t or "" for t in texts]


def test_token_files_round_trip(spark, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choices("ab c  .,\n\t é’", k=pick.randint(1, 40))) for _ in range(1000)]
    folder = str(tmp_path / "ids")
    files = token_files.write_token_files(documents(spark, texts), file, folder, length=16)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, folder, files).collect())
    library, start = Tokenizer.from_file(file), 0
    for row, text in zip(got, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids, mask = token_files.TokenFile(folder, files[0][0]).sequence(0)
    assert len(ids) == len(mask) == 16
    assert token_files.write_token_files(documents(spark, []), file, folder + "2") == []


def test_contamination_equals_brute_force(spark):
    pick = random.Random(3)
    items = [(i, " ".join(pick.choices("abcd", k=pick.choice([0, 2, 9, 14, 20])))) for i in range(8)] + [(8, None)]
    texts = [*ODD, *(" ".join(pick.choices("abcx", k=40) + items[pick.randint(0, 7)][1].split()) for _ in range(60))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in contamination.find_passages(documents(spark, texts), benchmark).collect():
        words, hit, found = WORD.findall(lowered(texts[row.doc_id])), set(), set()
        for item, text in items:
            own = (text or "").split()
            for window in {tuple(own[i:i + 13]) for i in range(max(1, len(own) - 12))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert {w for s in row.spans for w in range(s.start, s.end)} == hit and row["items"] == sorted(found)


def test_page_text_without_templates(spark):
    menu = "<div><p>Our shop</p><p>Call us</p></div>"
    page = "<html><body>{0}<p>Story {1} &amp; more<br>text<p>Second</body>"
    rows = [(i, f"http://Site.org/{i}", page.format(menu, i)) for i in range(6)]
    rows += [(6, "http://else.org/", page.format(menu, 6)), (7, None, None), (8, "http://site.org/",
             "<nav>Menu</nav><article><header><h1>Head</h1></header><div class='comments'>Nice!</div><p>Body</article><footer>F")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Story 0 & more text"
    assert got[6] == "Our shop\nCall us\nStory 6 & more text\nSecond" and got[7] == "" and got[8] == "Head\nBody"


def test_page_text_by_share_of_a_site(spark):
    # Made-up sites: one with a notice in every article and a line that few pages share, one with copies of a single page.
    page = "<html><body><main><p>Read our terms</p><p>Story {0}</p>{1}</main></body></html>"
    rows = [(i, f"http://site.org/{i}", page.format(i, "<p>The end</p>" if i < 6 else "")) for i in range(30)]
    rows += [(100 + i, f"http://copies.org/{i}", "<html><body><p>Only story</p></body></html>") for i in range(6)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Story 0\nThe end" and got[29] == "Story 29"
    assert {got[100 + i] for i in range(6)} == {"Only story"}


class PlainReader(HTMLParser):
    """Text by block of well-formed pages of div, p, ul, li and inline elements, leaving out script, nav and adverts."""

    def __init__(self, source):
        super().__init__()
        self.blocks, self.text, self.skipped = [], "", 0
        self.feed(source)
        self.end_block()

    def end_block(self):
        self.blocks += [" ".join(self.text.split())] if self.text.strip() else []
        self.text = ""

    def handle_starttag(self, tag, attrs):
        if tag not in ("b", "a", "span"):
            self.end_block()
        self.skipped += bool(self.skipped) or tag in ("script", "nav") or ("class", "ad") in attrs

    def handle_endtag(self, tag):
        if tag not in ("b", "a", "span"):
            self.end_block()
        self.skipped -= bool(self.skipped)

    def handle_data(self, data):
        self.text += "" if self.skipped else data


def test_page_text_equals_a_plain_parser():
    pick = random.Random(4)

    def element(depth):
        tag = pick.choice(["div", "ul", "p", "b", "a", "span", "script", "nav", "div class='ad'"])
        if tag == "script":
            return "<script>if (a < b) run('x')</script>"
        flat = depth > 3 or tag in ("p", "b", "a", "span")
        inner = "".join(pick.choice(["x &amp; y", " caf&eacute;\n ", " z "]) if flat or pick.random() < 0.4 else element(depth + 1)
                        for _ in range(pick.randint(0, 4)))
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    for _ in range(500):
        source = "<p>" + "Long enough to be the text of the page. " * 200 + "</p>" + "".join(element(0) for _ in range(6))
        assert pages.Page(source).texts == PlainReader(source).blocks


def test_page_text_under_misleading_names(spark):
    # Made-up pages: class names of layouts, a form around all text, and a slot that only its name and recurrence give away.
    sources = ['<div class="layout has-sidebar"><article><p>One</article></div>', '<article><div class="no-comments">Two</div></article>',
               '<form id="page"><p>Three</p></form>', '<article><p>Four<span class="ad">Buy</span> more</p></article>',
               '<article><p>Five</p></article><div class="comments"><article>Nice!</article></div>']
    sources += [f'<article><p>Story {i}</p><div class="ad-slot">Buy {i}</div></article>' for i in range(5, 15)]
    sources += ['<article><p>Board</p><div class="notice-board">Lost: a cat</div></article>']
    rows = [(i, "http://site.org/", source) for i, source in enumerate(sources)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == ["One", "Two", "Three", "Four more", "Five", "Story 5"] and got[15] == "Board\nLost: a cat"


def test_page_of_unclosed_elements():
    page = pages.Page("<div>x" * 20_000 + "</i>" * 20_000)
    assert len(page.texts) == len(page.elements) == 20_000


def test_quotes_of_recurring_lines(spark):
    # A made-up exchange in which two messages say the same word.
    texts = {0: "Shall we meet?", 1: "> Shall we meet?\nYes", 2: "Is there tea?", 3: "> Is there tea?\nyes", 4: "> Yes\nGood", 9000: "> good\nBye"}
    rows = [(1, turn, "user", text) for turn, text in texts.items()]
    got = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: (r.thread, r.reply_to) for r in got} == {
        0: (0, None), 1: (0, 0), 2: (2, None), 3: (2, 2), 4: (2, 3), 9000: (2, 4)}


def test_threads_from_quotes(spark):
    # A made-up mail exchange with nested quotes.
    rows = [(1, 0, "user", "Where is it?"), (1, 1, "assistant", "On Monday Ann wrote:\n> where is  IT\n\nOver there."),
            (1, 2, "user", "> > Where is it?\n> Over there.\nThanks"), (1, 3, "user", "Other matter"), (2, 0, "user", None),
            (2, 1, "user", "> never said"), (None, None, "user", "x")]
    got = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.depth, r.text) for r in got}
    assert found[1, 1] == (0, 0, 1, "Over there.") and found[1, 2] == (0, 1, 2, "Thanks")
    assert found[1, 3] == (3, None, 0, "Other matter") and found[2, 1] == (1, None, 0, "> never said") and len(got) == len(rows)


def test_only_linked_quotes_are_removed(spark):
    # A made-up exchange in which an answer shows commands behind a mark that also marks quotes.
    rows = [(1, 0, "user", "How do I build it?\nIt fails."), (1, 1, "assistant", "On Monday Ann wrote:\n> how do I build it\n>\n> It fails.\n\nLike this:\n\n> make install\n\nDone."),
            (1, 2, "user", "\n> make all\nor\n>> how do I build it?\n> Done.\n>\nI see\n")]
    got = quotes.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.text) for r in got} == {
        0: (None, "How do I build it?\nIt fails."), 1: (0, "Like this:\n\n> make install\n\nDone."), 2: (1, "> make all\nor\nI see")}
