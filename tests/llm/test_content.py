"""Personal data, quality rules, page text and language scores."""

from __future__ import annotations

import math
import random
import re
import time
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import language_scoring, page_text, personal_data, quality_rules
from tests.llm.rows import ODD_TEXTS, frame, sentence


def patterns_by_hand(text):
    """Values as four plain patterns state them."""
    def digits(x):
        return re.sub("[^0-9]", "", x)

    def luhn(x):
        values = [int(d) for d in reversed(x)]
        return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_patterns_equal_the_plain_ones():
    rng = random.Random(2)
    # made-up fragments, no real person's data
    parts = ["a.b@c-d.org", "@", "x@y", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112",
             "+1 (555) 010-9999", "+", "-", ".", " ", "7", "٣", "%", "\U0001f642"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        assert personal_data.pattern_spans(text) == patterns_by_hand(text), text


def test_terms_that_reveal_a_person_are_replaced(spark):
    rng = random.Random(6)
    # made-up person and address
    rows = [(i, f"{sentence(rng, 12)} Quentin {sentence(rng, 1)} writes from q@example.org {sentence(rng, 12)}") for i in range(6)]
    rows += [(100 + i, f"{sentence(rng, 10)} writes from home {sentence(rng, 5)}") for i in range(60)]
    rows += [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = {r.doc_id: r for r in personal_data.sanitise(frame(spark, rows)).collect()}
    assert all("Quentin" not in found[i].text and "[EMAIL]" in found[i].text and "writes from" in found[i].text for i in range(6))
    assert all(found[i].text == t and not found[i].spans for i, t in rows if i >= 100)


def test_terms_far_from_a_rare_value_are_replaced(spark):
    rng = random.Random(12)
    # made-up person and address
    rows = [(i, f"Quentin {sentence(rng, 60)} q@example.org {sentence(rng, 20)}") for i in range(2)]
    copied = f"Roswitha {sentence(rng, 60)} r@example.org {sentence(rng, 20)}"
    rows += [(10, copied), (11, copied), (12, f"{copied} again"), (13, f"Sieglinde {sentence(rng, 30)} s@example.org")]
    rows += [(100 + i, sentence(rng, 40)) for i in range(400)]
    found = {r.doc_id: r.text for r in personal_data.sanitise(frame(spark, rows)).collect()}
    assert all(found[i].startswith("[TERM] ") for i in range(2))
    assert all(found[i] == t.replace("r@example.org", "[EMAIL]").replace("s@example.org", "[EMAIL]") for i, t in rows if i >= 10)


def quality_by_hand(text):
    own = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_metrics_and_verdict(spark):
    rng = random.Random(7)
    good = [f"the {sentence(rng, 3)} of a {sentence(rng, 3)}. " + " ".join(
        f"{sentence(rng, 2)} the {sentence(rng, 1)} is in" for _ in range(30)) for _ in range(40)]
    bad = ["# $ | < > 12 34 " * 3 + " ".join(f"{rng.randrange(10 ** 6)}|{rng.randrange(10 ** 6)}" for _ in range(150))]
    texts = [*ODD_TEXTS, *good, *bad, "same words here " * 40, "a b\na b\n\n\na  b\r\n"]
    docs = frame(spark, [(i, t, "en", "old") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        own = quality_by_hand(text)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        assert r.kept == (text in good)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_every_language_has_its_own_reference(spark):
    """Texts of invented words: a small language in another script is judged by its own kind."""
    rng = random.Random(9)

    def prose(letters, common, n=150):
        return " ".join(rng.choice(common) if rng.random() < .4 else "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))

    latin, cyrillic = ("abcdefghijklmnop", ["na", "em", "os", "um"]), ("абвгдежзиклмнопр", ["на", "не", "он", "что"])
    rows = [(i, prose(*latin), "pt") for i in range(200)] + [(200 + i, prose(*cyrillic), "ru") for i in range(30)]
    rows += [(300 + i, prose(*latin), None) for i in range(30)] + [(330, prose(*cyrillic), None), (331, prose(*cyrillic), "uk")]
    wrong = [(400, prose(cyrillic[0], latin[1]), "pt"), (401, prose(latin[0], ["12|34"]), "ru"), (402, prose("0123456789|#", ["12"]), None),
             (403, prose(latin[0], ["".join(rng.choices("qrstuvwxyz", k=9)) for _ in range(90)]), "pt")]
    docs = frame(spark, rows + wrong, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert kept == {r[0] for r in rows}


def test_common_words_are_those_of_most_documents(spark):
    rng = random.Random(10)
    texts = [" ".join([*rng.sample([f"w{i}" for i in range(200)], 110), *[f"The{i}" for i in range(24)]]) for _ in range(30)]
    docs = frame(spark, [(t, "xx") for t in texts] + [("spam " * 5000, "xx"), ("short text", "xx"), (texts[0], None), (None, "xx")],
                 "text string, lang string")
    found = quality_rules.common_words(docs)
    _, _, (words, *_) = quality_rules.measure(pa.array([" ".join(f"the{i}" for i in range(24))], pa.large_string()), ["xx"], found)
    assert list(found) == ["xx"] and words.tolist() == [1] * 24 + [0]


def test_page_text_drops_the_shared_frame(spark):
    rng = random.Random(8)
    rows, expected = [(900, None, None), (901, "http://a.example/x", "")], {900: "", 901: ""}
    for i in range(20):
        body = [sentence(rng, 30), sentence(rng, 25)]
        rows.append((i, f"https://site.example/news/{i:02}", f"<html><head><title>t</title></head><body><div>Home | News</div>"
                     f"<nav>menu</nav><p>{body[0]} &amp;\n  more</p><script>x()</script><p>{body[1]}</p>"
                     f"<div class='comments'><p>reader {i}</p></div><div>All rights reserved</div></body></html>"))
        expected[i] = f"{body[0]} & more {body[1]}"
    found = page_text.extract_text(frame(spark, rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)
    assert page_text.extract_text(frame(spark, [], "page_id long, url string, html string")).count() == 0


def test_sections_of_a_large_site_lose_their_own_frame(spark):
    rng = random.Random(15)
    rows, expected = [], {}
    for i in range(1500):
        expected[i] = sentence(rng, 30)
        rows.append((i, f"https://site.example/{i // 2:04}/{i % 2}", f"<div>Section {i // 2}</div><p>{expected[i]}</p>"))
    rng.shuffle(rows)
    found = page_text.extract_text(frame(spark, rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and {r.page_id: r.text for r in found} == expected


def test_frame_goes_beside_articles_long_menus_and_copies(spark):
    rng = random.Random(16)
    menu, rights = sentence(rng, 40), "All rights reserved"
    rows, expected = [], {}
    for i in range(12):
        site, text = f"{'abc'[i % 3]}.example", sentence(rng, 20)
        tag = "article" if i % 3 == 0 else "p"
        for copy in range(3 if i % 3 == 2 else 1):
            expected[10 * i + copy] = text
            rows.append((10 * i + copy, f"https://{site}/{i:02}/{copy}", f"<div>{menu}</div><{tag}>{text}</{tag}><div>{rights}</div>"))
    found = page_text.extract_text(frame(spark, rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=x><body><p>The article</p></body></html>",
    "<head><title>t</title><p>The article",
    "<p class=advert>Buy<p>The article",
    "<ul><li class=share>Share<li>The article</ul>",
    "<article class='post comments-open'>The article</article><div class=comments>me too</div>",
    "<main class='no-sidebar'>The article</main>",
    "<div class='content with-sidebar'>The article</div><div class='sidebar-left'>Links</div>",
    "<form id=aspnet><div>Search</div><article>The article</article></form>",
    "<form id=aspnet><p>The article</p></form>",
    "<![if !IE]><p>The article</p><![ endif]--><![>",
    "<table><tr><td class=menu>Home<td>The article</table>",
    "<div><span>The <b>art</b>icle</span></div></div></p><footer>Legal",
])
def test_article_of_loosely_written_pages(html):
    assert " ".join(t for t, part in page_text.text_blocks(html) if part != page_text.FRAME) == "The article"


def test_no_markup_stops_the_parser():
    rng = random.Random(21)
    pieces = ["<", ">", "</", "/>", "<!", "<![", "]]>", "<!--", "-->", "&", "&#", "&#x110000;", "&amp", "=", "'", '"', " ", "\n", "text", "<p>",
              "<li>", "</li>", "<ul>", "</ul>", "<table>", "<td>", "</tr>", "<head>", "<script>", "</script>", "<?php", "\x00", "<a b='", "[CDATA["]
    for _ in range(3000):
        page_text.text_blocks("".join(rng.choices(pieces, k=rng.randint(1, 40))))


def test_many_tags_without_a_partner_take_linear_time():
    begun = time.process_time()
    assert page_text.text_blocks("<b>" * 20_000 + "</i>" * 20_000 + "x") == [("x", page_text.OPEN)]
    assert time.process_time() - begun < 3


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(9)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)


def test_held_out_documents_score_like_their_kind(spark):
    rng = random.Random(10)
    kinds = [[sentence(rng, 1) for _ in range(80)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60)), i % 2 == 0 if i < 150 else None) for i in range(200)]
    rows += [(500, None, True), (501, "", None)]
    found = {r.doc_id: r for r in language_scoring.score(
        frame(spark, rows, "doc_id long, text string, target boolean")).collect()}
    right = [(found[i].score < 0) == (i % 2 == 0) for i in range(150, 200)]
    assert sum(right) >= 48
    assert found[500].score is None and found[501].n_tokens == 0
    assert language_scoring.score(frame(spark, [], "doc_id long, text string, target boolean")).count() == 0


@pytest.mark.parametrize("head", [0, 20, 1_000_000])
def test_losses_equal_those_of_a_plain_model(spark, monkeypatch, head):
    monkeypatch.setattr(language_scoring, "HEAD", head)
    rng = random.Random(13)
    texts = [" ".join(rng.choices("abcdefghijkl", range(12), k=rng.randint(1, 40))) for _ in range(60)]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in language_scoring.score(frame(spark, rows, "doc_id long, text string, target boolean")).collect()}
    own = [["^", *t.split()] for t in texts]
    pairs = {m: Counter(p for i, x in enumerate(own) if (i % 3 == 0) == m for p in zip(x, x[1:], strict=False)) for m in (True, False)}
    words = {m: Counter(w for p, n in pairs[m].items() for w in [p[1]] * n) for m in pairs}
    known = {w for w in words[True] + words[False] if words[True][w] + words[False][w] >= 5}
    kept = {p for p in pairs[True] + pairs[False] if pairs[True][p] + pairs[False][p] >= 5}
    for m, name in ((True, "target_loss"), (False, "background_loss")):
        size = words[m].total() + len(known) + 1
        unknown = sum(n for w, n in words[m].items() if w not in known)

        def bits(a, b, m=m, size=size, unknown=unknown):
            after = {p: n for p, n in pairs[m].items() if p[0] == a}
            rest = sum(n for p, n in after.items() if p not in kept) + 500
            single = ((words[m][b] if b in known else unknown) + 1) / size
            return -math.log2(((pairs[m][a, b] if (a, b) in kept else 0) + rest * single) / (sum(after.values()) + 500))

        for i, x in enumerate(own):
            assert abs(found[i][name] - sum(map(bits, x, x[1:])) / (len(x) - 1)) < 1e-4


def test_rare_words_count_in_a_large_corpus(spark):
    rng = random.Random(14)
    common = [sentence(rng, 1) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(common, k=20_000)), i % 2 == 0) for i in range(30)]
    for i in range(8):
        rows += [(100 + i, " ".join(["zymurgy", *rng.choices(common, k=5)]), True),
                 (200 + i, " ".join(["quoits", *rng.choices(common, k=5)]), False)]
    rows += [(300, "zymurgy", None), (301, "quoits", None)]
    found = {r.doc_id: r.score for r in language_scoring.score(
        frame(spark, rows, "doc_id long, text string, target boolean")).where("doc_id >= 300").collect()}
    assert found[300] < -1 and found[301] > 1


def test_counting_bigrams_takes_memory_for_a_slice_of_the_texts():
    rng = np.random.default_rng(15)
    texts = [" ".join(map(str, rng.integers(10**6, size=40_000))) for _ in range(30)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([True, False] * 15)], names=["text", "target"])
    tasks = []

    class Docs:
        def mapInArrow(self, run, schema):
            tasks.append(run)
            raise NotImplementedError

    with pytest.raises(NotImplementedError):
        language_scoring.count_bigrams(Docs(), 5, SimpleNamespace(value=np.full(1 << 24, 255, np.uint8)))
    tracemalloc.start()
    try:
        counted = sum(sum(out.column("target").to_pylist()) for out in tasks[0]([batch]))
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()
    assert counted == 4 * 15 * 40_000  # each word counts as a bigram, as its first word, alone and among all
