"""Quality rules, languages, licenses, personal data and URL filters against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa
from corpus import ENGLISH, GERMAN, by_id, frame, odd_texts, words
from pyspark.sql import functions as F

from carewatch.llm import languages, licenses, personal_data, quality, textblocks, url_filters


def plain_features(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_features(spark):
    found = quality.judge(frame(spark), "source").collect()
    got = by_id([(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found])
    assert got == by_id([(i, *plain_features(t)) for i, t in odd_texts()])
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_soft_rules_count_only_at_hosts_that_fail_them_often(spark):
    draw = random.Random(2)
    symbols = lambda: words(draw, 40) + " ###*** $$$ ###"
    rows = [(k, symbols() if k % 2 else words(draw, 40), "bad") for k in range(200)]
    rows += [(1000 + k, symbols() if k == 7 else words(draw, 40), "good") for k in range(200)]
    rows += [(5000, symbols(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rejected = {r.doc_id for r in quality.judge(docs).where("not kept").collect()}
    assert rejected == {k for k in range(200) if k % 2}


def test_beta_prior_pulls_small_hosts_to_the_mean(spark):
    hosts = spark.createDataFrame([(f"h{k}", 1000, 10 + 40 * (k % 2)) for k in range(20)], "host string, documents long, bad long")
    prior = quality.fit_priors(hosts, ["bad"])["bad"]
    one_of_one = spark.range(1).select(prior.shrunk(F.lit(1), F.lit(1))).first()[0]
    assert abs(prior.mean - 0.03) < 1e-9 and prior.mean < one_of_one < 0.1


def test_languages(spark):
    draw = random.Random(4)
    rows = [(k, words(draw, 50, GERMAN if k % 2 else ENGLISH), "de" if k % 2 else "en") for k in range(200)]
    rows += [(900, "no language given", None), (901, None, "en")]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    mixed = "the and that with this from. der und nicht werden auch nach einer"
    asked = [(k, words(draw, 12, GERMAN if k % 2 else ENGLISH)) for k in range(100)]
    found = {r.doc_id: r for r in languages.label(frame(spark, [*asked, (200, mixed), (201, None), (202, "12 ... ½"), (203, "")]), model).collect()}
    assert sum(found[k].lang_pred == ("de" if k % 2 else "en") for k, _ in asked) >= 99
    assert [(mixed[s.start:s.end], s.lang) for s in found[200].spans] == [(mixed[:27], "en"), (mixed[29:], "de")]
    assert all((found[k].lang_pred, found[k].score, found[k].spans) == ("und", 0.0, []) for k in (201, 202, 203))
    nothing = languages.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in languages.label(frame(spark), nothing).collect()} == {"und"}


def test_best_path_equals_trying_all():
    draw = np.random.default_rng(1)
    rows = np.array([0, 0, 5, 6, 12])
    scores = draw.normal(size=(12, 3)) * 4
    found = languages.best_path(scores, rows, 3.0)
    total = lambda path, own: own[np.arange(len(own)), path].sum() - 3.0 * np.count_nonzero(np.diff(path))
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        paths = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T if b > a else []
        if len(paths):
            assert np.isclose(total(found[a:b], scores[a:b]), max(total(p, scores[a:b]) for p in paths))


def test_license_phrases_and_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "x\nThis is licensed under the GNU General Public License, version 3!\nMIT-License",
             "Released under the License of MIT", "apache\nlicense", None, "", "released under the license", "CC BY-NC 4.0 cc by"]
    found = [tuple(r)[1:] for r in sorted(licenses.scan(frame(spark, list(enumerate(texts)))).collect())]
    assert found[0] == (8, 1, 3, 3, ["apache"], ["apache", "apache-2.0"], 1.0)
    assert found[1] == (14, 2, 6, 12, ["gpl", "mit"], ["gpl", "gpl-3.0", "mit"], 1.0)
    # A notice's words count in any order; phrases must stand as they are, on one line or over two.
    assert found[2][1:] == (0, None, None, [], ["mit"], 1.0)
    assert found[3][1:] == (1, 0, 0, ["apache"], ["apache"], 0.0)
    assert found[4] == found[5] == (0, 0, None, None, [], [], 0.0)
    assert found[6][1:] == (0, None, None, [], [], 0.0)
    assert found[7][1:5] == (2, 0, 5, ["cc-by"])


def test_wrapped_and_scattered_notices(spark):
    wrapped = [
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy",
        "modify it under the terms of the GNU Lesser General Public\r\nLicense as published by the Free Software Foundation"]
    scattered = (" " + "word " * 40).join("Redistribution and use in source and binary forms with or without modification are permitted".split())
    one_line = "Released as open source software by its authors under the terms of the MIT license"
    halves = ["Redistribution and use in source and binary forms,", "with or without modification, are permitted"]
    before = "the 2nd and nd of five other words here\nLicensed under CC BY-NC 4.0"
    found = sorted(licenses.scan(frame(spark, list(enumerate([*wrapped, scattered, one_line, *halves, before]))).coalesce(1)).collect())
    assert [("bsd" in r.labels, "mpl-2.0" in r.labels, "lgpl" in r.labels) for r in found[:3]] == [
        (True, False, False), (False, True, False), (False, False, True)]
    assert [r.score for r in found] == [1.0, 1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 1.0]
    assert found[7].labels == ["cc-by", "cc-by-nc"]


def test_related_licenses_are_told_apart(spark):
    header = "This is free software under the terms of the GNU {}General Public License\nas published by the foundation"
    texts = [header.format(""), header.format("Lesser "), header.format("Affero "), "# SPDX-License-Identifier: BSD-3-Clause",
             "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"]
    found = sorted(licenses.scan(frame(spark, list(enumerate(texts)))).collect())
    assert [r.labels for r in found] == [["gpl"], ["lgpl"], ["agpl"], ["bsd"], ["isc"]]


def test_passages_equal_trying_all():
    draw = random.Random(7)
    names = "abcdefghijkl"
    notices = [(" ".join(draw.choices(names, k=draw.randint(2, 9))), f"n{k}") for k in range(12)]
    frequency = {int(h): draw.randint(1, 9) for h in licenses._hashes_of([" ".join(names)])[0]}
    index = licenses.build_index(frequency, {}, notices, 0.7)
    for _ in range(60):
        texts = [[draw.choice(names if draw.random() < 0.2 else "xyz") + draw.choice(["\n", *" " * 15]) for _ in range(draw.randint(0, 70))] for _ in range(3)]
        expected = {}
        for r, text in enumerate(texts):
            for notice, label in notices:
                own, length = set(notice.split()), len(notice.split())
                passages = ["".join(text[k:k + length + licenses.OTHER_WORDS]).split("\n")[0] for k in range(len(text))]
                passages += ["".join(text[k:k + length + licenses.OTHER_WORDS_OVER_LINES]) for k in range(len(text))]
                share = max((len(own & set(p.split())) / len(own) for p in passages), default=0)
                if share >= 0.7 - 1e-9:
                    expected[r, label] = share
        block = textblocks.from_array(pa.array(["".join(t) for t in texts]))
        starts, hashes, words = licenses.word_hashes(block)
        lines = np.searchsorted(starts, np.flatnonzero(block.data[:block.size] == ord("\n")))
        found = {}
        for r, label, share in licenses.notices_in_passages(index, index.of(hashes), words, lines):
            found[r, label] = max(found.get((r, label), 0), share)
        assert found == expected


def test_contained_notices_equal_comparing_all():
    draw = random.Random(6)
    names = "abcdefghijkl"
    notices = [(" ".join(draw.sample(names, draw.randint(2, 8))), f"n{k}") for k in range(12)]
    frequency = {int(h): draw.randint(1, 9) for h in licenses._hashes_of([" ".join(names)])[0]}
    index = licenses.build_index(frequency, {}, notices, 0.7)
    for _ in range(300):
        line = " ".join(draw.choice(names) for _ in range(draw.randint(1, 9)))
        own = set(line.split())
        shares = {label: len(own & set(text.split())) / len(set(text.split())) for text, label in notices}
        known = np.unique(index.of(licenses._hashes_of([line])[0]))
        assert licenses.contained_notices(index, known[known >= 0].tolist()) == {k: v for k, v in shares.items() if v >= 0.7 - 1e-9}


def plain_patterns(text):
    digits = lambda m: re.sub(r"\D", "", m[0], flags=re.ASCII)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(d[::-1])) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m)]


def test_patterns_equal_plain_search():
    draw = random.Random(3)
    for signs in ("a1.@-+ ()250b%_é٣", "0123456789. -+"):
        for _ in range(10_000):
            text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 50)))
            assert personal_data.patterns(text) == plain_patterns(text), text


def test_field_on_lines_held_out_from_training():
    lines = personal_data.labelled_lines(300, seed=99)
    block = textblocks.from_array(pa.array([" ".join(w for w, _ in line) for line in lines]))
    *_, rows, features = personal_data.word_features(block)
    wanted = np.concatenate([[k for _, k in line] for line in lines])
    assert (personal_data.decode(personal_data.standard_field(), features, rows) == wanted).mean() > 0.98


def test_personal_data(spark):
    # All personal data here is made up for the test.
    texts = ["é ann.12@mail.example.com, or (017) 555-7713.", "4111 1111 1111 1111 at 10.0.0.1", None, "", "nothing 12 here 2024-01-02", "+1 (017) 555-7713"]
    docs = frame(spark, list(enumerate(texts)))
    found = [(r.base, r.spans) for r in sorted(personal_data.find(docs).collect())]
    shown = [[(s.kind, texts[k][s.start:s.end]) for s in spans] for k, (_, spans) in enumerate(found) if texts[k]]
    assert shown == [[("email", "ann.12@mail.example.com"), ("phone", "(017) 555-7713")], [("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")],
                     [], [("phone", "+1 (017) 555-7713")]]
    assert [len(base) for base, _ in found] == [1, 2, 0, 0, 0, 1]
    redacted = personal_data.redact(docs)
    assert redacted.schema == docs.schema
    assert [r.text for r in sorted(redacted.collect(), key=lambda r: r.doc_id)] == [
        "é [email], or [phone].", "[card] at [ip]", None, "", texts[4], "[phone]"]


def test_personal_data_side_by_side(spark):
    # All personal data here is made up for the test.
    phones = [f"(017) 555-{k:04}" for k in range(7000, 7040)]
    texts = ["call (017) 555-7713, (017) 555-7714", "\n".join(phones), " ".join(phones[:9]), "4111 1111 1111 1111 5500 0000 0000 0004",
             "ann[at]mail.example.com bob[at]mail.example.com"]
    redacted = [r.text for r in sorted(personal_data.redact(frame(spark, list(enumerate(texts)))).collect(), key=lambda r: r.doc_id)]
    assert redacted == ["call [phone], [phone]", "\n".join(["[phone]"] * 40), " ".join(["[phone]"] * 9), "[card] [card]", "[email] [email]"]


def test_recall_of_whole_values_in_written_texts(spark):
    # Letters and lists as people write them; names and numbers are made up for the test.
    texts = {
        "Dear Sam, my new number is 017-555-8812. Please don't use (017) 555-2290 any more. Best, Kim": ["017-555-8812", "(017) 555-2290"],
        "Contacts:\n- Lee: lee.park[at]post.example.org\n- Ada: (018) 555-0199\n- Max: 018.555.0177": [
            "lee.park[at]post.example.org", "(018) 555-0199", "018.555.0177"],
        "The server moved from 10[.]0[.]12[.]7 to 192[.]168[.]4[.]20 on Monday.": ["10[.]0[.]12[.]7", "192[.]168[.]4[.]20"],
        "Paid with 4111.1111.1111.1111 at the desk; questions to 017-555-3141 or desk(at)inn.example.com": [
            "4111.1111.1111.1111", "017-555-3141", "desk(at)inn.example.com"],
        "Meeting on 2024-05-17 at 10:30, room 204, budget 1,250.50, ticket 88213, chapter 3.2.1": []}
    found = {r.doc_id: r.spans for r in personal_data.find(frame(spark, list(enumerate(texts)))).collect()}
    hits = [text[s.start:s.end] in wanted for k, (text, wanted) in enumerate(texts.items()) for s in found[k]]
    assert all(hits) and sum(hits) >= 0.9 * sum(map(len, texts.values()))


@pytest.mark.parametrize("most_rules", [url_filters.MOST_RULES, 1])
def test_url_rules_equal_a_plain_loop(spark, monkeypatch, most_rules):
    monkeypatch.setattr(url_filters, "MOST_RULES", most_rules)
    draw = random.Random(4)
    hosts = ["org", "example.org", "a.example.org", "net", "b.net"]
    rules = sorted({(draw.choice(hosts), draw.choice(["/", "/a", "/a/", "/a/b", "/ab", "/b/1"]), draw.choice(["allow", "block"])) for _ in range(14)})
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())
    urls = [f"http://{draw.choice(['', 'x.', 'notx'])}{draw.choice(hosts)}{draw.choice(['', '/', '/a', '/a/b/c', '/abc', '/b/12?q=/a'])}" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filters.judge(pages, rules).collect():
        fits = [(h.count("."), len(h), len(p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        best = max(fits, default=None)
        assert (r.rule, r.verdict) == ((best[3], best[4]) if best else (None, "allow")), (urls[r.page_id], rules)
    assert url_filters.judge(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("most_rules", [url_filters.MOST_RULES, 1])
def test_url_rules(spark, monkeypatch, most_rules):
    monkeypatch.setattr(url_filters, "MOST_RULES", most_rules)
    urls = ["http://WWW.Example.org/es/1?x", "http://example.org/en/12", "https://a.b.com/fr/", "http://com/de/x", "http://x.net/", None, "no url", "http://org",
            "http://notexample.org/es/", "http://example.org/en/2#a/b"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in sorted(url_filters.judge(pages).collect())]
    assert found == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.b.com", "/fr/", "com/fr/", "allow"), ("com", "/de/x", "com/de/", "block"), ("x.net", "/", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("org", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow"), ("example.org", "/en/2", "org/", "allow")]


def test_tables_of_url_rules(spark):
    # Equal rules, one without a verdict, one in capitals, and one host with many path starts.
    rules = [("Example.org", "/", "allow"), ("example.org", "/", "block"), ("net", "/", None), (None, "/", "block"), ("", "/x", "block")]
    rules += [("com", f"/{k}/", "block" if k % 2 else "allow") for k in range(3000)]
    urls = ["http://example.org/", "http://a.net/", "http://a.com/2999/x", "http://a.com/2998/x", "http://a.com/3000/", "http:///x1", None, None,
            "http://example.org./", "\nhttp://EXAMPLE.org/\n://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.rule, r.verdict) for r in sorted(url_filters.judge_by_join(pages, spark.createDataFrame(rules, url_filters.RULES)).collect())]
    assert found == [
        ("example.org", "example.org/", "block"), ("a.net", None, "allow"), ("a.com", "com/2999/", "block"), ("a.com", "com/2998/", "allow"),
        ("a.com", None, "allow"), ("", "/x", "block"), ("", None, "allow"), ("", None, "allow"), ("example.org.", None, "allow"),
        ("example.org", "example.org/", "block")]
    assert {r.verdict for r in url_filters.judge_by_join(pages, spark.createDataFrame([], url_filters.RULES), "block").collect()} == {"block"}


def test_odd_and_empty_tables(spark):
    for docs in (frame(spark), frame(spark, [])):
        rows = docs.count()
        assert licenses.scan(docs).count() == quality.judge(docs).count() == personal_data.find(docs).count() == rows
        assert languages.label(docs, languages.train(docs)).count() == rows
        assert by_id([(r.doc_id, r.text) for r in personal_data.redact(docs).collect()]) == by_id([(r.doc_id, r.text) for r in docs.collect()])
