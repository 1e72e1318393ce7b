"""Encoding, token counts, licenses, languages, leaks and archives."""

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from lendlake.llm import decontamination, language, licenses, tokencount, warc, wordpieces
from lendlake.llm.queries import tokenizer_path

ODD = [*"aàéÉßΣσςİǅ \t\n\x0b\x1c\x85　\xa0'½²٣中한🙂!$<>|ﬁ\x00", "<|endoftext|>", "<|startoftext|>", "'s", "'LL", "a" * 90, "hello", "The "]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


def odd_texts(n=400):
    draw = random.Random(1)
    return ["".join(draw.choice(ODD) for _ in range(draw.randrange(40))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(spark, tokenizer_file):
    texts = [*odd_texts(), "x" * 3000, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").withColumnRenamed("ids", "row")
    library = Tokenizer.from_file(tokenizer_file)
    for r in wordpieces.encode_texts(rows, tokenizer_file).collect():
        wanted = library.encode(texts[r.row] or "", add_special_tokens=False).ids
        assert r.ids == wanted
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)


def greedy(symbols, tokens):
    count = 0
    while symbols:
        size = next(k for k in range(len(symbols), 0, -1) if symbols[:k] in tokens)
        count += symbols[:size] != (tokencount.END,)
        symbols = symbols[size:]
    return count


def test_automaton_counts_greedy_longest_matches():
    draw = random.Random(2)
    for _ in range(100):
        some = {tuple(draw.choices((0, 1, 2), k=draw.randrange(2, 6))) + ((tokencount.END,) if draw.random() < 0.4 else ()) for _ in range(8)}
        tokens = some | {(0,), (1,), (2,), (tokencount.END,)}
        words = [bytes(draw.choices((0, 1, 2), k=draw.randrange(1, 12))) for _ in range(40)]
        assert tokencount.Automaton(list(tokens)).count(words).tolist() == [greedy((*w, tokencount.END), tokens) for w in words]


def test_token_counts_of_odd_rows(spark, tokenizer_file):
    rows = spark.createDataFrame([(None, 9), ("", 9), ("Hello, hello", 9)], "text string, n_tokens int")
    assert [(r.n_words, r.n_tokens) for r in tokencount.count_tokens(rows, tokenizer_file).collect()] == [(0, 0), (0, 0), (3, 3)]


def test_license_rules():
    assert len(licenses.rules()) > 200
    for text, label in {
        "licensed under the apache license, version 2.0.": "apache-2.0", "released under the mit license": "mit",
        "spdx-license-identifier: gpl-2.0-or-later": "gpl-2.0", "under the gnu lesser general public license, version 2.1": "lgpl-2.1",
        "licensed under cc by-nc 4.0.": "cc-by-nc", "this is plain text that permits nothing": None,
    }.items():
        assert [f.label for f in licenses.scan(text)] == ([label] if label else [])


def test_every_license_is_found_by_its_spdx_id():
    for label, *_ in licenses.LICENSES:
        assert [f.label for f in licenses.scan(f"// spdx-license-identifier: {label}\n")] == [label]


def test_wrapped_notices_and_license_texts():
    header = "under the terms of the gnu {}general public license as published by\n{} the free software foundation, either version {} of the license"
    bsd = "redistribution and use in source and binary\n * forms, with or without modification, are permitted"
    for text, label in {
        header.format("", " *", "3"): "gpl-3.0", header.format("", "#", "2"): "gpl-2.0", header.format("lesser ", "//", "2.1"): "lgpl-2.1",
        header.format("affero ", "", "3"): "agpl-3.0", "released into the public\n# domain": "public-domain",
        "permission is hereby granted, free of charge": "mit", "permission is hereby\n// granted, free of charge, to any person obtaining a copy": "mit",
        bsd: "bsd-2-clause", f"{bsd} ... neither the\n * name of the holder": "bsd-3-clause",
        f"{bsd} ... all advertising materials mentioning features ... neither the name of": "bsd-4-clause",
        "gpl" + " " * 50_000: None,
    }.items():
        assert [f.label for f in licenses.scan(text)] == ([label] if label else []), text[:200]


def test_base_phrases_match_word_by_word():
    draw = random.Random(5)
    parts = ["cc", "by", " ", "-", "\n", " all", "rights ", "reserved", "general public license", "é", "1", " cc by ", "_"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        wanted = sorted((i, label) for p, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert sorted(licenses.base_places(text)) == wanted


def test_languages_held_out(spark):
    draw = random.Random(6)
    syllables = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["schr", "ein", "ung", "ich"], "zz": ["éau", "oui", "ère", "qu"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(60)] + [(None, "xx"), ("x", None)], "text string, lang string")
    model = language.train(rows)
    fresh = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(20)], "text string, score string")
    assert all(r.lang_pred == wanted.score for r, wanted in zip(language.predict(fresh, model).collect(), fresh.collect()))
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("k",)], "text string")
    assert [(r.lang_pred, r.score) for r in language.predict(odd, model).collect()][:3] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in language.predict(odd, language.train(rows.limit(0))).collect()} == {"und"}


def test_leaks_exact_and_reworded(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("bcdfglmnprst", k=3)) + draw.choice("aeiou") for _ in range(3000)]
    prose = lambda n: draw.choices(words, k=n)
    items = [(i, prose(30)) for i in range(8)]
    reworded = [w if k % 8 else "changed" for k, w in enumerate(items[1][1])]
    docs = [(i, " ".join(prose(200))) for i in range(30)] + [
        (100, " ".join(prose(90) + items[0][1] + prose(90))), (101, " ".join(reworded).upper()), (102, None), (103, ""),
        (100, " ".join(prose(9) + items[0][1])),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(9, None), (10, "")], "item_id long, text string")
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert found == {(100, 0), (101, 1)}
    assert decontamination.find_leaks(rows, benchmark.limit(0)).collect() == []
    assert decontamination.find_leaks(rows.limit(0), benchmark).collect() == []


def test_leaks_copied_into_many_documents(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("bcdfglmnprst", k=3)) + draw.choice("aeiou") for _ in range(3000)]
    prose = lambda n: draw.choices(words, k=n)
    items = [(i, prose(30)) for i in range(8)]
    docs = [(i, " ".join(prose(40) + (items[0][1] if i % 3 == 0 else items[i % 8][1] if i < 8 else []) + prose(40))) for i in range(90)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert found == {(i, 0) for i in range(0, 90, 3)} | {(i, i) for i in range(8) if i % 3}


def test_reworded_leaks_of_a_full_block(spark):
    draw = random.Random(10)
    words = ["".join(draw.choices("bcdfglmnprst", k=3)) + draw.choice("aeiou") for _ in range(3000)]
    # A few words make up much of every passage; the texts around them are of rarer ones.
    prose = lambda n: draw.choices(words, [1 / (i + 3) for i in range(3000)], k=n)
    items = [prose(draw.randrange(17, 60)) for _ in range(decontamination.BLOCK_PASSAGES)]

    def reworded(item, share):
        changed = set(draw.sample(range(len(item)), int(len(item) * (1 - share))))
        return [draw.choice(words) if k in changed else w for k, w in enumerate(item)]

    docs = [(i, " ".join(draw.choices(words, k=150) + reworded(item, (0.72, 0.8)[i % 2]) + draw.choices(words, k=150))) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(len(items))}


def test_leaks_of_frequent_words_among_rare_ones(spark):
    draw = random.Random(12)
    fresh = lambda n: ["".join(draw.choices("bcdfglmnprst", k=7)) for _ in range(n)]
    frequent = fresh(33)
    docs = [(i, " ".join(fresh(80) + (frequent if i == 5 else draw.sample(frequent, 33)) + fresh(80))) for i in range(100)]
    benchmark = spark.createDataFrame([(0, " ".join(frequent))] + [(i, " ".join(fresh(30))) for i in range(1, 9)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 0)}


def test_archives_give_back_every_page(spark):
    rows = [(3, "http://a b/", "<p>é</p>\r\n\r\n"), (1, None, "<p>é</p>\r\n\r\n"), (2, "u", None), (4, "u", ""), (None, "u", "x"), (5, "u", "y" * 200_000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), None: ("response", None), 5: ("response", None),
    }
    assert all(r.payload_bytes == len((html or "").encode()) and r.digest == warc.payload_digest((html or "").encode())
               for r, html in ((found[i], html) for i, _, html in rows))
    one = warc.read_records(index.where("page_id = 5")).collect()
    assert len(one) == 1 and bytes(one[0].payload) == b"y" * 200_000
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


def test_neighbouring_records_share_a_read():
    entries = [("a", 0, 10), ("a", 10, 5), ("a", 1 << 20, 5), ("b", 0, 1)]
    assert [len(r) for r in warc.byte_ranges(entries)] == [2, 1, 1]


def test_numerals_are_no_letters_and_few_rows_suffice(spark):
    # Made-up languages that differ in their letters.
    draw = random.Random(3)
    word = lambda letters: "".join(draw.choices(letters, k=5))
    rows = [(" ".join(word(letters) for _ in range(9)), lang) for lang, letters in (("aa", "abcde"), ("bb", "bcdef"), ("cc", "acdfg")) for _ in range(12)]
    model = language.train(spark.createDataFrame(rows[::2], "text string, lang string"))
    held = language.predict(spark.createDataFrame(rows[1::2], "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 16
    odd = spark.createDataFrame([("½ ²",), ("Ⅷ ①",), ("\u0301 7_",), ("e\u0301a b",)], "text string")
    assert [r.lang_pred == "und" for r in language.predict(odd, model).collect()] == [True, True, True, False]
