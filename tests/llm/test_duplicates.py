"""Near-duplicate groups and repeated passages against brute force."""

import random
import re

import numpy as np
import xxhash

from lendlake.llm import phrases, repeats, simhash
from lendlake.llm.graph import connected_components
from lendlake.llm.suffixes import permuted_prefixes, suffix_array


def components(codes, max_bits):
    """Least position that each code reaches, by comparing all pairs."""
    left, right = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= max_bits)
    return simhash.least_connected(left, right, len(codes))


def close_codes(seed=1):
    """Scattered codes, small families, and one large family around a single code."""
    draw = np.random.default_rng(seed)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2)
    flips = lambda n, size: np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (n, size)).astype(np.uint64), axis=0)
    return np.unique(np.concatenate([base, *(base ^ flips(2, 40) for _ in range(8)), base[0] ^ flips(4, 900), [0]]).astype(np.uint64))


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 200)
    codes = close_codes()
    rows = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    found, wanted = {}, {}
    for at, (code, root) in enumerate(zip(codes.view(np.int64).tolist(), components(codes, 4).tolist())):
        found.setdefault(roots.get(code, code), set()).add(at)
        wanted.setdefault(root, set()).add(at)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_fingerprint_follows_its_definition():
    for text in ("A b C d e F", "one two", "x " * 30, "É é　ß a\x0bb"):
        words = [w for w in text.encode().lower().split()]
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode(), 4) == wanted
    assert simhash.text_fingerprint(b" \n", 4) == 0


def test_odd_rows_form_groups(spark):
    text = "the same few words again and again"
    rows = [(5, text, "x"), (3, text.upper(), "x"), (3, text, "x"), (None, text, "x"), (8, None, "x"), (9, "  ", "x"), (7, "other words than those", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_suffix_array_and_prefixes():
    draw = random.Random(4)
    for _ in range(200):
        text = bytes(draw.choice(b"ab" if draw.random() < 0.5 else b"abcd") for _ in range(draw.randrange(80)))
        symbols = np.append(np.frombuffer(text, np.uint8).astype(np.int64), 0)
        order = suffix_array(symbols)
        assert order.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:] + b"\0")
        shared = permuted_prefixes(text + b"\0", order, 10)
        for before, at in zip(order.tolist(), order[1:].tolist()):
            n = 0
            while n < 10 and max(before, at) + n < len(text) and text[before + n] == text[at + n]:
                n += 1
            assert shared[at] == n or max(before, at) + 10 > len(text)


def brute_force(docs, match):
    """What is left of each document when every window is looked up among all earlier ones."""
    seen, left = set(), {}
    for doc_id, text in docs:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - match + 1):
            window = raw[at : at + match]
            if window in seen:
                covered[at : at + match] = b"\1" * match
            seen.add(window)
        left[doc_id] = bytes(b for b, c in zip(raw, covered) if not c)
    return left


def test_trimmed_pieces_keep_every_shared_window():
    pieces = [b"xxabcdefyy", b"abcdefz", b"0123456789", b"qqqqqq"]
    trimmed, rows, cut = repeats.trim_pieces(pieces, 5)
    assert (trimmed, rows.tolist(), cut.tolist()) == ([b"abcdef", b"abcdef", b"qqqqqq"], [0, 1, 3], [2, 0, 0])
    assert repeats.trim_pieces([b"0123456789"], 5)[0] == []


def test_repeats_match_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    words = ["".join(draw.choice("aeionrst é") for _ in range(draw.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    common, pool = prose(60), [prose(150) for _ in range(12)]
    docs = [
        (i, draw.choice(pool)[draw.randrange(300) :] + common[: draw.randrange(400)] + prose(5) + draw.choice(["", "z" * 400, "ab é" * 90]))
        for i in range(90)
    ] + [(90, None), (91, ""), (92, "q" * 99), (93, "q" * 100), (94, "q" * 101)]
    wanted = brute_force(docs, 100)
    for limit in (2048, 3):
        monkeypatch.setattr(repeats, "PIECE_LIMIT", limit)
        found = repeats.remove_repeats(spark.createDataFrame(docs[::-1], "doc_id long, text string")).collect()
        assert {r.rest.doc_id: bytes(r.kept) for r in found} == wanted


def test_repeats_with_odd_ids_and_columns(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text, 1), (2, text, 2), (2, text, 3), (2, text + " more", 4), (1, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = {r.rest.kept: (len(r.kept), len(r.removed)) for r in repeats.remove_repeats(docs).collect()}
    assert found[5] == (5, 0) and found[1] == (0, 1) and found[2] == found[3]
    assert sum(n > 0 for n, _ in (found[2], found[4])) >= 1
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def kept_words(docs, match):
    """What is left of each document when every window of words is looked up among all earlier ones."""
    seen, left = set(), {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = bytearray(len(words))
        for at in range(len(words) - match + 1):
            window = tuple(words[at : at + match])
            if window in seen:
                covered[at : at + match] = b"\1" * match
            seen.add(window)
        left[doc_id] = len(words), " ".join(w for w, c in zip(words, covered) if not c)
    return left


def test_repeated_phrases_match_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    words = [*("".join(draw.choice("aeionrst") for _ in range(draw.randrange(1, 7))) for _ in range(300)), "é　x", " "]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    common, pool = prose(70), [prose(150) for _ in range(10)]
    docs = []
    for i in range(120):
        text = draw.choice(pool)[draw.randrange(100) :] + common[: draw.randrange(70)] + prose(5)
        text += draw.choice([[], ["la"] * 60, prose(7) * 9, ["tick", "tock"] * 30])
        if draw.random() < 0.5:
            text[draw.randrange(len(text))] = "changed"
        docs.append((i, draw.choice([" ", "\n", " \t"]).join(text)))
    docs += [(120, None), (121, ""), (122, " \n"), (123, " ".join(common[:19])), (124, " ".join(common[:20])), (125, " ".join(prose(9000) * 2))]
    wanted = kept_words(docs, 20)
    for bucket, part in ((phrases.BUCKET_BYTES, phrases.PART_WORDS), (5000, 64)):
        monkeypatch.setattr(phrases, "BUCKET_BYTES", bucket)
        monkeypatch.setattr(phrases, "PART_WORDS", part)
        monkeypatch.setattr(phrases, "AUTOMATON_WORDS", part * 8)
        found = phrases.remove_phrases(spark.createDataFrame(docs[::-1], "doc_id long, text string")).collect()
        assert {r.rest.doc_id: (r.n_words, r.kept) for r in found} == wanted


def test_repeated_phrases_with_odd_ids_and_columns(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text, 1), (2, text, 2), (2, text, 3), (2, text + " more", 4), (1, "short", 5)]
    found = {r.rest.kept: r for r in phrases.remove_phrases(spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()}
    assert found[5].kept == "short" and found[1].kept == "" and found[2].kept == found[3].kept
    assert sorted((found[2].kept, found[4].kept)) in (["", text + " more"], ["more", text])
    assert phrases.remove_phrases(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cut_texts_lose_broken_characters_only(spark):
    # Made-up text: replacement characters of its own, and characters of three bytes that a cut can go through.
    repeated = "".join(chr(0x4E00 + i) for i in range(60))
    texts = ["� one " + repeated, "a�b" + chr(0x4E00 + 61) + repeated[1:] + "�", "�"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.rest.doc_id: r.kept for r in repeats.remove_repeats(docs, match=100, as_text=True).collect()}
    assert kept == {0: texts[0], 1: "a�b" + chr(0x4E00 + 61) + "�", 2: "�"}
    # The first byte of é and the last one of ü stay; they don't join into another character.
    shared = "".join(map(str, range(100, 140)))
    docs = spark.createDataFrame([(0, f"©{shared}ö"), (1, f"é{shared}ü")], "doc_id long, text string")
    kept = {r.rest.doc_id: r.kept for r in repeats.remove_repeats(docs, match=100, as_text=True).collect()}
    assert kept == {0: f"©{shared}ö", 1: ""}
