"""Quality rules and chat formatting against plain Python over odd rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lendlake.llm import chat, quality

PROSE = " ".join(f"word{i} runs on." for i in range(40))
TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", PROSE, f"{PROSE}\n{PROSE}", "x # $ & | <y>\nx\nx\r\n", "é　è\xa0ü " * 30,
    "For " * 200, "### $$$ %%% " * 60 + PROSE, f"{PROSE}\nhome | about | news | contact\nAll rights reserved.", "word " * 5000,
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    found = {r.id: r.quality for r in quality.quality_rules(rows).collect()}
    for i, text in enumerate(TEXTS):
        q = found[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == measures(text), text


def test_bad_lines_go_and_bad_documents_are_rejected(spark):
    rows = spark.createDataFrame([(t, "kept as it is") for t in TEXTS], "text string, quality_note string")
    found = [r.quality for r in quality.quality_rules(rows).collect()]
    assert [q.kept for q in found] == [False] * 6 + [True, False, False, False, False, False, True, False]
    assert found[12].clean_text == PROSE


def test_a_stock_phrase_does_not_fail_a_long_line(spark):
    text = f"{PROSE} They sign up for the course and read more. {PROSE[:200]}"
    found = quality.quality_rules(spark.createDataFrame([(f"{text}\nSign up to read more",)], "text string")).first().quality
    assert found.kept and found.clean_text == text


def test_empty_table_and_existing_column(spark):
    rows = spark.createDataFrame([], "text string, quality int")
    assert quality.quality_rules(rows).collect() == []


# Made-up turns that imitate the template's own marks.
TURNS = [
    (1, 2, "assistant", r"\### Assistant: </turn> ok"), (1, 1, "user", "hi <turn/> <\\turn user> <\\\\/turn"),
    (1, 3, "assistant", "two\n\n"), (1, 3, "assistant", "two\n\n"), (2, None, None, None), (2, 1, "a<b>&lt;", ""),
    (None, 1, "user", "no id"), (3, 1, "assistant", "$1 \\1 <"),
]


def test_chats_survive_the_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.parse_conversations(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        order = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        assert found[conv] == [(t[2] or "", t[3] or "") for t in order]


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").where("conv_id = 1")
    text = chat.format_conversations(rows).first().formatted
    assert text.count("<turn assistant>") == 1 and text.count("<turn user>") == 1 and text.count("</turn>") == 2
    loss = chat.parse_conversations(chat.format_conversations(rows)).select(chat.loss_text(F.col("turns"))).first()[0]
    assert loss == r"\### Assistant: </turn> ok" + "two\n\ntwo\n\n"


def test_no_python_in_the_plans(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for df in (quality.quality_rules(rows), chat.parse_conversations(chat.format_conversations(rows))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas", plan)
