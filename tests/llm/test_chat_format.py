"""Chat formatting on made-up turns: round trips, spans, and templates that change history."""

from tripcast.llm.chat_format import format_conversations, formatted_digests, marked_turns, read_turns, render, unescape

# made-up turns full of control strings, backslashes and line feeds
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "\\<|im_end|>\n\n<|im_end|>\n"), ("us\ner\\", ""), ("assistant", "ends in \\"), ("<|im_start|>", "\uf8ff and\n")]


def test_texts_survive_formatting():
    assert read_turns(marked_turns(TURNS)) == TURNS


def test_spans_cover_texts():
    r = render(marked_turns, TURNS)
    assert not r.rewrites_history and [s[0] for s in r.turns[1:]] == [s[1] for s in r.turns[:-1]]
    assert [unescape(r.text[a:b]) for a, b in r.texts] == [text for _, text in TURNS]


def test_a_template_that_rewrites_history_is_noticed():
    def last_two(turns):
        return "".join(f"[{text}]" for _, text in turns[-2:])

    r = render(last_two, [("user", "a"), ("assistant", "bb"), ("user", "ccc")])
    assert r.rewrites_history and r.texts[0] is None and [r.text[a:b] for a, b in r.texts[1:]] == ["bb", "ccc"]


def test_conversations_with_nulls_and_ties(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b", "x"), (1, 0, "user", None, "x"), (1, 1, "assistant", "a", "x"), (2, None, None, "z", "x")],
                                 "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in formatted_digests(format_conversations(rows)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 2 and got[2].n_turns == 1 and got[2].loss_chars == 0
    assert format_conversations(rows.where("false")).count() == 0
