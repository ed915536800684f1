"""Word runs, marked words and turn repair against plain versions of the same rules.

All texts and chat turns are made up for the tests.
"""

import heapq
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ridewait.llm.loops import drop_loops
from ridewait.llm.marked_words import decode_words, encode_words, word_segmenter
from ridewait.llm.turns import repair_conversations


def plain_runs(words):
    """Every stretch and period, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts():
    chosen = random.Random(4)
    texts = [None, "", " \n", "word", "a " * 3000, "a b\tc\n" * 700, "x\x85x x x x x x"]
    for _ in range(600):
        words = []
        for _ in range(chosen.randrange(1, 7)):
            unit = [chosen.choice(["a", "A", "b", "é"]) for _ in range(chosen.randrange(1, 8))]
            words += unit * chosen.randrange(1, 7)
            del words[len(words) - chosen.randrange(3):]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = repeating_texts() + ["a b a b a b a b"] * 2
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in drop_loops(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in repeats)


def test_runs_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_loops(empty).collect() == []


def test_marked_words_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    parts = ["a", "é", "the", " ", "  ", "\n", "\t", "\xa0", "1", "!", "漢字", "😀", "▁", "▁▁", "\x00", "<s>", "<unk>", "<0x0A>", "ing"]
    chosen = random.Random(6)
    texts = [None, "", " ", "a ", "a" * 5000, " " * 5000, "same", "same"]
    texts += ["".join(chosen.choices(parts, k=chosen.randrange(50))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokens = encode_words(docs, path)
    found = {r.doc_id: r.ids for r in tokens.collect()}
    back = {r.doc_id: r.text for r in decode_words(tokens, path).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert found[i] == want and back[i] == library.decode(want)
    assert encode_words(docs.limit(0), path).collect() == []


def test_models_with_pieces_over_word_starts_are_refused(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda self, i: "of▁the")
    word_segmenter.cache_clear()
    with pytest.raises(ValueError, match="start of a word"):
        word_segmenter(path)
    word_segmenter.cache_clear()


def plain_repair(turns):
    """Try edits in the order of costs and then of letters until one path reaches the end."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("b" if not words else "d" if (role, text) in seen else "" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    # Where each role may stand: s at the start, u then a; 3 is after a pair.
    follows = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    paths, least = [(0, "", 0, 0, ())], {}
    while paths:
        cost, audit, at, place, kept = heapq.heappop(paths)
        if at == len(turns) and place in (0, 3):
            return faults, cost, audit, list(kept)
        if least.setdefault((at, place), cost) < cost:
            continue
        due, then = ("assistant", 3) if place == 2 else ("user", 2)
        heapq.heappush(paths, (cost + 5, audit + "I", at, then, (*kept, (due, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(paths, (cost + 2, audit + "D", at + 1, place, kept))
            if faults[at] in ("", "t"):
                more = cost + 5 * (faults[at] == "t")
                heapq.heappush(paths, (more + 1, audit + "R", at + 1, then, (*kept, (due, text))))
                if (place, role[:1]) in follows:
                    heapq.heappush(paths, (more, audit + "K", at + 1, follows[place, role[:1]], (*kept, (role, text))))
    raise AssertionError("no repair")


def test_repair_equals_a_search_over_all_edits(spark):
    chosen = random.Random(9)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "So", "?", " \n", "", None, *(f"Fact {i}." for i in range(20))]
    rows = [(conv, chosen.choice([turn, turn, turn, turn + 1, None]), chosen.choice(roles), chosen.choice(texts), "x")
            for conv in [*range(700), None] for turn in range(chosen.randrange(1, 9))]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost string").repartition(5)
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        turns = sorted(((t, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, cost, audit, kept = plain_repair(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        assert (row.cost, row.audit, [tuple(t) for t in row.repaired]) == (cost, audit, kept)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][0] + b[1][0] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_of_one_very_long_conversation_and_of_none(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Number {i}.") for i in range(20_001)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = repair_conversations(frame).first()
    assert (row.cost, row.audit[0], row.audit.count("K")) == (2, "D", 20_000)
    assert repair_conversations(frame.limit(0)).collect() == []
