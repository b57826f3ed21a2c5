"""Repeated lines, the repair of conversations and spelling variants, against plain versions of what they compute."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from importlib import resources

import duckdb
import pytest

from keyscope.llm import conversations, jobs, line_dedup, spelling

SPACE = " \t\n\x0b\x0c\r"
LONG = "One line that is quite long. " * 4_000
#: Made up for the tests: null, empty, long and repeated texts, lines that differ in case or white space only.
LINES = [
    None, "", "\n\n", "short\nshort\nA shared line here", "a SHARED line here \nÀ quite Long line\n\tA shared line here", LONG + "\n" + LONG, LONG.upper(),
    "à quite long line\nA shared\x0bline here\nshort", "À quite long LINE\r\nA shared line here\x1f", "x\n" * 5_000,
]


def as_documents(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, sha string, first string")


def counted(df):
    return Counter((r.doc_id, r.n_lines, r.n_dropped, sha256(r.text.encode()).hexdigest()) for r in df.collect())


def test_repeated_lines_equal_the_statement(spark, monkeypatch):
    statement = resources.files("keyscope.llm").joinpath("repeated_lines.sql").read_text()
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for docs in (jobs.table(spark, folder, "documents"), as_documents(spark, LINES)):
        con = duckdb.connect()
        con.register("documents", docs.select("doc_id", "text").toArrow())
        want = Counter(con.sql(statement).fetchall())
        assert counted(line_dedup.drop_repeated_lines(docs)) == want
        monkeypatch.setattr(line_dedup, "LEAST_BITS", 1 << 10)
        monkeypatch.setattr(line_dedup, "MOST_BITS", 1 << 10)  # a filter that lets nearly everything through
        monkeypatch.setattr(line_dedup, "FREQUENT", 0.01)
        assert counted(line_dedup.drop_repeated_lines(docs)) == want
        monkeypatch.undo()


def test_rows_that_share_an_id_or_have_none(spark):
    # made-up notes
    rows = [(None, "one note for all"), (2, "one note for all"), (2, "One note for all\nrest"), (3, "rest\none note for ALL"), (None, "nobody has this\nnobody has this")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(None, ""), (2, rows[1][1]), (2, rows[2][1]), (3, "rest"), (None, rows[4][1])]
    )
    assert line_dedup.drop_repeated_lines(as_documents(spark, [])).count() == 0


NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """(cost, audit, repaired turns) by trying all edits; ``turns`` holds (role, text, fault)."""
    best = []

    def go(i, last, cost, audit, kept):
        if best and (cost, audit) > best[0][:2] or len(audit) > 2 * len(turns) + 2:
            return
        if i == len(turns) and last in ("", "a"):
            best[:] = [min(best + [(cost, audit, kept)])]
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, last, cost + 3, audit + "D", kept)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[0] in NEXT[last]:
                    go(i + 1, role[0], cost + more, audit + "K", kept + [(role, text)])
                for other in ("user", "assistant"):
                    if other[0] in NEXT[last]:
                        go(i + 1, other[0], cost + 2 + more, audit + "R", kept + [(other, text)])
        for other in ("user", "assistant"):
            if other[0] in NEXT[last] and audit[-2:] != "II":
                go(i, other[0], cost + 2, audit + "I", kept + [(other, "")])

    go(0, "", 0, "", [])
    return best[0]


def plain_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        inner = text.strip(SPACE)
        fault = "blank" if not inner else "duplicate" if (role, text) in seen else "truncated" if inner[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_equal_all_edits_tried(spark):
    # made-up turns
    dice = random.Random(4)
    rows = []
    for conv in range(150):
        for turn in range(dice.randint(1, 6)):
            role = dice.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, dice.choice([turn, turn, turn + 3, None]), role, dice.choice(["Yes.", "No!", "And then", "", None, "\x0b\t", "Why?  ", "à"]), "clash"))
    rows += [(None, 1, "user", "No conversation.", ""), (None, 3, "assistant", "None at all.", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    more = spark.createDataFrame([(5,), (900,), (900,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns, more).collect()}
    groups = {900: []}
    for conv, turn, role, text, _ in rows:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert found.keys() == groups.keys()
    for conv, group in groups.items():
        group.sort()
        faults = plain_faults([g[2:] for g in group])
        cost, audit, kept = plain_repair(faults)
        numbers = {g[1] for g in group if g[0]}
        r, counts = found[conv], Counter(f for *_, f in faults)
        illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(group, group[1:], strict=False))
        assert (r.audit, r.cost, r.illegal) == (audit, cost, illegal), faults
        assert (r.blank, r.duplicate, r.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()


def test_long_conversations_and_empty_tables(spark):
    turns = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    (found,) = conversations.repair_conversations(turns).collect()
    assert (found.audit, found.cost) == ("K" * 30_001 + "I", 2)
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def edited(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}


def plain_variants(counts, ratio=10):
    letters = sorted(set("".join(counts)))
    near = {w: [x for x in edited(w, letters) if x in counts and x != w] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_equal_all_edits_tried(spark, monkeypatch):
    # made-up words
    dice = random.Random(8)
    counts = {"".join(dice.choices("aéÿ", k=dice.randint(1, 6))): 10 ** dice.randint(0, 5) + dice.randint(0, 1) for _ in range(600)}
    counts |= {"x" * 70: 5, "x" * 69: 50, "x" * 68 + "y": 5, "x" * 65: 1, "x" * 64: 10, "y" * 20_000: 1, "y" * 19_999 + "z": 10}
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, hash int")
    want = plain_variants({w: n for w, n in counts.items() if len(w) < 1_000})
    want |= {("y" * 20_000, "y" * 19_999 + "z", "y" * 19_999 + "z", 1, 1, 10), ("y" * 19_999 + "z", None, "y" * 19_999 + "z", 10, 1, None)}
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == want
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 40)  # filters that let nearly everything through
    few = words.where("length(word) < 7")
    assert {tuple(r) for r in spelling.spelling_variants(few).collect()} == plain_variants({w: n for w, n in counts.items() if len(w) < 7})


def test_words_are_counted_as_whole_runs(spark):
    # made-up sentences; × and ÷ lie between the letters of the code table
    docs = spark.createDataFrame([("Éclairs éclairs ÉCLAIRS, x1 abcdefg_abcdefg ABCDEFGÿ ab×defg",), (None,), ("",), ("AB×DEFG 日本語 abcdefgh1",)], "text string")
    want = {"Éclairs": 2, "éclairs": 1, "abcdefg": 2, "abcdefgÿ": 1, "ab×defg": 2, "abcdefgh": 1}
    assert {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()} == want
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
