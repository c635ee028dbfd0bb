"""Conversation repair against a search over plain strings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from kredo.llm.conversation_repair import Repair, Turn, audit_conversations, repair_conversations

NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, letters and roles of the repair of ``(role, fault)`` turns."""

    def with_inserts(best):
        changed = True
        while changed:
            changed = False
            for speaker, (cost, letters, roles) in list(best.items()):
                follows = NEXT[speaker]
                found = cost + 5, letters + "I", [*roles, NAMES[follows]]
                if follows not in best or found < best[follows]:
                    best[follows], changed = found, True
        return best

    best = with_inserts({"": (0, "", [])})
    for role, fault in turns:
        new = {}
        for speaker, (cost, letters, roles) in best.items():
            offers = [(speaker, 2, "D", [])]
            if fault not in ("blank", "duplicate"):
                more, follows = 5 if fault else 0, NEXT[speaker]
                offers += [(follows, 1 + more, "R", [NAMES[follows]])]
                offers += [(follows, more, "K", [role])] if role[:1] == follows else []
                offers += [("s", more, "K", [role])] if speaker == "" and role[:1] == "s" else []
            for to, price, letter, said in offers:
                found = cost + price, letters + letter, roles + said
                new[to] = min(new.get(to, found), found)
        best = with_inserts(new)
    return min(best[speaker] for speaker in ("", "a") if speaker in best)


def test_repairs_match_a_search_over_strings():
    chance = random.Random(1)
    for n in range(400):
        roles = chance.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "other", ""]])
        turns = [(chance.choice(roles), chance.choice([None] * 6 + ["blank", "duplicate", "truncated"]))
                 for _ in range(chance.randrange(60))]
        repair = Repair()
        repair.settle_at = repair.settle_after = chance.choice([1, 5, 1000])
        edits = [(edit.letter, edit.role, edit.turn) for number, (role, fault) in enumerate(turns)
                 for edit in repair.add(Turn(number, role, "", fault))]
        edits += [(edit.letter, edit.role, edit.turn) for edit in repair.finish()]
        _, letters, said = cheapest_edits(turns)
        assert "".join(letter for letter, _, _ in edits) == letters
        assert [role for letter, role, _ in edits if letter != "D"] == said
        assert [turn.number for letter, _, turn in edits if letter != "I"] == list(range(len(turns)))


def test_long_conversations_keep_few_turns_in_memory():
    repair, given = Repair(), 0
    for number in range(50_000):
        given += sum(1 for _ in repair.add(Turn(number, "user" if number % 2 else "assistant", "", None)))
    assert given > 45_000
    one_speaker = Repair()
    edits = [edit.letter for number in range(5_000) for edit in one_speaker.add(Turn(number, "user", "", None))]
    edits += [edit.letter for edit in one_speaker.finish()]
    assert edits.count("R") == edits.count("K") == 2_500


def test_audit_of_conversations(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
            (2, 5, "assistant", "What "), (2, None, None, None), (3, None, "user", "  "),
            (None, 1, "user", "Why?"), (None, 2, "user", "Because.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "2 as copy")
    found = {row["conv_id"]: tuple(row)[1:] for row in audit_conversations(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 0, 1, 0, 1, 2, "KKKD", digest("system:Rules.\nuser:Hi.\nassistant:Hello.")),
        2: (0, 1, 0, 1, 1, 4, "DD", digest("")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:Why?\nassistant:Because.")),
    }
    repaired = repair_conversations(turns).where("conv_id = 1 and role is not null").orderBy("edit_no").collect()
    assert [(row["role"], row["text"]) for row in repaired] == [("system", "Rules."), ("user", "Hi."), ("assistant", "Hello.")]
    assert audit_conversations(turns.limit(0)).count() == 0
