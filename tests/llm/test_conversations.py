import hashlib
import random
import re
from functools import lru_cache

from orderflow.llm.conversations import Repairer, placed_turns, repair_conversations, written_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string"
STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
PUT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cost, letters and turns of the cheapest edits, by trying all of them; ``turns`` hold role, text, fault."""
    @lru_cache(None)
    def best(i, state, puts):
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def add(cost, letter, rest, *turn):
            options.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        name = {"u": "user", "a": "assistant"}[PUT[state]]
        if puts < 3:
            add(2, "I", best(i, PUT[state], puts + 1), (name, ""))
        if i < len(turns):
            role, text, fault = turns[i]
            add(3, "D", best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                add(2 + (fault == "truncated"), "R", best(i + 1, PUT[state], 0), (name, text))
                if (role or "-")[0] in STATES[state]:
                    add(fault == "truncated", "K", best(i + 1, STATES[state][role[0]], 0), (role, text))
        return min(options, default=(1000, "", ()))

    return best(0, "", 0)


def with_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        words = re.sub(r"[ \t\n\x0b\f\r]+", "", text or "")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_cheapest_edits_in_any_order_of_signatures():
    random.seed(2)
    letters = {"x": ("user", "", "blank")} | {
        c: (r, ".", "") for c, r in zip("suao", ("system", "user", "assistant", "tool"))} | {
        c: (r, "cut", "truncated") for c, r in zip("SUAO", ("system", "user", "assistant", "tool"))}
    signatures = ["".join(random.choices("suaoSUAOx", [1, 4, 4, 1, 1, 2, 2, 1, 2], k=random.randrange(9))) for _ in range(1500)]
    for order in (signatures, sorted(signatures, key=lambda s: s[::-1])):
        repairer = Repairer()
        for signature in order:
            assert repairer.repair(signature) == plain_repair(tuple(letters[c] for c in signature))[:2]


def test_equals_brute_force(spark):
    # Roles and texts are made up for this test.
    random.seed(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No", " \n", "", None, "Why?\t", "¿Qué", " "]
    rows = [(c, random.choice([None, 0, 1, 2, 3, 4, 5]), random.choice(roles), random.choice(texts), "x")
            for c in [*range(60), None] for _ in range(random.randrange(1, 9))]
    rows += [(100, t, "user", f"Line {t}.", "x") for t in range(5000)]
    repairs, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in written_digests(repaired).collect()}
    found = {r.conv_id: r for r in repairs.collect()}
    lowest = lambda value: (value is not None, value if value is not None else 0)
    text = lambda value: (value is not None, (value or "").encode())
    conversations = {r[0] for r in rows}
    assert set(found) == conversations
    for c in conversations - {100}:
        turns = sorted((r[1:4] for r in rows if r[0] == c), key=lambda r: (lowest(r[0]), text(r[1]), text(r[2])))
        turns = with_faults([t[1:] for t in turns])
        cost, audit, left = plain_repair(tuple(turns))
        initials = [(r or "-")[:1] or "-" for r, *_ in turns]
        faults = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        r = found[c]
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (*faults, illegal, cost, audit)
        written = "\n".join(f"{role}:{text}" for role, text in left)
        assert digests.get(c) == (hashlib.sha256(written.encode()).hexdigest() if left else None)
    assert found[100].cost == 5000 and len(found[100].audit) >= 5000


def test_no_turns(spark):
    repairs, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.count() == repaired.count() == written_digests(repaired).count() == 0
    assert placed_turns(spark.createDataFrame([(1, 1, "user", "Hi.", "x")], SCHEMA)).first().position == 1
