"""Conversation repair against trying all edits, over made-up chat turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from gridloss.llm.conversation_repair import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, block int"
TEXTS = ["Hello.", "Yes!", "No?", "and then", "", " \t", "é. ", None, "Why", "ok."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None, "", "uncle"]


def made(seed, conversations, longest):
    r = random.Random(seed)
    rows = []
    for c in range(conversations):
        alternating = r.random() < 0.5
        for t in range(r.randint(1, longest)):
            role = ROLES[t % 2] if alternating and r.random() < 0.9 else r.choice(ROLES)
            text = r.choice(TEXTS) if r.random() < 0.5 else f"Turn {t}."
            rows.append((c or None, r.choice([t, t, t, t + 3, t // 2, None]), role, text, "x", 1))
    return rows


def cheapest(roles, faults):
    """Cost, letters and result of the best repair, by a search that expands the cheapest and then first letters."""
    follows = {"": "us", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, kept = heapq.heappop(queue)
        if at == len(roles) and last in ("", "a"):
            return cost, letters, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        name = {"u": "user", "a": "assistant"}[follows[last][0]]
        heapq.heappush(queue, (cost + 5, letters + "I", at, name[0], (*kept, (name, None))))
        if at < len(roles):
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, last, kept))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                if roles[at][:1] and roles[at][0] in follows[last]:
                    heapq.heappush(queue, (more, letters + "K", at + 1, roles[at][0], (*kept, (roles[at], at))))
                heapq.heappush(queue, (more + 1, letters + "R", at + 1, name[0], (*kept, (name, at))))


def expected(rows):
    conversations, out = defaultdict(list), []
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        seen, faults = set(), []
        for _, _, role, text in turns:
            bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            faults.append(fault)
        roles, numbers = [t[2] for t in turns], [t[1] for t in turns if t[0]]
        cost, letters, kept = cheapest(roles, faults)
        lines = "\n".join(f"{role}:{'' if at is None else turns[at][3]}" for role, at in kept)
        out.append(
            (
                conv_id or -1,
                max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                cost,
                letters,
                hashlib.sha256(lines.encode()).hexdigest(),
            )
        )
    return sorted(out)


@pytest.mark.parametrize("conversations, longest, tasks", [(300, 9, None), (12, 60, 40), (1, 400, 7)])
def test_repairs_are_the_cheapest(spark, conversations, longest, tasks):
    rows = made(conversations, conversations, longest)
    found = conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), tasks)).collect()
    assert sorted((r.conv_id or -1, *r[1:]) for r in found) == expected(rows)


def test_edits_and_no_turns(spark):
    rows = [(1, 0, "assistant", "Hello.", "x", 1), (1, 1, "assistant", "Hello.", "x", 1), (1, 2, "assistant", "word " * 100000 + ".", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = repair_conversations(turns).orderBy("place", "step").collect()
    assert [(r.edit, r.fault, r.new_role) for r in found] == [("R", None, "user"), ("D", "duplicate", None), ("K", None, "assistant")]
    assert found[2].new_text == rows[2][3] and found[1].text == "Hello."
    assert conversation_reports(repair_conversations(turns.limit(0))).count() == 0
