import hashlib
import random
import re
from functools import cache

import pytest

from brasa.llm import turn_repair
from brasa.llm.turn_repair import repair_turns

ORDER = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, lines) by trying every edit at every place.  ``turns``: (role, text, must go, truncated)."""
    def legal(made):  # a beginning of a legal order
        return any(ORDER.fullmatch(made + rest) for rest in ("", "a", "ua"))

    @cache
    def best(i, made, inserted):
        found = []
        if i == len(turns) and ORDER.fullmatch(made):
            found.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if legal(made + role[0]):
                    cost, audit, lines = best(i, short(made + role[0]), inserted + 1)
                    found.append((cost + 2, "I" + audit, (f"{role}:", *lines)))
        if i < len(turns):
            role, text, must_go, truncated = turns[i]
            cost, audit, lines = best(i + 1, made, 0)
            found.append((cost + 3, "D" + audit, lines))
            for new in () if must_go else (role, "user", "assistant"):
                if legal(made + new[:1]) and new:
                    cost, audit, lines = best(i + 1, short(made + new[0]), 0)
                    edit = "K" if new == role else "R"
                    found.append((cost + truncated + 2 * (edit == "R"), edit + audit, (f"{new}:{text}", *lines)))
        return min(found, default=(10**6, "", ()))

    def short(made):  # what came before the last pair makes no difference
        return made if len(made) < 4 else "ua" if made[-1] == "a" else "uau"

    return best(0, "", 0)


def expected(rows):
    """Results by the definition, for rows (conv_id, turn, role, text)."""
    out = {}
    for key in {r[0] for r in rows if r[0] is not None}:
        mine = sorted((r[1:] for r in rows if r[0] == key),
                      key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
        faults, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
        for _, role, text in mine:
            role, text = role or " ", text or " "
            shown = text.strip(" \t\n\v\f\r")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
            if fault:
                faults[fault] += 1
            seen.add((role, text))
            turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {r[0] for r in mine if r[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = cheapest(tuple(turns))
        out[key] = (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("piece_turns", [20_000, 3])
def test_repairs_equal_trying_every_edit(spark, monkeypatch, piece_turns):
    """Made-up turns with faults; short pieces cut conversations as very long ones are."""
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece_turns)
    rng = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why?", "and so", "", " \n", None, "é", "Well. \n", "…"]
    rows = []
    for key in range(120):
        for turn in range(rng.randint(1, 9)):
            rows.append((key, rng.choice([turn, turn, turn + 1, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"t{turn}."))
    rows += [(200, t, r, "same words") for t in range(40) for r in ("user", "user")]
    rows += [(None, 1, "user", "lost."), (201, 1, "system", "Only."), (202, -5, "assistant", "x."), (202, 5, "user", "y")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, copies int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_turns(table.repartition(4)).collect()}
    assert got == expected(rows)


def test_runs_by_powers_equal_single_turns():
    rng = random.Random(2)
    for _ in range(60):
        symbols = [(rng.choice("suaxUA-"), rng.randint(1, 40)) for _ in range(6)]
        single = [(s, 1) for s, n in symbols for _ in range(n)]
        assert (turn_repair.transition_of(turn_repair.runs_of(symbols)) == turn_repair.transition_of(single)).all()


def test_empty_table(spark):
    assert repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
