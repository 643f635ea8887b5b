"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from cutline.execution import create_small_df
from cutline.llm.conversations import repair_conversations, summarize_repairs
from cutline.llm.edit_tables import BlockTables, EditCosts
from tests.llm.corpora import random_text, sha256, with_conflicting_columns
from tests.support import assert_same_rows, group_by_key

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]


def find_min_cost_edits(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the optimal repair by best-first search on (cost, audit). Each turn is (role, text, defect)."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, role_codes, messages = heapq.heappop(queue)
        if (pos, role_codes) in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, messages
        visited.add((pos, role_codes))
        edits = [("I", costs.insert, 0, (role, "")) for role in ("user", "assistant")]
        if pos < len(turns):
            role, text, defect = turns[pos]
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", pos + 1, role_codes, messages)
            )
            if defect in (None, "truncated"):
                penalty = costs.truncated * (defect == "truncated")
                edits += [
                    ("R", costs.rerole + penalty, 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
                edits.append(("K", penalty, 1, (role, text)))
        for op, edit_cost, step, message in edits:
            code = message[0][:1] or "?"
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    pos + step,
                    role_codes + code,
                    (*messages, message),
                ),
            )


def brute_force(conv_id: int, rows: list[tuple]) -> dict:
    """Return the expected repair summary for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows, turns = sorted(rows, key=lambda row: (row[0] is not None, *row)), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        is_seen = (role, text) in [turn[:2] for turn in turns]
        defect = (
            "blank"
            if not body
            else (
                "duplicate"
                if is_seen
                else "truncated" if body[-1] not in ".!?" else None
            )
        )
        turns.append((role, text, defect))
    turn_numbers, (cost, audit, messages) = {row[0] for row in rows} - {
        None
    }, find_min_cost_edits(turns)
    return {
        "conv_id": conv_id,
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        ),
        **{
            defect: sum(turn[2] == defect for turn in turns)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for role, text in messages)
        ),
    }


def expected_summaries(rows: list[tuple]) -> list[dict]:
    conv_ids = {row[0] for row in rows} - {None}
    return [
        brute_force(conv_id, [row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    ]


def make_noisy_conversation(conv_id: int, n_turns: int) -> list[tuple]:
    rng = random.Random(conv_id)

    def make_turn(pos: int) -> tuple:
        role = (
            rng.choice([*ROLES, "agent", "User", "", None])
            if rng.random() < 0.3
            else ROLES[1 + pos % 2]
        )
        noisy_text = rng.choice(
            [
                None,
                "",
                " \t\v",
                "\u00a0",
                "Again.",
                "Again",
                f"Cut {pos}",
                f"So? {pos}! \n",
            ]
        )
        turn_number = (
            rng.choice([None, pos - 1, pos + 5]) if rng.random() < 0.15 else pos
        )
        return (
            conv_id,
            turn_number,
            role,
            noisy_text if rng.random() < 0.35 else f"Turn {pos}.",
        )

    return [make_turn(pos) for pos in range(n_turns)]


def table(spark, rows):
    extra = dict.fromkeys(
        ["after", "audit", "cost", "is_repeat", "part", "place", "state", "turns"],
        lit("extra"),
    )
    return with_conflicting_columns(
        create_small_df(spark, rows, TURN_SCHEMA)
    ).withColumns(extra)


def assert_trace_matches_search(tables: BlockTables, symbols: str) -> None:
    turns = [
        (ROLES[int(symbol) % 4], "", [None, "truncated", "blank"][int(symbol) // 4])
        for symbol in symbols
    ]
    edits, cost, _ = tables.trace(symbols)
    assert (cost, "".join(edit.letter for edit in edits)) == find_min_cost_edits(
        turns, tables.costs
    )[:2]


def test_short_conversations_get_lexicographically_first_min_cost_audit():
    tables = BlockTables(block_turns=3)
    for length in range(5):
        for symbols in product("012345678", repeat=length):
            assert_trace_matches_search(tables, "".join(symbols))


@pytest.mark.parametrize(
    ("costs", "block_turns"),
    [(EditCosts(), 4), (EditCosts(1, 1, 1, 0), 1), (EditCosts(7, 2, 5, 4), 2)],
)
def test_tie_breaking_across_blocks_matches_global_search(costs, block_turns):
    tables = BlockTables(costs, block_turns)
    rng = random.Random(0)
    for _ in range(200):
        assert_trace_matches_search(
            tables, "".join(rng.choices("0111222345678", k=rng.randint(5, 25)))
        )


def test_tables_reject_zero_cost_edits_and_oversized_blocks():
    for args in ([EditCosts(insert=0)], [EditCosts(), 8]):
        with pytest.raises(ValueError):
            BlockTables(*args)


def test_repair_matches_worked_example(spark):
    turns = [("user", "Hi!")] * 2 + [
        ("tool", "Hello."),
        ("user", "Why?"),
        ("assistant", "So."),
        ("user", "Oh!"),
    ]
    (result,) = repair_conversations(
        table(spark, [(1, 2 * pos, *turn) for pos, turn in enumerate(turns)])
    ).collect()
    assert (
        result.gaps,
        result.duplicate,
        result.illegal,
        result.cost,
        result.audit,
    ) == (5, 1, 3, 10, "KDRKKKI")
    assert result.messages[:2] == [(0, "user", "Hi!"), (4, "assistant", "Hello.")]
    assert result.messages[-2:] == [(10, "user", "Oh!"), (None, "assistant", "")]


def test_edge_case_conversations_match_brute_force(spark):
    rows = [
        row
        for conv_id in range(300)
        for row in make_noisy_conversation(conv_id, conv_id % 11)
    ]
    rows += [
        (400, 0, "user", random_text(0, 200_000)),
        (401, None, None, None),
        (None, 0, "user", "Whose?"),
        rows[5],
    ]
    rows += [(402, -(2**63), "user", "First."), (402, 2**63 - 1, "assistant", "Last.")]
    assert_same_rows(
        summarize_repairs(repair_conversations(table(spark, rows[::-1]))),
        expected_summaries(rows),
    )


def test_splitting_long_conversations_into_bounded_parts_preserves_result(
    spark, without_broadcasts
):
    rows = [
        *make_noisy_conversation(1, 150),
        *make_noisy_conversation(2, 8),
        *make_noisy_conversation(3, 7),
        *make_noisy_conversation(4, 40),
        *[(5, 1, "user", "Again.")] * 60,
    ]
    rows += [(6, pos, "assistant", f"Only me {pos}.") for pos in range(31)]
    parts_df = repair_conversations(table(spark, rows), part_turns=7)
    assert_same_rows(summarize_repairs(parts_df), expected_summaries(rows))
    parts_by_id = group_by_key(parts_df, "conv_id")
    assert (
        len(parts_by_id[3]) == 1
        and len(parts_by_id[1]) > 20
        and len(parts_by_id[5]) > 8
    )
    assert all(
        len(part["audit"].replace("I", "")) <= 7
        for parts in parts_by_id.values()
        for part in parts
    )


def test_empty_input_returns_no_conversations(spark):
    assert summarize_repairs(repair_conversations(table(spark, []))).count() == 0
