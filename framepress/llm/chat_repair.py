"""Conversations brought into a legal order of turns at the least cost, and rendered.

A legal conversation may open with system turns, then user and assistant take turns,
the user first. Real logs break this: two turns of one speaker in a row, unknown
roles, a missing question. Each turn may keep its role or get another (relabel); a
turn of the same role as the one before is merged into it; where the other speaker
is missing, an empty turn is inserted. Dynamic programming over the states "what
spoke last" finds the cheapest repair of the whole sequence.

Costs from state to state of consecutive stretches combine like matrix products, so a
very long conversation is cut into stretches that are solved by different tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import settled, small_side
from framepress.operators.ranking import global_row_number

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
# Other names that chat logs use for these roles.
ROLES |= {"developer": SYSTEM, "human": USER, "prompter": USER, "ai": ASSISTANT, "bot": ASSISTANT, "gpt": ASSISTANT, "model": ASSISTANT}
NAMES = ["", "system", "user", "assistant"]
MERGE, RELABEL, UNKNOWN, INSERT = 1.0, 2.0, 0.5, 3.0
STRETCH = 512


def step_costs(role: int | None) -> np.ndarray:
    """Cost of one turn with this role (null: unknown), from each state to each state."""
    costs = np.full((4, 4), np.inf)
    for last in range(4):
        for new in (SYSTEM, USER, ASSISTANT):
            if new == SYSTEM and last in (USER, ASSISTANT):
                continue
            relabel = 0.0 if role == new else UNKNOWN if role is None else RELABEL
            if new == last:
                order = MERGE
            elif (new == USER and last != USER) or (new == ASSISTANT and last == USER) or new == SYSTEM:
                order = 0.0
            else:
                order = INSERT
            # Instead of merging, an empty turn of the other speaker may part the two; merging is always cheaper.
            costs[last, new] = relabel + order
    return costs


STEPS = {role: step_costs(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def known_role(role: str | None) -> int | None:
    return ROLES.get(role.strip().lower()) if isinstance(role, str) else None


def stretch_costs(roles: list[int | None]) -> np.ndarray:
    """Least cost from each state before a stretch of turns to each state after it."""
    costs = np.where(np.eye(4) > 0, 0.0, np.inf)
    for role in roles:
        costs = (costs[:, :, None] + STEPS[role][None]).min(1)
    return costs


def best_states(steps: list[np.ndarray], start: int, end: int | None = None) -> list[int]:
    """The cheapest states after each step from ``start``, to ``end`` if given; ties go to the earlier state."""
    cost, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for step in steps:
        total = cost[:, None] + step
        back.append(total.argmin(0))
        cost = total.min(0)
    states = [int(cost.argmin()) if end is None else end]
    for came_from in reversed(back[1:]):
        states.append(int(came_from[states[-1]]))
    return states[::-1]


def render(turns: list[tuple[int | None, str]], states: list[int], last: int, final: bool) -> tuple[str, int, int, int]:
    """Text of a stretch in the repaired order, and how many turns were merged, relabelled and inserted."""
    parts, merged, relabelled, inserted = [], 0, 0, 0
    for (role, text), state in zip(turns, states):
        relabelled += role != state
        if state == last:
            merged += 1
            parts.append("\n" + text)
        else:
            if last != START:
                parts.append("<|end|>\n")
            if state == ASSISTANT and last != USER:
                inserted += 1
                parts.append("<|user|>\n<|end|>\n")
            parts.append(f"<|{NAMES[state]}|>\n{text}")
        last = state
    return "".join(parts) + ("<|end|>\n" if final else ""), merged, relabelled, inserted


def turn_place() -> Column:
    """A turn's place in its conversation; turns without a number come last, spread by their text's hash."""
    return F.coalesce(F.col("turn").cast("long"), F.lit(2**40) + F.pmod(F.xxhash64("text", "role"), F.lit(2**20)))


def cut_stretches(turns: DataFrame) -> DataFrame:
    """Distinct ``turns`` with ``stretch``: 0, 1, ... for each ``STRETCH`` turns of a conversation in order.

    Only long conversations are ranked, all in one range-partitioned order, so that
    no task holds a whole one, whatever numbers its turns have.
    """
    long = settled(turns.groupBy(F.col("conv_id").alias("long")).count().where(F.col("count") > STRETCH).select("long"), "long-chats")
    n_long = long.count()
    distinct = lambda df: df.dropDuplicates(["conv_id", "place", "role", "text"])
    if not n_long:
        return distinct(turns).withColumn("stretch", F.lit(0).cast("long"))
    is_long = F.col("conv_id").eqNullSafe(F.col("long"))
    short = distinct(turns.join(small_side(long, n_long), is_long, "left_anti")).withColumn("stretch", F.lit(0).cast("long"))
    rest = distinct(turns.join(small_side(long, n_long), is_long, "left_semi")).withColumn("unnamed", F.col("role").isNull())
    ranked = global_row_number(rest, ["conv_id", "place", "unnamed", "role", "text"])
    first = ranked.groupBy(F.col("conv_id").alias("long")).agg(F.min("rank").alias("first"))
    ranked = ranked.join(small_side(first, n_long), is_long).withColumn("stretch", F.floor((F.col("rank") - F.col("first")) / STRETCH))
    return short.unionByName(ranked.select(short.columns))


def repair_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as legal chat text.

    Turns go by number; of turns that repeat number, role and text one counts, and
    others with the same number follow by role and text. A null text is empty.
    Returns ``conv_id``, ``part``, ``n_parts``, ``chat`` and the numbers of turns
    ``merged``, ``relabelled`` and ``inserted``. A conversation is one row, but one
    of more than ``STRETCH`` turns comes in parts, which read on in
    order. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = conversations.select("conv_id", turn_place().alias("place"), "role", F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct("place", F.col("role").isNull().alias("unnamed"), "role", "text")
    grouped = cut_stretches(turns).groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    stretches = settled(grouped.select("conv_id", "stretch", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")), "chat-stretches")

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda own: stretch_costs([known_role(r) for r in own]).ravel().tolist())

    @F.pandas_udf("array<int>")
    def states(found: pd.Series) -> pd.Series:
        return found.map(lambda steps: best_states([np.reshape(s, (4, 4)) for s in steps], START))

    @F.pandas_udf("chat string, merged int, relabelled int, inserted int")
    def write(roles: pd.Series, texts: pd.Series, before: pd.Series, after: pd.Series, final: pd.Series) -> pd.DataFrame:
        made = []
        for own_roles, own_texts, last, end, closes in zip(roles, texts, before, after, final):
            known = [known_role(r) for r in own_roles]
            made.append(render(list(zip(known, own_texts)), best_states([STEPS[r] for r in known], last, end), last, closes))
        return pd.DataFrame(made, columns=["chat", "merged", "relabelled", "inserted"])

    by_chat = stretches.select("conv_id", F.struct("stretch", costs("roles").alias("costs")).alias("s")).groupBy("conv_id")
    by_chat = by_chat.agg(F.sort_array(F.collect_list("s")).alias("found")).withColumn("states", states("found.costs"))
    parts = by_chat.select(F.col("conv_id").alias("c"), F.size("found").alias("n_parts"), "states", F.posexplode("found.stretch").alias("part", "s"))
    before = F.coalesce(F.get("states", F.col("part") - 1), F.lit(START))
    plan = parts.select("c", "s", "part", "n_parts", before.alias("before"), F.get("states", F.col("part")).alias("after"))
    placed = stretches.join(plan, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s")))
    chat = write("roles", "texts", "before", "after", F.col("part") + 1 == F.col("n_parts"))
    return placed.select("conv_id", "part", "n_parts", chat.alias("chat")).select("conv_id", "part", "n_parts", "chat.*")
