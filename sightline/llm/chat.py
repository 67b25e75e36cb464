"""Repair the roles of conversations at least cost and render them as chat text.

A legal conversation may start with system turns and then alternates between user
and assistant, starting with the user. For each turn the repair keeps its role or
relabels it, merges it with the turn before if that has the same role, or puts an
empty turn before it. The choice of least total cost comes from dynamic
programming over the role that a prefix ends in.

Turns are taken in blocks: each block gives the least cost between every pair of
end roles, the blocks of a conversation are chained, and each block is then
settled by itself. So a conversation may be of any length, and texts are never
gathered.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from sightline.session import materialise

BLOCK_TURNS = 2048
# What marks turns in rendered text, with any backslashes that escape it.
MARKER = r"<(\\*)\|(end|system|user|assistant)\|>"
# What a prefix ends in; a conversation begins in "start".
STATES = ("start", "system", "user", "assistant")
ROLES = STATES[1:]
RELABEL_COST = 3
UNKNOWN_COST = 1
MERGE_COST = 1
INSERT_COST = 2


def _steps() -> dict[str, list[tuple[int, int, int, str, str]]]:
    """For each given role the legal steps: state before, state after, cost, action, role of an inserted empty turn."""
    follows = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    found: dict[str, list[tuple[int, int, int, str, str]]] = {}
    for given in (*ROLES, ""):
        steps = []
        for before, role in product(STATES, ROLES):
            cost = 0 if role == given else UNKNOWN_COST if not given else RELABEL_COST
            kind = "keep" if role == given else "relabel"
            if role in follows[before]:
                steps.append((cost, kind, ""))
            elif role == before:
                steps.append((cost + MERGE_COST, "merge" if role == given else "relabel and merge", ""))
            else:
                gap = next((r for r in follows[before] if role in follows[r]), None)
                if gap is None:
                    continue
                steps.append((cost + INSERT_COST, kind, gap))
            cost, kind, gap = steps.pop()
            steps.append((STATES.index(before), STATES.index(role), cost, kind, gap))
        found[given] = steps
    return found


STEPS = _steps()
_FAR = 1 << 40


def _matrix(given: str) -> np.ndarray:
    costs = np.full((len(STATES), len(STATES)), _FAR, np.int64)
    for before, after, cost, _, _ in STEPS[given]:
        costs[before, after] = cost
    return costs


_MATRICES = {given: _matrix(given) for given in STEPS}
_ALL_STEPS = [(given, *step) for given, steps in STEPS.items() for step in steps]
_STEP_NUMBER = {(given, before, after): i for i, (given, before, after, *_) in enumerate(_ALL_STEPS)}


def chain(costs: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Least cost between end states over two stretches, one after the other."""
    return (costs[:, :, None] + more[None, :, :]).min(axis=1)


def _cheapest(costs: list[np.ndarray], before: int, after: int | None) -> list[int]:
    """States after each stretch on the cheapest way; on ties the first state wins."""
    totals = np.full(len(STATES), _FAR, np.int64)
    totals[before] = 0
    came = []
    for stretch in costs:
        ways = totals[:, None] + stretch
        came.append(ways.argmin(axis=0))
        totals = ways.min(axis=0)
    state = int(totals.argmin()) if after is None else after
    states = []
    for sources in reversed(came):
        states.append(state)
        state = int(sources[state])
    return states[::-1]


def settle(roles: list[str], before: int = 0, after: int | None = None) -> list[int]:
    """States after each turn on the cheapest legal way from ``before``, to ``after`` if that is given."""
    return _cheapest([_MATRICES[r] for r in roles], before, after)


@F.pandas_udf(ArrayType(LongType()))
def _block_costs(blocks: pd.Series) -> pd.Series:
    """Least cost between every pair of end states, for each block of roles."""
    def costs(roles: list[str]) -> np.ndarray:
        return reduce(lambda a, b: np.minimum(chain(a, b), _FAR), map(_MATRICES.__getitem__, roles)).ravel()
    return blocks.map(costs)


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def _block_ends(conversations: pd.Series) -> pd.Series:
    """States in which each block of a conversation begins and ends, on the cheapest way through all."""
    def ends(blocks: list[np.ndarray]) -> list[list[int]]:
        states = _cheapest([np.array(b, np.int64).reshape(len(STATES), -1) for b in blocks], 0, None)
        return [list(x) for x in zip([0, *states], states)]
    return conversations.map(ends)


@F.pandas_udf(ArrayType(IntegerType()))
def _settled(blocks: pd.Series, ends: pd.Series) -> pd.Series:
    """Number of the step that each turn of a block takes."""
    def steps(roles: list[str], first: int, last: int) -> list[int]:
        states = settle(roles, first, last)
        return [_STEP_NUMBER[x] for x in zip(roles, [first, *states], states)]
    return pd.Series([steps(list(roles), *map(int, end)) for roles, end in zip(blocks, ends, strict=True)])


def escape_markers(text: Column) -> Column:
    """Put a backslash into each marker that a turn's own text spells out, so that it can't forge a turn.

    A marker that already has backslashes gets one more, so taking one out of each gives the text back.
    """
    return F.regexp_replace(text, MARKER, r"<$1\\|$2|>")


def repair_conversations(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair every conversation; one row per turn, whose pieces in order make the rendered text.

    Returns conv_id, place (from 0, by turn, then text), role (repaired), action
    ("keep", "relabel", "merge" or "relabel and merge"), inserted (role of an
    empty turn put before this one, else null), cost, and piece: the turn's share
    of the rendered conversation, in which every turn is closed and markers in a
    turn's own text are escaped (see :func:`escape_markers`). Null or unknown roles are open to any role at
    little cost, null texts are empty, turns without a number come first, and
    repeated turns are kept and merged. Rows without a conv_id are one
    conversation. Other columns are ignored.
    """
    role = F.lower(F.trim(F.col("role").cast("string")))
    turns = materialise(
        conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
            F.when(role.isin(*ROLES), role).otherwise("").alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id()), "chat_turns")
    # Only keys and roles are ordered; the texts stay where they are until the end.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "tie", "row")
    placed = materialise(
        turns.select("conv_id", "turn", "role", "row", F.xxhash64("text").alias("tie"))
        .withColumn("place", (F.row_number().over(order) - 1).cast("long"))
        .select("conv_id", "role", "row", "place", F.floor(F.col("place") / block_turns).alias("block")), "chat_places")
    blocks = materialise(
        placed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("place", "row", "role"))).alias("turns")),
        "chat_blocks")
    costs = blocks.select("conv_id", "block", _block_costs("turns.role").alias("costs"))
    chains = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
    ends = chains.select("conv_id", F.array_max("blocks.block").alias("last_block"), F.explode(F.arrays_zip(
        F.col("blocks.block").alias("block"), _block_ends("blocks.costs").alias("ends"))).alias("at")).select("conv_id", "last_block", "at.*")
    steps = F.array(*[F.struct(F.lit(STATES[after]).alias("new_role"), F.lit(cost).alias("cost"), F.lit(kind).alias("action"),
                               F.lit(gap or None).cast("string").alias("inserted"))
                      for _, _, after, cost, kind, gap in _ALL_STEPS])
    settled = (blocks.alias("b").join(ends.alias("e"), F.expr("b.conv_id <=> e.conv_id AND b.block = e.block"))
               .select("turns", _settled("turns.role", "ends").alias("steps"),
                       F.when(F.expr("b.block = e.last_block"), F.array_max("turns.place")).alias("last_place"))
               .select("last_place", F.explode(F.arrays_zip("turns", "steps")).alias("at"))
               .select("last_place", "at.turns.row", "at.turns.place", steps[F.col("at.steps")].alias("step"))
               .select("last_place", "row", "place", "step.*"))
    close, merged = F.lit("<|end|>\n"), F.col("action").endswith("merge")
    head = F.concat(F.when(F.col("place") > 0, close).otherwise(""),
                    F.coalesce(F.concat(F.lit("<|"), "inserted", F.lit("|>\n"), close), F.lit("")),
                    F.lit("<|"), "new_role", F.lit("|>\n"))
    return turns.join(settled, "row").select(
        "conv_id", "place", F.col("new_role").alias("role"), "action", "inserted", "cost",
        F.concat(F.when(merged, F.lit("\n")).otherwise(head), escape_markers(F.col("text")),
                 F.when(F.col("place") == F.col("last_place"), close).otherwise("")).alias("piece"))
