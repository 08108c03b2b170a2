"""Conversations brought into the form system, user, assistant, user, assistant ... by the cheapest edits.

A conversation is read as its signature, one letter for each turn.  What the
rest of a conversation costs depends only on that rest and on what the turns
before it ask for next, so conversations with the same ending share it: sorted
by their reversed signatures they are the paths of an automaton whose nodes
stand for endings, and each node is worked out once.
"""

import hashlib
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderflow.llm.storage import Workspace
from orderflow.operators.ranking import rank_in_group

#: Letters for turns: role s(ystem), u(ser), a(ssistant) or o(ther) with fault none, truncated, blank or duplicate.
_CODES = "suaoSUAObBcCdDeE"
_ROLES, _FAULTS, _SIGNATURE = "suaosuaosuaosuao", "....ttttbbbbdddd", "suaoSUAOxxxxxxxx"
_ORDERLY = {"su", "ua", "au"}

#: What may follow: at the start, after a system turn, after a user turn and after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after the one role that can be put in a state, and the states after keeping a role.
_PUT = (_USER, _USER, _ASSISTANT, _USER)
_KEEP = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"


def _with_inserts(options: list[list[tuple[int, str]]]) -> tuple[tuple[int, str], ...]:
    """The best of each state's ``(cost, edit)`` options and of putting in a turn first; ties go to the lesser letter."""
    best = [min(o) for o in options]
    put = lambda state: (best[_PUT[state]][0] + 2, INSERT)
    best[_USER], best[_ASSISTANT] = min(best[_USER], put(_USER)), min(best[_ASSISTANT], put(_ASSISTANT))
    return tuple(min(b, put(s)) if s in (_START, _SYSTEM) else b for s, b in enumerate(best))


_NEVER = 1 << 40, "~"
#: Node of the empty ending: a conversation may end where it starts and after an assistant.
_END = _with_inserts([[(0, "")], [_NEVER], [_NEVER], [(0, "")]])


@lru_cache(1 << 16)
def _node(turn: str, after: tuple[int, ...]) -> tuple[int, tuple[tuple[int, str], ...]]:
    """Node of an ending that begins with ``turn``; ``after`` are the least costs of the rest for each state.

    Costs are given above the least of them, which comes first, so that
    endings that differ in nothing else share a node.
    """
    options = []
    for state in range(4):
        edits = [(after[state] + 3, DELETE)]
        if turn != "x":
            faulty = turn.isupper()
            edits.append((after[_PUT[state]] + 2 + faulty, REROLE))
            if turn.lower() in _KEEP[state]:
                edits.append((after[_KEEP[state][turn.lower()]] + faulty, KEEP))
        options.append(edits)
    best = _with_inserts(options)
    least = min(cost for cost, _ in best)
    return least, tuple((cost - least, edit) for cost, edit in best)


class Repairer:
    """Cheapest repairs of signatures; those asked for in order of their reversals share the work on common endings.

    Only the nodes of the last signature are held.
    """

    def __init__(self):
        self._path, self._ending, self._result = [(0, _END)], None, None

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and a letter for each edit; of all cheapest edits these are the first in ASCII order."""
        ending = signature[::-1]
        if ending != self._ending:
            path, before = self._path, self._ending or ""
            shared = next((i for i, (x, y) in enumerate(zip(ending, before)) if x != y), min(len(ending), len(before)))
            del path[shared + 1:]
            for turn in ending[shared:]:
                cost, node = path[-1]
                least, node = _node(turn, tuple(c for c, _ in node))
                path.append((cost + least, node))
            self._ending, self._result = ending, (path[-1][0] + path[-1][1][_START][0], self._read_off(signature))
        return self._result

    def _read_off(self, signature: str) -> str:
        edits, state, position = [], _START, 0
        while edit := self._path[len(signature) - position][1][state][1]:
            edits.append(edit)
            if edit == KEEP:
                state = _KEEP[state][signature[position].lower()]
            elif edit != DELETE:
                state = _PUT[state]
            position += edit != INSERT
        return "".join(edits)


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position``, from 1 in each conversation: by turn (NULL first), then role, then text.

    Turns are dealt to ranges of this order, so that a very long conversation is spread over tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    return rank_in_group(turns.select("conv_id", "turn", "role", "text"), ["conv_id"], order, "position")


def _conversation() -> Column:
    """Key of a conversation in which NULL equals NULL."""
    return F.struct("conv_id")


def _coded(placed: DataFrame) -> DataFrame:
    """``(conversation, position, code)`` of each turn, with its first fault."""
    firsts = (placed.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position"))
              .select(_conversation().alias("conversation"), "position", F.lit(True).alias("first")))
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    initial = F.coalesce(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0))
    role = F.when((initial == 0) | (F.coalesce("role", F.lit("")) == ""), 4).otherwise(initial)
    short = placed.select(_conversation().alias("conversation"), "position", role.alias("role"),
                          (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).when(~F.col("ended"), 1).otherwise(0)
    return short.join(firsts, ["conversation", "position"], "left").select(
        "conversation", "position", F.substring(F.lit(_CODES), 4 * fault + F.col("role"), F.lit(1)).alias("code"))


def conversation_repairs(placed: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``placed_turns``.

    ``blank`` (nothing but white space), ``duplicate`` (role and text came
    before) and ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) count
    turns by their first fault; ``illegal`` counts neighbours whose roles don't
    follow each other.  ``cost`` adds 2 for a changed role and an added turn, 3
    for a deleted one and 1 for a truncated one that stays; blank and duplicate
    ones must go.  ``audit`` has a letter for each edit, K(eep), R(ole),
    D(elete) and I(nsert), the first in ASCII order of all cheapest ones.
    NULL texts are blank, and NULL or unknown roles follow nothing.

    Signatures hold a byte for each turn.  They are sorted in ranges of their
    reversals and ids, so a signature that very many conversations have is
    spread over tasks.
    """
    block = F.floor((F.col("position") - 1) / 4096)
    joined = lambda key: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, "code"))), lambda x: x["code"]), "")
    codes = (_coded(placed).groupBy("conversation", block.alias("block")).agg(joined("position").alias("code"))
             .groupBy("conversation").agg(joined("block").alias("code")))
    read = lambda letters: F.translate("code", _CODES, letters)
    order = F.reverse(read(_SIGNATURE)), F.col("conversation")
    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = codes.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select(
        F.col("conversation.conv_id"), read(_ROLES).alias("roles"), read(_FAULTS).alias("faults"), read(_SIGNATURE).alias("signature"))
    schema = f"conv_id {placed.schema['conv_id'].dataType.simpleString()}, blank bigint, duplicate bigint, " \
             "truncated bigint, illegal bigint, cost bigint, audit string, signature string"

    def repair(batches):
        repairer = Repairer()
        for batch in batches:
            found = [repairer.repair(s) for s in batch["signature"]]
            counted = {name: batch["faults"].str.count(letter) for name, letter in
                       (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
            illegal = [sum(r[i:i + 2] not in _ORDERLY for i in range(len(r) - 1)) for r in batch["roles"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], **counted, "illegal": illegal, "cost": [c for c, _ in found],
                                "audit": [a for _, a in found], "signature": batch["signature"]})

    return dealt.mapInPandas(repair, schema)


def _steps(audit: str, signature: str) -> list[tuple[int, int, str | None]]:
    """``(position, place, role)`` of each turn that stays or is put in (place below 0) before a position.

    ``role`` is None where the turn keeps its own.
    """
    steps, state, position, put = [], _START, 1, 0
    for edit in audit:
        if edit == KEEP:
            state = _KEEP[state][signature[position - 1].lower()]
            steps.append((position, 0, None))
        elif edit != DELETE:
            state = _PUT[state]
            steps.append((position, put - 2 if edit == INSERT else 0, _NAMES[state]))
        put = put + 1 if edit == INSERT else 0
        position += edit != INSERT
    return steps


def repaired_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, position, place, role, text)``: the turns after the edits, in order of position and place.

    Turns that were put in have empty text.
    """
    @F.pandas_udf("array<struct<position:int,place:int,role:string>>")
    def steps(audits: pd.Series, signatures: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("position", "place", "role"), s)) for s in _steps(*pair)]
                          for pair in zip(audits, signatures)], dtype=object)

    edits = repairs.select(_conversation().alias("conversation"), F.inline(steps("audit", "signature")))
    turns = placed.select(_conversation().alias("conversation"), "position", F.lit(0).alias("place"),
                          F.col("role").alias("own"), "text")
    return edits.join(turns, ["conversation", "position", "place"], "left").select(
        "conversation.conv_id", "position", "place", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and repairs of the conversations in ``turns``, and the turns that the repairs leave.

    Only the columns ``conv_id``, ``turn``, ``role`` and ``text`` are read.  A
    NULL ``conv_id`` is a conversation of its own.
    """
    placed = placed_turns(turns)
    found = Workspace(turns.sparkSession).store(conversation_repairs(placed))
    return found, repaired_turns(placed, found)


def written_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation written as lines of ``role:text``.

    The digest is updated turn by turn, so no conversation is held as a whole.
    """
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text").cast("binary").alias("line")
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (turns.select("conv_id", "position", "place", line).repartition(partitions, "conv_id")
             .sortWithinPartitions("conv_id", "position", "place").select("conv_id", "line"))

    def digests(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.as_py())
                else:
                    digest.update(b"\n" + line.as_py())
            yield _digest_rows(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest:
            yield _digest_rows([(current, digest.hexdigest())], kind)

    return lines.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digest_rows(rows, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in rows], kind), pa.array([d for _, d in rows], pa.string())],
                                      names=["conv_id", "sha256"])
