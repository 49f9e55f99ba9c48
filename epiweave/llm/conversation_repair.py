"""Repair of damaged conversations by the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a user
and an assistant turn: as role initials, ``(s?(ua)+)?``. Each length fits at most one such string, and
all of them end alike. So one edit-distance table over "turns left" and "letters left" aligns a
conversation with the grammar string of every feasible length. A first, simple repair gives a cost to
beat, and cells that can't beat it lie outside the band that is computed. Of the lengths with the
least cost, the one whose audit (the list of edits) comes first in ASCII order is taken.

Very long conversations are aligned in stretches. All that later turns depend on is the letter before
them, so each stretch is aligned for every pair of letters around it, and the cheapest chain wins.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs
ROLES = {"u": "user", "a": "assistant"}
STRETCH = 64  # turns that are aligned at once
NEVER = 1 << 60

# A turn is coded as one character: s, u, a or x for the role, in upper case if the text is cut off,
# or '-' if the turn has to go.


def _edits(code: str, letter: str) -> tuple[int, str]:
    """Cost and edit that turn one turn into ``letter``."""
    if code == "-":
        return NEVER, ""
    cut = TRUNCATED if code.isupper() else 0
    if code.lower() == letter:
        return KEEP + cut, "K"
    return (REROLE + cut, "R") if letter in ROLES else (NEVER, "")


def _letter(left: int, last: str) -> str:
    """The letter with ``left`` letters to go, itself included, in ...uaua or ...auau."""
    return last if left % 2 else "ua"[last == "u"]


def _table(codes: str, last: str, final: bool, most: int) -> list[dict[int, int]]:
    """Least costs by turns passed and letters left, as far as they are at most ``most``.

    Row i is for the turns from i on; a letter may be inserted before a turn, and after the last
    turn only at the end of the conversation.
    """
    row = {left: INSERT * left for left in range(most // INSERT + 1)} if final else {0: 0}
    table = [row]
    for code in reversed(codes):
        passed, row = row, {}
        left, beyond, cost = min(passed, default=0), max(passed, default=-1) + 1, NEVER
        while left <= beyond or cost + INSERT <= most:
            cost = min(passed.get(left, NEVER) + DELETE, cost + INSERT)
            if left - 1 in passed:
                cost = min(cost, passed[left - 1] + _edits(code, _letter(left, last))[0])
            if cost <= most:
                row[left] = cost
            left += 1
        table.append(row)
    return table[::-1]


def _backtrace(codes: str, table: list[dict[int, int]], last: str, i: int, left: int) -> str:
    """The first audit in ASCII order among the cheapest from a cell of the table on."""
    audit = []
    while i < len(codes) or left:
        cost = table[i][left]
        if i < len(codes) and table[i + 1].get(left, NEVER) + DELETE == cost:
            audit.append("D")
            i += 1
        elif left and table[i].get(left - 1, NEVER) + INSERT == cost:
            audit.append("I")
            left -= 1
        else:
            audit.append(_edits(codes[i], _letter(left, last))[1])
            i, left = i + 1, left - 1
    return "".join(audit)


def _incumbent(codes: str, before: str, last: str) -> int:
    """The cost of a simple repair: keep the length if its letters can fit, else drop or add a turn."""
    kept = [c for c in codes if c != "-"]
    letters = len(kept) - (len(kept) % 2 != _odd(before, last))
    if letters <= 0:
        return DELETE * len(codes) + 2 * INSERT
    cost = DELETE * (len(codes) - letters)
    return cost + sum(_edits(c, _letter(letters - k, last))[0] for k, c in enumerate(kept[:letters]))


def _odd(before: str, last: str) -> int:
    """Whether an odd number of letters leads from one letter to another."""
    return int((before != "u") == (last == "u"))


@functools.lru_cache(2**16)
def align(codes: str, before: str = "", last: str = "a", final: bool = True) -> tuple[int, str] | None:
    """Cheapest cost and audit of turns between two letters of a conversation, or None.

    ``before`` and ``last`` are the last letters before and after these turns: empty, s, u or a.
    """
    found = []
    if before == last:
        found.append((DELETE * len(codes), "D" * len(codes)))
    if before == "" and last == "s":
        found += [(DELETE * i + _edits(c, "s")[0] + DELETE * (len(codes) - i - 1), "D" * i + "K" + "D" * (len(codes) - i - 1))
                  for i, c in enumerate(codes) if c in "sS"]
    if last in ("u", "a"):
        most = min([_incumbent(codes, before, last) + (0 if final else INSERT)] + [cost for cost, _ in found])
        while True:
            table = _table(codes, last, final, most)
            ends = [(cost, "", 0, left) for left, cost in table[0].items() if left and left % 2 == _odd(before, last)]
            if before == "":
                ends += [(DELETE * i + _edits(c, "s")[0] + cost, "D" * i + "K", i + 1, left)
                         for i, c in enumerate(codes) if c in "sS"
                         for left, cost in table[i + 1].items() if left and left % 2 == _odd("s", last)]
            least = min([cost for cost, *_ in ends], default=NEVER)
            if least <= most or found or most > (DELETE + INSERT) * (len(codes) + 2):
                break
            most *= 2
        found += [(cost, start + _backtrace(codes, table, last, i, left)) for cost, start, i, left in ends if cost == least]
    found = [f for f in found if f[0] < NEVER]
    return min(found) if found else None


def repair(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    stretches = [codes[i:i + STRETCH] for i in range(0, len(codes), STRETCH)] or [""]
    # Per letter reached: cost, place of its audit among the others in ASCII order, and the way there.
    reached, ways = {"": (0, 0)}, []
    for number, stretch in enumerate(stretches):
        final = number == len(stretches) - 1
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, (cost, place) in reached.items():
            for last in ("", "a") if final else ("", "s", "u", "a"):
                part = align(stretch, before, last, final)
                if part is not None:
                    best[last] = min(best.get(last, (NEVER,)), (cost + part[0], place, part[1], before))
        order = sorted(best, key=lambda letter: best[letter][1:3])
        reached = {letter: (best[letter][0], place) for place, letter in enumerate(order)}
        ways.append(best)
    letter = min(reached, key=reached.get)
    cost, audit = reached[letter][0], []
    for best in reversed(ways):
        audit.append(best[letter][2])
        letter = best[letter][3]
    return cost, "".join(reversed(audit))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The conversations of a sorted partition, each as a stream of its rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, key=lambda row: row["conv_id"])


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, 1024)):
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*part))))


FAULTS = ["blank", "duplicate", "truncated"]
FIGURES = ["gaps", *FAULTS, "illegal", "cost"]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each conversation and find its cheapest repair."""
    def figures() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            codes, faults, illegal, before = [], dict.fromkeys(FAULTS, 0), 0, None
            lowest = highest = None
            numbers = 0
            for row in rows:
                if row["initial"] is None:  # names a conversation, but is no turn
                    continue
                initial, fault, turn = row["initial"], row["fault"], row["turn"]
                if fault:
                    faults[fault] += 1
                code = "-" if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "x"
                codes.append(code.upper() if fault == "truncated" else code)
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != highest:
                    lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
            gaps = highest - lowest + 1 - numbers if numbers else 0
            cost, audit = repair("".join(codes))
            yield conv_id, gaps, *faults.values(), illegal, cost, audit

    return _batches(figures(), ["conv_id", *FIGURES, "audit"])


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each audit to the turns that follow it, and hash the outcome turn by turn."""
    def digests() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            head = next(rows)
            digest = hashlib.sha256()
            for number, (role, text) in enumerate(_repaired(head["audit"], rows)):
                digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield conv_id, *[head[c] for c in FIGURES], head["audit"], digest.hexdigest()

    return _batches(digests(), ["conv_id", *FIGURES, "audit", "repaired_sha256"])


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = ((conv_id, place, role, text) for conv_id, rows in _conversations(batches)
             for place, (role, text) in enumerate(_repaired(next(rows)["audit"], rows)))
    return _batches(turns, ["conv_id", "place", "role", "text"])


def _repaired(audit: str, rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """The turns that an audit leaves, makes or changes, as (role, text)."""
    expected = "u"
    for edit in audit:
        row = {"role": ROLES[expected], "text": ""} if edit == "I" else next(rows)
        if edit == "D":
            continue
        role = ROLES[expected] if edit == "R" else row["role"]
        yield role, row["text"]
        expected = "a" if role[0] == "u" else "u"


def _with_audits(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, str, str]:
    """Figures and audit of every conversation, each ahead of its turns; the types of its id and figures."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    named = rows
    if conversations is not None:  # a row without a role only names its conversation
        named = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    earlier = Window.partitionBy("conv_id", "role", "copy").orderBy("turn")
    fault = (F.when(~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), "blank")
             .when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated"))
    checked = (named.repartition("conv_id").withColumn("copy", F.sha2("text", 256)).withColumn("fault", fault)
               .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "role", "text"))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")]
    counts = ", ".join(f"{c} long" for c in FIGURES)
    survey = checked.sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault").mapInArrow(
        _survey, f"{key}, {counts}, audit string")
    both = survey.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    order.insert(1, F.col("audit").isNull())
    return both.sortWithinPartitions(*order), key, counts


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    ``turns`` has conv_id, turn, role and text; further columns play no part. ``conversations`` may
    name conv_ids that are reported even without turns: with zeros, an empty audit and the digest of
    no text. Returns one row per conv_id:

    - gaps: turn numbers missing between the lowest and the highest; null numbers don't count
    - blank, duplicate, truncated: turns by their first fault, in this order: nothing but white space,
      role and text seen earlier, last character not ``.``, ``!`` or ``?``
    - illegal: neighbours whose role initials aren't su, ua or au
    - cost and audit of the cheapest edits: K keeps, R makes it a user or assistant turn (1), D deletes
      (2), I inserts an empty turn (5); blank and repeated turns must go, a truncated one that stays costs 5
    - repaired_sha256: digest of the repaired turns as ``role:text`` lines

    Turns are taken by number, nulls first, and those with equal numbers by role and text. A null role
    or text is one space. Turns without a conv_id form one conversation.

    Turns pass through the tasks as sorted streams, so no task holds the texts of a conversation. In
    the second pass the audit travels ahead of the turns that it edits.
    """
    stream, key, counts = _with_audits(turns, conversations)
    return stream.mapInArrow(_hash, f"{key}, {counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations themselves: conv_id, place (from 0), role and text of every turn.

    Edits and edge cases are those of ``repair_conversations``.
    """
    stream, key, _ = _with_audits(turns, None)
    return stream.mapInArrow(_turns, f"{key}, place long, role string, text string")
