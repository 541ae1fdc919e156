"""Exact parallel folding of one item's lending clicks when the item is hot.

The fold is sequential: whether a click is accepted depends on the state (units
out, holder) left by the clicks before it. To split a hot item across tasks we
range-partition its clicks into chunks and, per chunk, run the clicks from every
state the chunk could start in at once, merging runs as soon as they reach the
same state (they then agree for the rest of the chunk). The start holder is kept symbolic: a
run only splits when a check-in compares it with a user name. Start values of the counter
are ranges that move together and only split at 0 and at the quantity, so an item with
thousands of units costs no more than one with a few. The per-chunk result, a small table
"start states -> end state", is composed chunk after chunk per item to find each chunk's
true start, and then every chunk is folded in parallel from that start.

A click only touches the runs whose state it can change, and start states that move together are
passed on as a whole, so the work grows with the number of clicks, however many users they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T

from toolcrib.operators.custody import CHECK_IN, CHECK_OUT

#: Start-holder class meaning "not one of the users this chunk split on".
ANY = "\u0000any"

SUMMARY = T.StructType([
    T.StructField("tool_id", T.LongType()), T.StructField("_pid", T.LongType()),
    T.StructField("_q", T.IntegerType()), T.StructField("_out0", T.IntegerType()),
    T.StructField("_holder0", T.StringType()),
    T.StructField("start_low", T.IntegerType()), T.StructField("start_high", T.IntegerType()),
    T.StructField("start_cls", T.StringType()),
    T.StructField("end_moves", T.BooleanType()), T.StructField("end_out", T.IntegerType()), T.StructField("end_holder", T.StringType()),
    T.StructField("end_sym", T.BooleanType())])

STARTS = T.StructType([
    T.StructField("tool_id", T.LongType()), T.StructField("_pid", T.LongType()),
    T.StructField("_sout", T.IntegerType()), T.StructField("_sholder", T.StringType())])


#: Holder value standing for the chunk's unknown start holder. A string compared by
#: value, because the step functions are pickled into Python workers and an object
#: sentinel would not survive as the same object; the NUL keeps it from any user name.
SYM = "\u0000start-holder"


#: Start states of a run: ranges ``(low, high)`` of the start counter, each with its holder classes. Classes
#: are kept as one class or a pair of such trees, so that two runs merge without copying them.
Starts = dict[tuple[int, int], str | tuple]


def _merged(a: Starts, b: Starts) -> Starts:
    """Both together; the smaller one goes into the larger one."""
    if len(a) < len(b):
        a, b = b, a
    for span, classes in b.items():
        a[span] = (a[span], classes) if span in a else classes
    return a


def _split(starts: Starts, edge: int) -> tuple[Starts, Starts]:
    """Start counters below ``edge``, and those from there on."""
    below = {(low, min(high, edge - 1)): classes for (low, high), classes in starts.items() if low < edge}
    return below, {(max(low, edge), high): classes for (low, high), classes in starts.items() if high >= edge}


def _classes(tree: str | tuple) -> Iterator[str]:
    waiting = [tree]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting.extend(part)
        else:
            yield part


class Runs:
    """The states a chunk can be in after its clicks so far, each with the start states that lead there.

    A state ``(moves, value)`` stands for a counter of ``start + value`` if it moves with the
    start, else of ``value``. States are filed by holder, those with free units apart from those
    without: a check-out changes the former only, and a check-in those of one holder.
    """

    def __init__(self, low: int, high: int, quantity: int, guarded: bool):
        self.quantity, self.guarded = quantity, guarded
        self.free: dict = {}
        self.full: dict = {}
        #: Users whose first check-in has been told apart from those of other start holders. Runs
        #: that still have the unknown holder never changed their counter, so once is enough.
        self.told_apart: set = set()
        self._put(True, 0, SYM, {(low, high): ANY})

    def _file(self, side: dict, state: tuple, holder, starts: Starts) -> None:
        states = side.setdefault(holder, {})
        states[state] = _merged(states[state], starts) if state in states else starts

    def _put(self, moves: bool, value: int, holder, starts: Starts) -> None:
        if not moves:
            self._file(self.free if value < self.quantity else self.full, (False, value), holder, starts)
            return
        for side, part in zip((self.free, self.full), _split(starts, self.quantity - value)):
            for span in [s for s in part if s[0] == s[1]]:
                self._file(side, (False, span[0] + value), holder, {span: part.pop(span)})
            if part:
                self._file(side, (True, value), holder, part)

    def _check_in(self, holders: list) -> None:
        """Take a unit from every run with one of the holders; those with no unit out stay as they are."""
        found = [(holder, state, starts) for side in (self.free, self.full) for holder in holders
                 for state, starts in side.pop(holder, {}).items()]
        for holder, (moves, value), starts in found:
            none_out, some_out = _split(starts, 1 - value) if moves else (starts, {}) if value < 1 else ({}, starts)
            if some_out:
                self._put(moves, value - 1, None, some_out)
            if none_out and self.guarded:
                self._put(moves, value, holder, none_out)
            elif none_out:
                self._put(False, 0, None, none_out)

    def click(self, action, user, admin) -> None:
        if action == CHECK_OUT:
            free, self.free = self.free, {}
            for states in free.values():
                for (moves, value), starts in states.items():
                    self._put(moves, value + 1, user, starts)
        elif action == CHECK_IN and (admin is True or not self.guarded):
            self._check_in([*{**self.free, **self.full}])
        elif action == CHECK_IN and user is not None:
            # Start states whose unknown holder is this user leave the others here.
            unknown = [] if user in self.told_apart else [
                (*state, starts) for side in (self.free, self.full) for state, starts in side.get(SYM, {}).items()]
            self.told_apart.add(user)
            self._check_in([user])
            for moves, value, starts in unknown:
                some_out = _split(starts, 1 - value)[1] if moves else starts if value > 0 else {}
                if some_out:
                    self._put(moves, value - 1, None, dict.fromkeys(some_out, user))

    def ends(self) -> Iterator[tuple]:
        """(low, high, start class, moves, value, holder, holder is the start's) of every start range."""
        for side in (self.free, self.full):
            for holder, states in side.items():
                for (moves, value), starts in states.items():
                    for (low, high), tree in starts.items():
                        for start_class in _classes(tree):
                            yield low, high, start_class, moves, value, None if holder == SYM else holder, holder == SYM


def chunk_summaries(guarded: bool):
    """mapInPandas function: rows of hot items sorted by (tool_id, ts, id) within a chunk
    -> one summary row per (chunk, item, start range and class)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item, runs = None, None

        def summary() -> pd.DataFrame:
            return pd.DataFrame([(*item, *end) for end in runs.ends()], columns=SUMMARY.fieldNames())

        for pdf in batches:
            cols = [pdf[c].tolist() for c in ("tool_id", "_pid", "_q", "_out0", "_holder0", "action", "user_name",
                                              "is_admin", "_late")]
            for tool, pid, q, out0, holder0, action, user, admin, late in zip(*cols):
                if item is None or (tool, pid) != item[:2]:
                    if item is not None:
                        yield summary()
                    item = (tool, pid, int(q), int(out0), holder0 if isinstance(holder0, str) else None)
                    runs = Runs(min(0, int(out0)), max(int(q), int(out0)), int(q), guarded)
                if late is not True:
                    runs.click(action, user, admin)
        if item is not None:
            yield summary()

    return run


def compose_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas function: summaries sorted by (tool_id, _pid) -> the true start of every chunk.

    Each item's chunks are walked in order from its seed state; one chunk's summary is held at a time.
    """
    item, chunk, out, holder, table = None, None, 0, None, {}

    def after_chunk() -> tuple:
        ends = table.get(holder, []) + table[ANY] if holder is not None else table[ANY]
        moves, value, end_holder, same = next(e[2:] for e in ends if e[0] <= out <= e[1])
        return int(value) + (out if moves else 0), holder if same else end_holder if isinstance(end_holder, str) else None

    for pdf in batches:
        starts = []
        for tool, pid, _, out0, holder0, low, high, start_class, *end in zip(*(pdf[c].tolist() for c in SUMMARY.fieldNames())):
            if (tool, pid) != (item, chunk):
                if tool == item:
                    out, holder = after_chunk()
                else:
                    out, holder = int(out0), holder0 if isinstance(holder0, str) else None
                item, chunk, table = tool, pid, {}
                starts.append((tool, pid, out, holder))
            table.setdefault(start_class, []).append((low, high, *end))
        yield pd.DataFrame(starts, columns=STARTS.fieldNames())
