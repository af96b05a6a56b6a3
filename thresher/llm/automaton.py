"""Deterministic automata over bytes, built from regular expressions and run over large buffers."""

from __future__ import annotations

import numpy as np

#: A parsed pattern: ("byte", values), ("seq", parts), ("any", choices) or ("repeat", part, least, endless).
Pattern = tuple


def parse(pattern: str, ignore_case: bool = False) -> Pattern:
    r"""Read literals, \xHH and escaped characters, [classes], (groups), |, ?, *, +, {n} and {n,}."""
    at = 0

    def symbol() -> int:
        nonlocal at
        c, at = pattern[at], at + 1
        if c == "\\":
            c, at = pattern[at], at + 1
            if c == "x":
                c, at = chr(int(pattern[at : at + 2], 16)), at + 2
        return ord(c)

    def either_case(values: set[int]) -> Pattern:
        if ignore_case:
            values |= {ord(chr(v).swapcase()) for v in values if v < 128}
        return ("byte", frozenset(values))

    def one() -> Pattern:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = choices()
            at += 1
            return inner
        if pattern[at] != "[":
            return either_case({symbol()})
        at += 1
        values: set[int] = set()
        while pattern[at] != "]":
            low = high = symbol()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = symbol()
            values |= set(range(low, high + 1))
        at += 1
        return either_case(values)

    def sequence() -> Pattern:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = one()
            mark = pattern[at] if at < len(pattern) else ""
            if mark == "?":
                part, at = ("any", [part, ("seq", [])]), at + 1
            elif mark in ("*", "+"):
                part, at = ("repeat", part, int(mark == "+"), True), at + 1
            elif mark == "{":
                end = pattern.index("}", at)
                least, comma, _ = pattern[at + 1 : end].partition(",")
                part, at = ("repeat", part, int(least), bool(comma)), end + 1
            parts.append(part)
        return ("seq", parts)

    def choices() -> Pattern:
        nonlocal at
        found = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            found.append(sequence())
        return ("any", found)

    return choices()


def backwards(node: Pattern) -> Pattern:
    """The pattern of the reversed strings."""
    if node[0] == "byte":
        return node
    if node[0] == "repeat":
        return ("repeat", backwards(node[1]), *node[2:])
    parts = [backwards(x) for x in node[1]]
    return (node[0], parts[::-1] if node[0] == "seq" else parts)


class Automaton:
    """A minimal deterministic automaton for several patterns at once.

    ``step[state, group]`` is the next state, ``group`` maps a byte to its column, and bit k of
    ``accepts[state]`` is set when pattern k ends there. State 0 is the start. With ``anywhere`` a
    match may begin at any byte; otherwise it begins at the first byte, and ``dead`` is the state
    without a way on.
    """

    def __init__(self, patterns: list[Pattern], anywhere: bool):
        moves: list[tuple[frozenset, int]] = []  # of each place in a pattern: the bytes it takes and the next place
        free: list[list[int]] = []  # places reached without a byte

        def place() -> int:
            moves.append((frozenset(), 0))
            free.append([])
            return len(moves) - 1

        def build(node: Pattern, to: int) -> int:
            """The place from which the node leads to ``to``."""
            if node[0] == "byte":
                here = place()
                moves[here] = (node[1], to)
                return here
            if node[0] == "seq":
                for part in reversed(node[1]):
                    to = build(part, to)
                return to
            here = place()
            if node[0] == "any":
                free[here] = [build(x, to) for x in node[1]]
                return here
            _, part, least, endless = node
            if endless:
                free[here] = [to, build(part, here)]
                to = here
            for _ in range(least):
                to = build(part, to)
            return to

        ends = [place() for _ in patterns]
        first = [build(p, e) for p, e in zip(patterns, ends)]

        def closed(places) -> frozenset:
            todo, seen = list(places), set()
            while todo:
                if (x := todo.pop()) not in seen:
                    seen.add(x)
                    todo += free[x]
            return frozenset(x for x in seen if moves[x][0] or x in ends)

        kinds = sorted({m[0] for m in moves if m[0]}, key=sorted)
        member = np.array([[b in k for k in kinds] for b in range(256)])
        columns, self.group = np.unique(member, axis=0, return_inverse=True)
        self.group = self.group.ravel().astype(np.uint8)
        example = [int(np.flatnonzero(self.group == g)[0]) for g in range(len(columns))]
        start = closed(first)
        number, order, step = {start: 0}, [start], []
        for state in order:  # grows while it is walked
            row = []
            for byte in example:
                after = closed([moves[x][1] for x in state if byte in moves[x][0]] + (first if anywhere else []))
                if after not in number:
                    number[after] = len(order)
                    order.append(after)
                row.append(number[after])
            step.append(row)
        table = np.array(step)
        accepts = np.array([sum(1 << k for k, e in enumerate(ends) if e in state) for state in order])

        same = np.unique(accepts, return_inverse=True)[1].ravel()
        while True:  # states are equal if they accept alike and lead to equal states
            finer = np.unique(np.column_stack([same, same[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == same.max():
                break
            same = finer
        _, kept = np.unique(same, return_index=True)
        kept = np.sort(kept)  # the start stays state 0
        rename = np.zeros(same.max() + 1, np.int64)
        rename[same[kept]] = np.arange(len(kept))
        self.step = rename[same[table[kept]]].astype(np.uint16)
        self.accepts = accepts[kept].astype(np.uint32)
        stuck = (self.step == np.arange(len(kept))[:, None]).all(axis=1) & (self.accepts == 0)
        self.dead = int(np.flatnonzero(stuck)[0]) if stuck.any() else -1

    def states(self, data: np.ndarray, width: int = 2048) -> np.ndarray:
        """The state after each byte, from one pass in which many stretches of the buffer advance together.

        Every stretch first assumes the start state. Where the stretch before it ended in another
        state, its first bytes are run again until both runs agree.
        """
        lanes = max(1, -(-len(data) // width))
        groups = np.zeros(lanes * width, np.uint8)
        groups[: len(data)] = self.group[data]
        groups = np.ascontiguousarray(groups.reshape(lanes, width).T)
        flat, columns = self.step.ravel(), self.step.shape[1]
        out = np.empty((width, lanes), np.uint16)
        now = np.zeros(lanes, np.intp)
        for i in range(width):
            now = flat[now * columns + groups[i]].astype(np.intp)
            out[i] = now
        began = np.zeros(lanes, np.uint16)
        while len(again := 1 + np.flatnonzero(out[-1, :-1] != began[1:])):
            began[again] = now = out[-1, again - 1]
            for i in range(width):
                now = flat[now.astype(np.intp) * columns + groups[i, again]]
                differs = now != out[i, again]
                if not differs.any():
                    break
                again, now = again[differs], now[differs]
                out[i, again] = now
        return out.T.reshape(-1)[: len(data)]

    def longest(self, data: np.ndarray, start: int) -> int:
        """The end of the longest match that begins at ``start``; ``start`` itself if there is none."""
        state, end = 0, start
        for at in range(start, len(data)):
            state = int(self.step[state, self.group[data[at]]])
            if state == self.dead:
                break
            if self.accepts[state]:
                end = at + 1
        return end
