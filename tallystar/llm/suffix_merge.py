"""Merging sorted runs of strings without comparing known common prefixes again.

A run is front coded: each string comes as the length of the prefix it shares
with the string before it, and the rest.  The runs meet in a tournament tree of
losers.  Every waiting string remembers how much it shares with the string that
beat it, so two strings are compared only from where both part from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree up to `start`."""
    size = min(len(a), len(b))
    step = 32
    while start < size:
        end = min(start + step, size)
        if a[start:end] != b[start:end]:
            apart = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
            return end - (apart.bit_length() + 7) // 8
        start, step = end, step * 4
    return size


def front_code(strings: Iterable[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remaining tails of sorted strings."""
    shared, tails, last = [], [], b""
    for string in strings:
        length = common_prefix(last, string)
        shared.append(length)
        tails.append(string[length:])
        last = string
    return shared, tails


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded runs of (shared length, tail, payload) into one sorted run of whole strings.

    Yields (length shared with the string before, string, payload).
    """
    count = len(runs)
    heads: list[tuple[bytes, object] | None] = [None] * count
    shared = [0] * count  # with the last string that left the tree, or that beat this one

    def advance(run: int) -> None:
        entry = next(runs[run], None)
        if entry is None:
            heads[run] = None
        else:
            shared[run], tail, payload = entry
            before = heads[run][0] if heads[run] else b""
            heads[run] = (before[:shared[run]] + tail, payload)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes the one with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:  # the longer shared prefix means the smaller string
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, known = heads[a][0], heads[b][0], shared[a]
        length = common_prefix(x, y, known)
        winner, loser = (b, a) if length == len(y) and length < len(x) or \
            length < len(x) and length < len(y) and y[length] < x[length] else (a, b)
        shared[loser] = length
        return winner, loser

    for run in range(count):
        advance(run)
    losers = [0] * count

    def build(node: int) -> int:
        if node >= count:
            return node - count
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    if not count:
        return
    winner = build(1) if count > 1 else 0
    while heads[winner] is not None:
        string, payload = heads[winner]
        yield shared[winner], string, payload
        advance(winner)
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
