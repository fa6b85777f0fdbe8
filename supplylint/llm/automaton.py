"""A minimal acyclic automaton that maps words to lists of token ids.

Words that share a suffix share states.  Every edge knows how many words sort before
those that pass through it, so walking a word also yields its rank, which points at its
ids.  The automaton is one flat integer array: saved to a file, it is memory-mapped by
all workers of a machine, which then share one copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def compile_words(entries: Iterable[tuple[bytes, Sequence[int]]]) -> np.ndarray:
    """Build the array for (word, ids) entries in ascending order of distinct words."""
    known: dict[tuple, int] = {}  # a state's signature -> its number
    states: list[tuple] = []  # (is final, words below, ((byte, state), ...))

    def freeze(node: list) -> int:
        signature = (node[0], tuple(node[1]))
        if signature not in known:
            known[signature] = len(states)
            states.append((node[0], node[0] + sum(states[s][1] for _, s in node[1]), signature[1]))
        return known[signature]

    path: list[list] = [[0, []]]  # the states of the last word, still open
    last, offsets, ids = b"", [0], []
    for word, out in entries:
        shared = next((i for i, (x, y) in enumerate(zip(word, last, strict=False)) if x != y), min(len(word), len(last)))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))
        path.extend([0, []] for _ in word[shared:])
        path[-1][0] = 1
        last = word
        ids.extend(out)
        offsets.append(len(ids))
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((last[len(path) - 1], freeze(node)))
    root = freeze(path[0])

    keys, targets, skips = [], [], []
    for number, (final, _, edges) in enumerate(states):
        before = final
        for byte, state in edges:
            keys.append(number << 8 | byte)
            targets.append(state)
            skips.append(before)
            before += states[state][1]
    finals = [s[0] for s in states]
    head = [root, len(states), len(keys), len(offsets), len(ids)]
    return np.array(head + finals + keys + targets + skips + offsets + ids, np.int64)


class Lexicon:
    """Looks up many words at once in a compiled array."""

    def __init__(self, array: np.ndarray):
        self.root, *sizes = (int(x) for x in array[:5])
        n_states, n_edges, n_offsets, n_ids = sizes
        cuts = np.cumsum([5, n_states, n_edges, n_edges, n_edges, n_offsets, n_ids])
        self.finals, self.keys, self.targets, self.skips, self.offsets, self.ids = (
            array[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )

    def find(self, words: Sequence[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, or None if it is unknown.
        All words advance by one byte per step."""
        out: list[bytes | None] = [None] * len(words)
        if not len(words) or not len(self.keys):
            return out
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        alive = np.flatnonzero(lengths > 0)
        state = np.full(len(words), self.root)
        rank = np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            key = state[alive] << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            alive, at = alive[found], at[found]
            state[alive] = self.targets[at]
            rank[alive] += self.skips[at]
            step += 1
            done = lengths[alive] == step
            for i in alive[done]:
                if self.finals[state[i]]:
                    out[i] = self.ids[self.offsets[rank[i]] : self.offsets[rank[i] + 1]].astype("<u4").tobytes()
            alive = alive[~done]
        return out
