"""Minimal acyclic transducers: sorted words in the smallest automaton that accepts them, which gives each its ordinal.

Words with a common start share states, and so do words with a common end. A
step from one state to another carries the number of words that sort before
all words behind it, so the sum along a word's path is its place in the order.
"""

from __future__ import annotations

import numpy as np

from feedrail.llm.words import mix


class Transducer:
    """Built from the bytes of distinct ``words`` in ascending order. State 0 is the start."""

    def __init__(self, words: list[bytes]):
        length = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(length) - length
        shared = np.zeros(len(words), np.int64)  # bytes that each word has in common with the one before
        for i in range(1, len(words)):
            a, b = words[i - 1], words[i]
            if not b.startswith(a):
                n = min(len(a), len(b))
                shared[i] = next((k for k in range(n) if a[k] != b[k]), n)
            else:
                shared[i] = len(a)

        # The tree of all starts of words: node 0 is the empty one, each further byte of a word is a node.
        made = length - shared
        word = np.repeat(np.arange(len(words)), made)
        depth = np.arange(len(word)) - np.repeat(np.cumsum(made) - made, made) + shared[word] + 1
        byte = data[first[word] + depth - 1]
        depth = np.concatenate([[0], depth])
        by_depth = np.argsort(depth, kind="stable")
        level = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
        parent = np.zeros(len(depth), np.int64)
        final = np.zeros(len(depth), bool)
        final[np.cumsum(made)] = True
        under = final.astype(np.int64)  # words that begin with the node's bytes
        height = np.zeros(len(depth), np.int64)
        for d in range(len(level) - 2, 0, -1):
            own, above = by_depth[level[d]:level[d + 1]], by_depth[level[d - 1]:level[d]]
            parent[own] = above[np.searchsorted(above, own) - 1]
            np.add.at(under, parent[own], under[own])
            np.maximum.at(height, parent[own], height[own] + 1)

        # From the ends of words up, nodes with the same steps to the same states become one state.
        state = np.zeros(len(depth), np.int64)
        sign = final.astype(np.uint64)
        keepers, n_states = [], 0
        by_height = np.argsort(height, kind="stable")
        level = np.searchsorted(height[by_height], np.arange(height.max() + 2))
        for h in range(len(level) - 1):
            own = by_height[level[h]:level[h + 1]]
            _, keeper, same = np.unique(sign[own], return_index=True, return_inverse=True)
            state[own] = n_states + same
            keepers.append(own[keeper])
            n_states += len(keeper)
            inner = own[own > 0]
            np.add.at(sign, parent[inner], mix(mix(state[inner].astype(np.uint64) + np.uint64(1)) + byte[inner - 1]))
        keeper = np.concatenate(keepers)

        # Steps of the states that stay, in order of state and byte; the start comes last by height and is state 0 here.
        node = np.flatnonzero(np.isin(parent, keeper)[1:]) + 1
        node = node[np.lexsort((byte[node - 1], parent[node]))]
        before = np.cumsum(under[node]) - under[node]
        new = np.r_[True, parent[node][1:] != parent[node][:-1]][: len(node)]
        skipped = before - before[new][np.cumsum(new) - 1] + final[parent[node]]
        number = (n_states - 1) - state
        key = number[parent[node]] << 8 | byte[node - 1]
        order = np.argsort(key)
        self.steps, self.to, self.skipped = key[order], number[node][order].astype(np.int32), skipped[order]
        self.final = final[keeper][::-1].copy()

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
            state: np.ndarray | None = None, passed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Read ``data[start:end]`` for each pair, all side by side; the state is -1 where no word begins that way.

        ``state`` and ``passed`` go on from an earlier run. Returns the same two; where ``final`` holds for the
        state, ``passed`` is the ordinal of the word.
        """
        state = np.zeros(len(start), np.int64) if state is None else state.astype(np.int64)
        passed = np.zeros(len(start), np.int64) if passed is None else passed.copy()
        going, at = np.flatnonzero((end > start) & (state >= 0)), 0
        while len(going):
            wanted = state[going] << 8 | data[start[going] + at]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted if len(self.steps) else np.zeros(len(going), bool)
            state[going[~known]] = -1
            going, step = going[known], step[known]
            state[going] = self.to[step]
            passed[going] += self.skipped[step]
            at += 1
            going = going[start[going] + at < end[going]]
        return state, passed

    def ordinals(self, state: np.ndarray, passed: np.ndarray) -> np.ndarray:
        """Ordinals of words that were read to their end, -1 for others."""
        return np.where((state >= 0) & self.final[state], passed, -1)
