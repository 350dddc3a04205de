"""Phrase counts in hash containers under a shallow trie of word ids."""

from __future__ import annotations

from collections import Counter

import numpy as np

_WORD_BYTES = 8


def _keys(phrases: np.ndarray) -> list[bytes]:
    phrases = np.ascontiguousarray(phrases, dtype=">u8")
    return phrases.view(f"V{_WORD_BYTES * phrases.shape[1]}").ravel().tolist()


class PhraseTrie:
    """Counts of phrases of ``size`` word ids.

    A container is a hash table from the words that follow a prefix to their count. One that outgrows
    ``burst`` entries becomes a trie node with a container for each next word; the last word always stays
    in a container. ``entries`` counts phrases held, and ``spill`` hands whole subtrees out to free room.
    """

    def __init__(self, size: int, burst: int = 4096):
        self.size = size
        self.burst = burst
        self.entries = 0
        self.root: Counter | dict = Counter()

    def add(self, phrases: np.ndarray) -> None:
        """Count each row of an array of word ids."""
        if len(phrases):
            self.root = self._add(self.root, phrases, 0)

    def _add(self, node: Counter | dict, phrases: np.ndarray, depth: int) -> Counter | dict:
        if isinstance(node, Counter):
            before = len(node)
            node.update(_keys(phrases[:, depth:]))
            self.entries += len(node) - before
            return self._split(node) if len(node) > self.burst and depth < self.size - 1 else node
        phrases = phrases[phrases[:, depth].argsort(kind="stable")]
        words = phrases[:, depth]
        starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])).tolist()
        for start, end in zip(starts, [*starts[1:], len(phrases)], strict=True):
            word = int(words[start])
            child = node.get(word)
            node[word] = self._add(Counter() if child is None else child, phrases[start:end], depth + 1)
        return node

    def _split(self, container: Counter) -> dict:
        node: dict = {}
        for key, count in container.items():
            word = int.from_bytes(key[:_WORD_BYTES], "big")
            if word not in node:
                node[word] = Counter()
            node[word][key[_WORD_BYTES:]] = count
        return node

    def spill(self, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until at most ``keep`` phrases stay; returns them and their counts,
        sorted by word ids."""
        run: list[tuple[bytes, int]] = []
        if isinstance(self.root, Counter):
            if self.entries > keep:
                run, self.root = sorted(self.root.items()), Counter()
                self.entries = 0
        else:
            sizes = {word: self._entries(child) for word, child in self.root.items()}
            leaving = []
            for word in sorted(sizes, key=sizes.__getitem__, reverse=True):
                if self.entries <= keep:
                    break
                leaving.append(word)
                self.entries -= sizes[word]
            for word in sorted(leaving):
                self._collect(self.root.pop(word), word.to_bytes(_WORD_BYTES, "big"), run)
        phrases = np.frombuffer(b"".join(key for key, _ in run), ">u8").astype(np.uint64)
        return phrases.reshape(-1, self.size), np.array([count for _, count in run], dtype=np.int64)

    def _entries(self, node: Counter | dict) -> int:
        return len(node) if isinstance(node, Counter) else sum(map(self._entries, node.values()))

    def _collect(self, node: Counter | dict, prefix: bytes, run: list[tuple[bytes, int]]) -> None:
        if isinstance(node, Counter):
            run.extend((prefix + key, count) for key, count in sorted(node.items()))
        else:
            for word in sorted(node):
                self._collect(node[word], prefix + word.to_bytes(_WORD_BYTES, "big"), run)
