"""Run-length grammars built by recompression (Jeż, 2015), with longest common extension (LCE) queries (I, 2017).

Two steps alternate until one symbol remains. *Block compression* replaces each maximal run of a symbol with a
rule ``X -> Y^k``. *Pair compression* randomly partitions the alphabet into left and right symbols, and replaces
each adjacent left-right pair with a rule ``X -> Y Z``. Both depend only on adjacent symbols, so equal substrings
are parsed identically except for one phrase at either end. Randomness affects only the grammar's height; query
results are always exact.
"""

from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import is_run_start


class Level(NamedTuple):
    """One compression step, which splits ``symbols`` into phrases starting at the offsets in ``bounds``.

    Symbol ``first_rule + n`` expands to ``rules[n]``: (symbol, run length) for a block, or (left, right) for a pair.
    """

    is_block: bool
    symbols: np.ndarray
    bounds: np.ndarray
    first_rule: int
    rules: np.ndarray

    def parent(self, cursors: np.ndarray) -> np.ndarray:
        """Return the index of the phrase containing each cursor position."""
        return self.bounds.searchsorted(cursors.astype(self.bounds.dtype), "right") - 1

    def entrance(self, phrases: np.ndarray, direction: int) -> np.ndarray:
        """Return the position of each phrase's first symbol when scanning in ``direction``."""
        return self.bounds[phrases] if direction > 0 else self.bounds[phrases + 1] - 1

    def skip(
        self, cursors: np.ndarray, phrases: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the signed offset that moves each cursor pair past a matching symbol or the shorter matching block."""
        is_match = self.symbols[cursors[0]] == self.symbols[cursors[1]]
        if not self.is_block:
            return direction * is_match
        return (
            direction
            * is_match
            * (np.abs(self.entrance(phrases, -direction) - cursors).min(axis=0) + 1)
        )


class Grammar:
    """Run-length grammar for a sequence of non-negative integers, with its derivation stored level by level.

    The first and last symbols must be unique in the sequence. They act as sentinels that terminate every extension.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self._n_symbols = int(symbols.max()) + 1
        rng = np.random.default_rng(0)
        symbols = symbols.astype(np.uint32)
        while len(symbols) > 1:
            symbols = self._compress(symbols, is_run_start(symbols), is_block=True)
            multiplier, increment = rng.integers(2**32, size=2, dtype=np.uint32)
            is_left = symbols * (multiplier | 1) + increment < 2**31
            symbols = self._compress(
                symbols, np.append(True, is_left[1:] | ~is_left[:-1]), is_block=False
            )
        self.root = int(symbols[0])

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions, forward (``direction`` 1) or backward (-1).

        Each cursor pair ascends the grammar while its symbols match, skipping the rest of any partial phrase at
        each level. On a mismatch it descends again, skipping the common prefix of the two symbols' expansions.
        """
        cursors = np.stack([positions_a, positions_b])
        stack = []
        for level in self.levels:
            if not cursors.size:
                break
            phrases = level.parent(cursors)
            is_mid_phrase = (cursors != level.entrance(phrases, direction)).any(axis=0)
            cursors = cursors + is_mid_phrase * level.skip(cursors, phrases, direction)
            match_idx = np.flatnonzero(
                level.symbols[cursors[0]] == level.symbols[cursors[1]]
            )
            stack.append((level, cursors, match_idx))
            cursors = level.parent(cursors[:, match_idx])
        for level, saved_cursors, match_idx in reversed(stack):
            child_cursors = level.entrance(cursors, direction)
            saved_cursors[:, match_idx] = child_cursors + level.skip(
                child_cursors, cursors, direction
            )
            cursors = saved_cursors
        return direction * (cursors[0] - positions_a)

    def _compress(
        self, symbols: np.ndarray, is_phrase_start: np.ndarray, is_block: bool
    ) -> np.ndarray:
        """Replace each distinct multi-symbol phrase with a new nonterminal and return the compressed sequence."""
        if is_phrase_start.all():
            return symbols
        bounds = np.flatnonzero(np.append(is_phrase_start, True)).astype(np.int32)
        compressed = symbols[bounds[:-1]]
        sizes = np.diff(bounds)
        multi_idx = np.flatnonzero(sizes > 1)
        rule_rhs = np.column_stack(
            [
                compressed[multi_idx],
                (
                    sizes[multi_idx].view(np.uint32)
                    if is_block
                    else symbols[bounds[multi_idx] + 1]
                ),
            ]
        )
        rules, rule_ids = np.unique(
            rule_rhs.view(np.uint64).ravel(), return_inverse=True
        )
        compressed[multi_idx] = self._n_symbols + rule_ids

        self.levels.append(
            Level(
                is_block,
                symbols,
                bounds,
                self._n_symbols,
                rules.view(np.uint32).reshape(-1, 2),
            )
        )
        self._n_symbols += len(rules)
        return compressed
