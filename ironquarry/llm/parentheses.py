"""A succinct ordered tree encoded as balanced parentheses: two bits per node and no pointers.

A node opens before its children and closes after them. The excess at a position is the number of
nodes open there, and navigating the tree reduces to a forward search for a target excess. A range
min-max tree over the blocks lets the search skip ranges that cannot contain the target. All
operations are vectorized over arrays of queries.
"""

import numpy as np

from ironquarry.llm.texts import sizes_to_offsets

# A block is one byte, so these lookup tables answer all queries within a block.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8)
_ONES_BEFORE = np.cumsum(np.pad(_BITS, ((0, 0), (1, 0))), axis=1, dtype=np.int8)
_EXCESS = np.cumsum(2 * _BITS - 1, axis=1, dtype=np.int8)


class RankedBits:
    """A packed bit vector with constant-time rank: the number of set bits before a position."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = np.append(blocks, np.uint8(0))
        self.before_block = sizes_to_offsets(_ONES_BEFORE[blocks, 8])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.before_block[positions // 8]
            + _ONES_BEFORE[self.blocks[positions // 8], positions % 8]
        )


class BalancedParentheses:
    """A tree encoded in `packed`, most significant bit first, with 1 for an opening parenthesis."""

    def __init__(self, packed: bytes):
        self.opens = RankedBits(np.frombuffer(packed, np.uint8))
        blocks = self.opens.blocks
        # A leaf is an opening parenthesis immediately followed by a closing one.
        self.leaves = RankedBits(blocks[:-1] & ~(blocks[:-1] << 1 | blocks[1:] >> 7))
        self._excess_before = 2 * self.opens.before_block - 8 * np.arange(len(blocks))

        # The min-max tree uses a heap layout: range r has children 2r and 2r + 1; blocks come last.
        self._first_block = width = 1 << len(blocks).bit_length()
        self._least = np.full(2 * width, 8 * width)
        self._greatest = np.full(2 * width, -1)
        leaf_level = slice(width, width + len(blocks))
        self._least[leaf_level] = self._excess_before + _EXCESS.min(axis=1)[blocks]
        self._greatest[leaf_level] = self._excess_before + _EXCESS.max(axis=1)[blocks]
        while width > 1:
            parent_level = slice(width // 2, width)
            level = slice(width, 2 * width)
            self._least[parent_level] = self._least[level].reshape(-1, 2).min(axis=1)
            self._greatest[parent_level] = (
                self._greatest[level].reshape(-1, 2).max(axis=1)
            )
            width //= 2

    def openings(self) -> np.ndarray:
        """Return each node's opening position. Nodes are numbered in this order (preorder)."""
        return np.flatnonzero(np.unpackbits(self.opens.blocks))

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of open nodes immediately after each position."""
        return 2 * self.opens.rank(positions + 1) - positions - 1

    def find_close(self, openings: np.ndarray) -> np.ndarray:
        """Return the matching closing position for each opening position."""
        return self._search(openings, self.excess(openings) - 1)

    def find_parent_close(self, openings: np.ndarray) -> np.ndarray:
        """Return the closing position of each node's parent. `openings` must exclude the root."""
        return self._search(openings, self.excess(openings) - 2)

    def _holds(self, ranges: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (self._least[ranges] <= excess) & (excess <= self._greatest[ranges])

    def _matches(self, blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (
            _EXCESS[self.opens.blocks[blocks]]
            == (excess - self._excess_before[blocks])[:, None]
        )

    def _next_block(self, blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Ascend to a right sibling containing `excess`, then descend to its first matching block."""
        ranges = blocks + self._first_block
        active = np.arange(len(blocks))
        while len(active):
            current = ranges[active]
            if current.min() <= 1:
                raise ValueError("the parentheses are not balanced")
            is_found = (current % 2 == 0) & self._holds(current | 1, excess[active])
            ranges[active] = np.where(is_found, current + 1, current // 2)
            active = active[~is_found]
        active = np.flatnonzero(ranges < self._first_block)
        while len(active):
            left = 2 * ranges[active]
            ranges[active] = np.where(self._holds(left, excess[active]), left, left + 1)
            active = active[left < self._first_block]
        return ranges - self._first_block

    def _search(self, positions: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Search forward from each position for the next one with the given excess."""
        blocks = positions // 8
        matches = self._matches(blocks, excess) & (
            np.arange(8) > (positions % 8)[:, None]
        )
        unmatched = np.flatnonzero(~matches.any(axis=1))
        blocks[unmatched] = self._next_block(blocks[unmatched], excess[unmatched])
        matches[unmatched] = self._matches(blocks[unmatched], excess[unmatched])
        return 8 * blocks + matches.argmax(axis=1)
