"""Byte-pair encoding without replaying every merge of a text.

A sequence of tokens is the encoding of its text exactly when every two neighbours
stay apart if their joined text is merged on its own. Both encoders below build on
that test: one backtracks from the longest matching tokens, the other keeps the last
token and the token count of every prefix.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick

from salesmart.llm.memo import Memo

#: Pairs of tokens whose test each worker keeps.
PAIR_CACHE = 200_000


class Vocabulary:
    """Tokens as text, and the rank at which two neighbouring tokens merge.

    ``merge_rank(left, right)`` is None for a pair that never merges; of all pairs the
    lowest rank merges first, the leftmost among equals.
    """

    def __init__(self, tokens: list[str], merge_rank: Callable[[str, str], float | None]):
        self.merge_rank = merge_rank
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        #: Per token its first and its last part while it is merged, each with the rank that ends it.
        self.edges: dict[str, tuple[list, list] | None] = {}
        for token in tokens:
            steps: list[tuple[float, str, str]] = []
            if self.merge(token, steps) == [token]:
                self.automaton.add_word(token)
                self.edges[token] = self._edges(token, steps)
        self.automaton.make_automaton()
        self.apart = Memo(self._stay_apart, PAIR_CACHE)

    def merge(self, text: str, steps: list | None = None) -> list[str]:
        """``text`` encoded merge by merge; ``steps`` gets each merge's rank and the first and
        last part before it."""
        parts = list(text)
        ranks = [self.merge_rank(a, b) for a, b in zip(parts, parts[1:])]
        while found := [r for r in ranks if r is not None]:
            at = ranks.index(min(found))
            if steps is not None:
                steps.append((ranks[at], parts[0], parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.merge_rank(parts[at - 1], parts[at])
            if at < len(ranks):
                ranks[at] = self.merge_rank(parts[at], parts[at + 1])
        return parts

    @staticmethod
    def _edges(token: str, steps: list[tuple[float, str, str]]) -> tuple[list, list] | None:
        """None if a later merge has a lower rank, so that ranks don't tell the order."""
        ranks = [rank for rank, _, _ in steps]
        if ranks != sorted(ranks):
            return None
        sides = []
        for side in (1, 2):
            ends = {step[side]: step[0] for step in steps}  # the last merge that still saw the part
            sides.append([*ends.items(), (token, float("inf"))])
        return sides[0], sides[1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined text of two tokens gives these two tokens again.

        Replays only the merges at the border: the two parts that touch there merge with each
        other if that ranks before the merge that ends either of them.
        """
        left, right = self.edges[pair[0]], self.edges[pair[1]]
        if left is None or right is None:
            return self.merge(pair[0] + pair[1]) == [*pair]
        left, right, i, j = left[1], right[0], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.merge_rank(a, b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> list[str]:
        """Tokens of ``text`` by backtracking.

        Takes the longest token that fits beside the one before it; a position from which
        nothing fits is marked in a bit field, never entered again, and the token before it
        is shortened. Every character of ``text`` must be a token.
        """
        size, known, apart = len(text), self.edges, self.apart
        longest = [0] * (size + 1)
        for last, length in self.automaton.iter(text):
            longest[last + 1 - length] = last + 1
        failed, starts, at, before, end = 0, [], 0, None, longest[0]
        while at < size:
            while end > at:
                token = text[at:end]
                if token in known and (before is None or apart[before, token]) and not failed >> end & 1:
                    starts.append(at)
                    at, before, end = end, token, longest[end]
                    break
                end -= 1
            else:
                failed |= 1 << at
                end = at
                at = starts.pop()
                before = text[starts[-1] : at] if starts else None
        return [text[a:b] for a, b in zip(starts, [*starts[1:], size])]

    def prefix_counts(self, text: str) -> list[int]:
        """How many tokens each prefix of ``text`` has, from the empty one to the whole.

        The last token of a prefix is the one whose own start is a prefix that ends in a
        token it stays apart from; its count is one more than that prefix's.
        """
        counts, lasts, done = [0] * (len(text) + 1), [None] * (len(text) + 1), 0
        for last, length in self.automaton.iter(text):
            end, start = last + 1, last + 1 - length
            if end == done:
                continue
            token = text[start:end]
            if start == 0 or self.apart[lasts[start], token]:
                counts[end], lasts[end], done = counts[start] + 1, token, end
        return counts
