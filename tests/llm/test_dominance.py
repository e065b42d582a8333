"""Fixed sets of the packing plan never cost a sequence."""

from functools import cache

import numpy as np

from basketflow.llm.packing import plan_sequences, reduce_by_dominance


@cache
def fewest(pieces: tuple[int, ...], rooms: tuple[int, ...], capacity: int) -> int:
    """Sequences of an optimal packing, by trying every place for every piece."""
    if not pieces:
        return len(rooms)
    first, rest = pieces[0], pieces[1:]
    options = [fewest(rest, tuple(sorted((*rooms, capacity - first))), capacity)]
    options += [fewest(rest, tuple(sorted((*rooms[:i], room - first, *rooms[i + 1:]))), capacity)
                for i, room in enumerate(rooms) if room >= first]
    return min(options)


def test_fixed_sets_keep_the_optimum():
    rng = np.random.default_rng(3)
    triples = 0
    for _ in range(400):
        capacity = int(rng.integers(6, 25))
        pieces = np.sort(rng.integers(1, capacity + 1, rng.integers(1, 9)))[::-1]
        counts = np.bincount(pieces, minlength=capacity + 1)
        left = counts.copy()
        fixed = reduce_by_dominance(left, capacity)
        remaining = tuple(np.repeat(np.arange(capacity + 1), left)[::-1].tolist())
        assert sum(n for _, n in fixed) + fewest(remaining, (), capacity) == fewest(tuple(pieces.tolist()), (), capacity)
        triples += any(len(p) == 3 for p, _ in fixed)
        held = np.zeros(capacity + 1, int)
        for lengths, n in plan_sequences(counts, capacity):
            assert sum(lengths) <= capacity
            np.add.at(held, list(lengths), n)
        assert (held == counts).all()
    assert triples
