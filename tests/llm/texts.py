"""Invented prose for the tests."""

import random

WORDS = ("the of and to in a is that it for stone river light garden winter letter music paper "
         "bridge window silver market copper forest").split()


def prose(seed: int, n: int) -> str:
    """Invented sentences of ``n`` words."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + ("." if k % 11 == 10 else "") for k in range(n)]
    return "\n".join(" ".join(words[i:i + 40]) for i in range(0, n, 40))
