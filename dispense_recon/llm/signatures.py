"""Prefix filtering with token combinations: similar sets are guaranteed to share a signature.

This is the partitioned k-wise scheme of Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local
similarity search for unstructured text" (2016), applied to Jaccard similarity.

Tokens are sorted by ascending frequency and partitioned into frequency classes. Within a group of
class-k tokens, every k-combination is a signature, so a set that shares none of the group's
signatures contains at most k - 1 of its tokens. A set's prefix is extended until any set without a
shared signature would be missing more tokens than the threshold allows. Given two similar sets,
take the prefix that ends first in the token order: any of its tokens that the other set contains
are also in that set's prefix, so the two share a signature.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

_HASH_MASK = (1 << 63) - 1


def prefix_signatures(
    size: int,
    tokens: Sequence[int],
    frequencies: Sequence[int],
    threshold: Fraction,
    class_limits: Sequence[int],
) -> set[int]:
    """Return the prefix signatures for a set of `size` tokens.

    `tokens` holds only the tokens that also occur in other sets, sorted by `frequencies` and then
    by value. Tokens unique to this set come first in the prefix but need no signature. A token is
    in class k if its frequency exceeds k - 1 of the `class_limits`.

    A pair is matched at the scale (log2 size bucket) of its smaller set, so each set emits
    signatures for every scale from that of its smallest possible match up to its own.
    """
    min_overlap = math.ceil(threshold * size)
    required_coverage = len(tokens) - min_overlap + 1
    return {
        (combination + scale) & _HASH_MASK
        for scale in range(min_overlap.bit_length(), size.bit_length() + 1)
        for combination in _generate_prefix_signatures(
            tokens,
            frequencies,
            required_coverage,
            *_choose_token_grouping(1 << scale - 1, threshold, class_limits)
        )
    }


def _choose_token_grouping(
    min_size: int, threshold: Fraction, class_limits: Sequence[int]
) -> tuple[Sequence[int], int]:
    """Return the class limits and number of groups per class for sets of at least `min_size`.

    The group count grows with the prefix length, so each group holds few tokens and the signature
    count stays linear in the set size. Sets too small for combinations fall back to single tokens.
    """
    overhead_per_group = max(sum(range(len(class_limits) + 1)), 1)
    max_groups = (math.ceil(threshold * min_size) - 1) // overhead_per_group
    if not max_groups:
        return (), 1
    return class_limits, min(max_groups, math.floor((1 - threshold) * min_size) + 1)


def _generate_prefix_signatures(
    tokens: Sequence[int],
    frequencies: Sequence[int],
    required_coverage: int,
    class_limits: Sequence[int],
    groups: int,
) -> Iterator[int]:
    """Yield each combination's sum in the shortest prefix covering `required_coverage` mismatches."""
    tokens_by_group = defaultdict(list)
    for token, frequency in zip(tokens, frequencies, strict=True):
        if required_coverage <= 0:
            return
        class_index = bisect_left(class_limits, frequency)
        if not class_index:
            required_coverage -= 1
            yield token
            continue
        group = tokens_by_group[class_index, (token >> 8) % groups]
        required_coverage -= len(group) >= class_index
        yield from (token + sum(others) for others in combinations(group, class_index))
        group.append(token)
