"""A seeded, invertible permutation of 0 to count - 1 that any task can evaluate independently for any index."""

import numpy as np

from reelmill.llm.arrays import mix64

FEISTEL_ROUNDS = 6


def permute(
    indices: np.ndarray, count: int, *seed: int, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation to each index, or the inverse permutation if ``inverse`` is set.

    A Feistel network permutes a domain with an even bit width and at most ``4 * count`` values. Results of
    ``count`` or more are passed through the network again until they are in range (cycle walking).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < count:
        raise ValueError(f"only the numbers from 0 to {count - 1} can be permuted")
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    half_mask = np.uint64(2**half_bits - 1)
    round_keys = np.random.SeedSequence(seed).generate_state(FEISTEL_ROUNDS, np.uint64)

    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        left = values[pending] >> half_bits
        right = values[pending] & half_mask
        if inverse:
            for key in round_keys[::-1]:
                left, right = right ^ (mix64(left ^ key) & half_mask), left
        else:
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & half_mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)
