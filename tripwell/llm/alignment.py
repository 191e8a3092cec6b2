"""Edit distance between long, similar sequences."""

import numpy as np

_UNREACHED = -(1 << 40)


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance of two non-negative code sequences, or None above `max_distance`.

    Uses Ukkonen's diagonal form of banded alignment. For each edit count, it tracks the furthest
    row reached on every diagonal that can still reach the end within `max_distance`. Memory is
    linear, and time is quadratic in the distance.
    """
    num_rows = len(left)
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    # The sentinels match nothing, so runs of matches terminate without a bounds check.
    left = np.append(left, -1)
    right = np.append(right, -2)
    furthest = np.full(2 * max_distance + 3, _UNREACHED)
    furthest[0] = -1
    for edits in range(max_distance + 1):
        remaining = max_distance - edits
        band = np.arange(
            max(-edits, target_diagonal - remaining),
            min(edits, target_diagonal + remaining) + 1,
        )
        band = band[(band >= -num_rows) & (band <= num_rows + target_diagonal)]
        row = np.maximum(
            np.maximum(furthest[band], furthest[band + 1]) + 1, furthest[band - 1]
        )
        row = np.minimum(row, np.minimum(num_rows, num_rows + target_diagonal - band))
        for index in np.flatnonzero(left[row] == right[row + band]):
            row[index] += _common_prefix_length(
                left[row[index] :], right[row[index] + band[index] :]
            )
        furthest[band] = row
        if furthest[target_diagonal] == num_rows:
            return edits
    return None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    window_size = 128
    while True:
        window_size = min(window_size, len(left), len(right))
        mismatches = left[:window_size] != right[:window_size]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return first_mismatch
        window_size *= 8
