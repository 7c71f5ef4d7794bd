"""Edit distance in a diagonal band, many cells at a time in the bits of one integer (after Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def banded_edit_distance(a: Sequence[Hashable], b: Sequence[Hashable], limit: int) -> int | None:
    """Fewest insertions, deletions and substitutions from ``a`` to ``b``; None if more than ``limit``.

    Only cells at most ``limit`` off the main diagonal can lie on such a path. The band of one column is an
    integer of ``2 * limit + 1`` bits, and a column costs a fixed number of integer operations.
    """
    same = 0
    shorter = min(len(a), len(b))
    while same < shorter and a[same] == b[same]:
        same += 1
    a, b = a[same:], b[same:]
    rows, columns = len(a), len(b)
    if abs(rows - columns) > limit:
        return None
    if not rows or not columns:
        return rows + columns
    limit = min(limit, max(rows, columns))
    # Where each symbol of ``a`` stands in the band of the column that was current when it was last met.
    where: dict[Hashable, tuple[int, int]] = {}

    def in_band(symbol: Hashable, column: int) -> int:
        mask, at = where.get(symbol, (0, column))
        return mask >> (column - at)

    for i, symbol in enumerate(a[:limit]):
        where[symbol] = in_band(symbol, 1) | 1 << (i + limit), 1
    full = (1 << (2 * limit + 1)) - 1
    up = full ^ ((1 << limit) - 1)  # rows of the band where the cell is one above its upper neighbour
    down = 0                        # rows where it is one below
    score = min(rows, limit)        # of the band's lowest cell inside the table
    lowest = 1 << 2 * limit
    for j in range(1, columns + 1):
        if j + limit <= rows:       # a row enters the band at its lower end
            where[a[j + limit - 1]] = in_band(a[j + limit - 1], j) | lowest, j
        equal = in_band(b[j - 1], j)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        right_up = (down | ~(diagonal | up)) & full
        right_down = diagonal & up
        if j + limit <= rows:       # the lowest cell moves down the diagonal
            score += not diagonal & lowest
        else:                       # it moves along the last row
            at = rows - j + limit
            score += (right_up >> at & 1) - (right_down >> at & 1)
        diagonal >>= 1
        up = (right_down | ~(diagonal | right_up)) & full
        down = diagonal & right_up
    return score if score <= limit else None
