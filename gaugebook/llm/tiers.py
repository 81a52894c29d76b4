"""Plan sequence packing for one shard of documents across several context sizes, using only document lengths."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple


@dataclass(frozen=True)
class TierConfig:
    """Context sizes and batch dimensions for a training run.

    Attributes:
        sizes: Context sizes in ascending order. Each must divide ``rank_tokens``.
        n_ranks: Number of data-parallel workers in each step.
        rank_tokens: Number of tokens per worker per step, the same for every tier.
    """

    sizes: tuple[int, ...] = (512, 1024, 2048, 4096)
    n_ranks: int = 8
    rank_tokens: int = 4096

    def __post_init__(self) -> None:
        if not self.sizes or min(*self.sizes, self.n_ranks, self.rank_tokens) < 1:
            raise ValueError(
                "tiers need at least one size, and all their numbers must be positive"
            )
        if list(self.sizes) != sorted(set(self.sizes)) or any(
            self.rank_tokens % size for size in self.sizes
        ):
            raise ValueError(
                f"the sizes must ascend and divide {self.rank_tokens}, got {self.sizes}"
            )

    def per_step(self, size: int) -> int:
        """Return the number of sequences of this size in one step."""
        return self.n_ranks * self.rank_tokens // size


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )

    def in_parts(self, size: int) -> Iterator["Piece"]:
        for offset in range(0, self.length, size):
            yield Piece(
                min(size, self.length - offset), self.document, self.start + offset
            )


class PlannedSequence(NamedTuple):
    tier: int
    step: int
    rank: int
    pieces: list[Piece]


def plan_sequences(
    lengths: Sequence[int], tiers: TierConfig
) -> Iterator[PlannedSequence]:
    """Pack documents of the given lengths into sequences. No tokens are dropped, and at most one sequence is partial.

    Tiers are packed from longest to shortest. Each tier takes the pieces that are too long for any shorter tier,
    then fills its remaining capacity with shorter pieces. Ties are broken by document order.
    """
    pending, n_steps = [
        Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
    ], 0
    for size, next_size in reversed(list(zip(tiers.sizes, (0, *tiers.sizes)))):
        pending = sorted(part for piece in pending for part in piece.in_parts(size))
        n_shorter = _count_fitting_pieces(pending, next_size)
        windows, pending = (
            _pack_best_fit(pending[n_shorter:], size),
            pending[:n_shorter],
        )
        windows = _fill_gaps(windows, pending, size)
        # Complete the tier's last step with extra windows packed from shorter documents.
        max_extra = sum(piece.length for piece in pending) // size
        windows += _fill_gaps(
            [[] for _ in range(min(-len(windows) % tiers.per_step(size), max_extra))],
            pending,
            size,
        )
        if pending and not next_size:
            windows.append(pending)
        for batch in _group_into_steps(windows, tiers.per_step(size)):
            for index, pieces in enumerate(batch):
                yield PlannedSequence(
                    size, n_steps, _zigzag_rank(index, tiers.n_ranks), pieces
                )
            n_steps += 1


def attention_cost(pieces: list[Piece]) -> int:
    """Return a sequence's attention cost, assuming tokens attend only within their own piece."""
    return sum(piece.length**2 for piece in pieces)


def _count_fitting_pieces(pieces: list[Piece], capacity: int) -> int:
    return bisect_right(pieces, capacity, key=attrgetter("length"))


def _pack_best_fit(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Bin-pack sorted pieces using best-fit decreasing, and return the windows from fullest to emptiest."""
    windows, gaps = [], []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length, 0))
        if gap_index == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return [windows[window_index] for _, window_index in gaps]


def _fill_gaps(
    windows: list[list[Piece]], pending: list[Piece], size: int
) -> list[list[Piece]]:
    """Fill each window with the longest pending pieces that fit, splitting a piece only if none fits.

    If no pieces are pending, the emptiest window is removed and its pieces are redistributed.
    """
    for index, window in enumerate(windows):
        gap = size - sum(piece.length for piece in window)
        while gap and (pending or index < len(windows) - 1):
            if not pending:
                pending += sorted(windows.pop())
            piece = pending.pop(max(_count_fitting_pieces(pending, gap) - 1, 0))
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                insort(pending, remainder)
            window.append(piece)
            gap -= piece.length
    return windows


def _group_into_steps(
    windows: list[list[Piece]], batch_size: int
) -> Iterator[list[list[Piece]]]:
    """Batch sequences of similar attention cost to avoid stragglers, since each step waits for its slowest worker."""
    by_cost = sorted(windows, key=attention_cost, reverse=True)
    return (
        by_cost[start : start + batch_size]
        for start in range(0, len(by_cost), batch_size)
    )


def _zigzag_rank(index: int, n_ranks: int) -> int:
    """Assign ranks round-robin in alternating directions, so no rank always gets a round's most expensive sequence."""
    round_index, offset = divmod(index, n_ranks)
    return n_ranks - 1 - offset if round_index % 2 else offset
