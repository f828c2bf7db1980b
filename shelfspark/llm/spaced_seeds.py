"""Matching rules for overlaps with benchmark items, and spaced seed masks guaranteed to find every overlap.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores the rest, so it tolerates word
substitutions (Ma et al., "PatternHunter", 2002; Kucherov et al., "Multiseed Lossless Filtration", 2005).
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self


def mask_positions(mask: str) -> list[int]:
    """Return the positions of the 1s in a mask."""
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def is_lossless(masks: Sequence[str], width: int, substitutions: int) -> bool:
    """Check that every placement of the substitutions in a window of `width` words leaves at least one seed intact."""
    seeds = [
        {start + pos for pos in mask_positions(mask)}
        for mask in masks
        for start in range(width - len(mask) + 1)
    ]
    placements = combinations(range(width), substitutions)
    return all(
        any(seed.isdisjoint(mismatches) for seed in seeds) for mismatches in placements
    )


@dataclass(frozen=True)
class SeedScheme:
    """Defines an overlap: `window` consecutive item words found in a document with at most `substitutions` mismatches.

    Any item shorter than `window` is matched as a single window. Substitutions are allowed only while at least
    `min_equal_words` still match, so the shortest items require an exact match.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2
    min_equal_words: int = 8

    def __post_init__(self):
        if (
            not 1
            <= self.min_equal_words
            <= self.window - self.substitutions
            <= self.window
            <= 32
        ):
            raise ValueError(
                "window must be at most 32, and leave min_equal_words beside the substitutions"
            )
        if not is_lossless(self.masks, self.window, self.substitutions):
            raise ValueError("the masks would miss some overlaps")

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions allowed in a window of `width` words."""
        return max(min(self.substitutions, width - self.min_equal_words), 0)

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the configured masks that fit `width` if they are lossless, otherwise a lossless contiguous mask."""
        candidates = tuple(mask for mask in self.masks if len(mask) <= width)
        contiguous_mask = "1" * (width // (self.allowed(width) + 1))
        return (
            candidates
            if is_lossless(candidates, width, self.allowed(width))
            else (contiguous_mask,)
        )


class SeedPlan(NamedTuple):
    """The `masks` required by a benchmark, and the mask indices to use for each of its window widths.

    A seed's context is the `reach` words before it plus one full window from its start.
    """

    scheme: SeedScheme
    masks: list[str]
    masks_by_width: dict[int, list[int]]
    reach: int

    @classmethod
    def of(cls, scheme: SeedScheme, widths: Collection[int]) -> Self:
        """Build a plan. Masks for short items add work per document, so they are included only when needed."""
        required = {
            width: scheme.masks_for(width) for width in sorted({scheme.window, *widths})
        }
        masks = sorted(
            {mask for width_masks in required.values() for mask in width_masks}
        )
        reach = max(
            width - len(mask)
            for width, width_masks in required.items()
            for mask in width_masks
        )
        return cls(
            scheme,
            masks,
            {
                width: list(map(masks.index, width_masks))
                for width, width_masks in required.items()
            },
            reach,
        )

    @property
    def span(self) -> int:
        """The length of a seed's context, in words."""
        return self.reach + self.scheme.window

    def full_masks(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Enumerate every valid window match around an intact seed, as a bitmask over the seed's context.

        Yields (mask index, window width, window shift, substitution count, bitmask of matching words).
        """
        for width, mask_indices in self.masks_by_width.items():
            for mask_idx in mask_indices:
                seed = {
                    self.reach + pos for pos in mask_positions(self.masks[mask_idx])
                }
                for shift in range(
                    self.reach + len(self.masks[mask_idx]) - width, self.reach + 1
                ):
                    window = set(range(shift, shift + width))
                    for count in range(self.scheme.allowed(width) + 1):
                        for mismatches in combinations(sorted(window - seed), count):
                            yield mask_idx, width, shift, count, sum(
                                1 << pos for pos in window.difference(mismatches)
                            )
