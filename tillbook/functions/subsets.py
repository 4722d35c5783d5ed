"""Enumerate the subsets of a small array using bitmasks."""

from tillbook.functions.sql import comma_join


def subset_masks(size: str) -> str:
    """Generate the bitmasks for all non-empty subsets of ``size`` elements."""
    return f"sequence(1, shiftleft(1, {size}) - 1)"


def apply_mask(array: str, mask: str, max_size: int) -> str:
    """Set array elements outside the mask to null. Unlike a higher-order function, this supports codegen."""
    masked_elements = (
        f"if(getbit({mask}, {index}) = 1, {array}[{index}], NULL)"
        for index in range(max_size)
    )
    return f"array({comma_join(masked_elements)})"
