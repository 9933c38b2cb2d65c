"""Exceptions and warnings raised for problems with the input."""


class InvalidEdgesError(ValueError):
    """A table or file does not match the edge schema."""


class NegativeCycleError(ValueError):
    """A cycle of negative total length leaves some pairs without a shortest path."""


class LengthOverflowError(OverflowError):
    """A shortest path length overflows a 64-bit integer."""


class TargetMissedWarning(UserWarning):
    """A model or index is complete and usable, but misses its accuracy or size target."""
