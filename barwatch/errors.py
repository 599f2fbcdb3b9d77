"""Errors raised when a job's input cannot give a meaningful result."""


class EmptyInputError(ValueError):
    """A table or a selection that must hold rows holds none."""
