"""Column expressions shared by the operators."""

from shelfwise.functions.hashing import keyed_uniform, standin_factors

__all__ = ["keyed_uniform", "standin_factors"]
