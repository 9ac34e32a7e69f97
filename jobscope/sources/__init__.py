"""Schemas, bindings and validation for the input tables."""

from jobscope.sources.binding import Sources, read_stream
from jobscope.sources.schemas import SchemaError

__all__ = ["SchemaError", "Sources", "read_stream"]
