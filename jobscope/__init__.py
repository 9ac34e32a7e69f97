"""Job operations and lineage analytics on Apache Spark."""

from jobscope.session import build_session
from jobscope.sources import Sources

__all__ = ["Sources", "build_session"]
