"""Exact weighted allocation on PySpark, with supporting table and streaming jobs."""

from centwise.operators.allocation import Layout, allocate
from centwise.session import build_session

__all__ = ["Layout", "allocate", "build_session"]
