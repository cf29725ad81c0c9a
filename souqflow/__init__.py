"""Storefront analytics on Spark: traffic screening, order intake, reports and exports.

Subpackages:
  sources    declared schemas and typed table scans
  functions  column helpers (JSON, phones, addresses, text forms)
  operators  DataFrame transformations, one module per area
  plans      jobs that read a folder of tables and compose operators
  streaming  Structured Streaming versions of the ingest jobs
"""

from .policy import DEFAULT_POLICY, Platform, Policy
from .session import build_session

__all__ = ["DEFAULT_POLICY", "Platform", "Policy", "build_session"]
