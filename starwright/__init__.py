"""Build, maintain and report on a retail star-schema warehouse with Spark."""

from starwright.plans.star import Star
from starwright.session import build_session
from starwright.settings import Settings

__all__ = ["Settings", "Star", "build_session"]
