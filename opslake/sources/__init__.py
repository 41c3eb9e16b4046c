"""Inputs: tables of landed API responses, and executor-side fetchers that land them."""

from opslake.sources.landed import LandedTables

__all__ = ["LandedTables"]
