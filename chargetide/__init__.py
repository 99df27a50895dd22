"""Demand profiles, forecasts and self-tuning tariffs for electric-vehicle charging networks."""

from chargetide.settings import Settings

__all__ = ["Settings"]
