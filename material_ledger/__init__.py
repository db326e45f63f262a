"""Compute kilograms per material from a catalogue, composition labels and daily despatches."""

from material_ledger.settings import Settings
from material_ledger.sources.tables import Tables

__all__ = ["Settings", "Tables"]
