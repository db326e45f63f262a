"""Configuration for a single declaration."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class Settings:
    """The scope, reporting period and countries of a declaration.

    Attributes:
        period_start: First day of the reporting period.
        period_end: Last day of the reporting period, inclusive.
        countries: Country codes to declare, matched exactly.
        weight_cap_grams: Maximum plausible unit weight. The capped weight is reported alongside the
            raw weight, but declarations use the latter; ``weight_cap_impact`` shows the difference.
        business_model: The business model whose articles are declared by material.
        target_materials: The share report includes category groups containing any of these.
        material_keywords: Keywords in a property description that identify material property codes.
        label_code: Property code of the composition label (``80% katoen, 20% wol``).
        general_code: Property code of the general material (``Katoen``).
        scope_categories: Categories to declare; ``None`` uses the table of the same name.
        scope_suppliers: Suppliers to declare; ``None`` uses the table of the same name.
        filing_delay_days: Number of days from ``period_end`` to the filing date.
    """

    period_start: date = date(2025, 1, 1)
    period_end: date = date(2025, 12, 31)
    countries: tuple[str, ...] = ("NL", "BE")
    weight_cap_grams: int = 250_000
    business_model: str = "Private label"
    target_materials: tuple[str, ...] = ("polyester", "katoen", "viscose")
    material_keywords: tuple[str, ...] = ("materiaal", "material")
    label_code: str = "Y02"
    general_code: str = "QBC"
    scope_categories: tuple[str, ...] | None = None
    scope_suppliers: tuple[str, ...] | None = None
    filing_delay_days: int = 5

    def __post_init__(self) -> None:
        if self.period_end < self.period_start:
            raise ValueError("the reporting period ends before it starts")
        if not self.countries or len(set(self.countries)) != len(self.countries):
            raise ValueError("countries must hold at least one code and no code twice")
        if self.weight_cap_grams <= 0:
            raise ValueError("the weight cap must be above 0 grams")

    @property
    def year(self) -> int:
        """The calendar year in which the period starts."""
        return self.period_start.year

    @property
    def filed_at(self) -> datetime:
        """The start of the filing day; rows loaded at or after this cutoff are late."""
        return datetime.combine(
            self.period_end + timedelta(days=self.filing_delay_days), time.min
        )

    def for_years(self, start: int, end: int | None = None) -> Settings:
        """Return a copy whose reporting period spans the given calendar years, inclusive."""
        return replace(
            self, period_start=date(start, 1, 1), period_end=date(end or start, 12, 31)
        )

    def to_json(self) -> str:
        """Serialize the settings to JSON, for storage alongside the results."""
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Deserialize settings written by ``to_json``."""
        values = json.loads(text)
        tuples = {
            name: tuple(value)
            for name, value in values.items()
            if isinstance(value, list)
        }
        dates = {
            name: date.fromisoformat(values[name])
            for name in ("period_start", "period_end")
        }
        return cls(**values | tuples | dates)


DEFAULTS = Settings()
