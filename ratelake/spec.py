"""Settings shared by every layer: formats, labels and quality thresholds."""

from __future__ import annotations

from dataclasses import dataclass

# Portuguese weekday names, Monday first, as published in the Silver table.
WEEKDAY_LABELS = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

# Day-first date text: one or two digits for day and month, four for the year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Date texts that mean "no date" rather than a malformed one.
MISSING_DATE_TEXTS = ("", "NaT", "nan")

# A plain decimal number (optional sign, optional exponent) or an infinity,
# after surrounding white space is removed.  Anything else types as missing.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$"

# Series key of every table.
SERIES_KEY = "series_id"

# Silver gate names in evaluation order.
SILVER_GATES = ("date_format", "null_ratio", "value_range", "allowed_years", "unique_dates", "max_gap")
# Gold gate names in evaluation order.
GOLD_GATES = ("month_completeness", "annual_range")


@dataclass(frozen=True)
class IngestRules:
    """Volume check of a delivered payload against its requested window."""

    holiday_factor: float = 0.95
    tolerance: float = 0.10
    required_keys: tuple[str, ...] = ("data", "valor")


@dataclass(frozen=True)
class SilverRules:
    """Thresholds of the Silver gates."""

    null_ratio_max: float = 0.01
    value_min: float = 0.0
    value_max: float = 0.2
    year_min: int = 2020
    year_max: int = 2024
    max_gap_days: int = 12


@dataclass(frozen=True)
class GoldRules:
    """Thresholds of the Gold gates."""

    min_month_rows: int = 10
    annual_min: float = 0.0
    annual_max: float = 25.0
