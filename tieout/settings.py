"""Per-firm configuration: paths, tolerances and the custodian's cash ID."""

from __future__ import annotations

import hashlib
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Default start date of the custodian history read by drill-down jobs.
HISTORY_START_DATE = date(2025, 3, 19)

# Default environments for NAV history comparisons.
BASE_ENVIRONMENT = "production"
TARGET_ENVIRONMENT = "staging"

# Default currency for NAV report requests.
REPORT_CURRENCY = "CAD"

# Request date used when replaying recorded responses. A live service always requires an explicit date.
REPLAY_DATE = date(2025, 3, 28)

# Market value tolerance simulated by the what-if summary.
WHAT_IF_TOLERANCE = 50.0


@dataclass(frozen=True)
class ReconRules:
    """Matching rules for reconciling the book against the custodian.

    A metric is reconciled if its difference, rounded to cents, is strictly below its tolerance.
    ``cash_id`` is the custodian security ID that maps to ``USD`` in the book.
    """

    units_tolerance: float = 0.10
    mv_tolerance: float = 10.0
    price_tolerance: float = 0.01
    cash_id: str = "CASH-ID"

    @property
    def tolerances(self) -> dict[str, float]:
        """Tolerances keyed by metric, in report order."""
        return {
            "units": self.units_tolerance,
            "mv": self.mv_tolerance,
            "price": self.price_tolerance,
        }

    @property
    def stamp(self) -> str:
        """Short hash of the rules, stored with results to detect rule changes."""
        rule_values = [*map(float, self.tolerances.values()), self.cash_id]
        return hashlib.sha256(repr(rule_values).encode()).hexdigest()[:16]


DEFAULT_RULES = ReconRules()


@dataclass(frozen=True)
class ValuationRules:
    """Options for mark-to-market valuation of securities.

    By default, a trade has no price on a date with no quotes for any security; ``price_on_any_day``
    forward-fills the last price to those dates too. ``legacy_cross_rate`` reproduces older reports, which
    treated the cross rate as CAD per USD even for CAD-based rates and therefore inverted the conversion.
    """

    price_on_any_day: bool = False
    legacy_cross_rate: bool = False


DEFAULT_VALUATION_RULES = ValuationRules()


@dataclass(frozen=True)
class CsvLocation:
    """Location and read options of a CSV feed.

    ``path`` is a file, directory or glob, searched recursively, where ``{date}`` is a YYYYMMDD placeholder. A file
    is read if its path relative to the static directory prefix of ``path`` contains every ``include`` substring and
    no ``exclude`` substring. With ``first_only``, only the first such path per delivery is read. A directory of
    part files counts as one file. ``titles`` maps column names to custom CSV headers, and ``absent`` lists
    optional schema columns, which are read as null when missing.
    """

    path: str
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    first_only: bool = False
    titles: Mapping[str, str] = field(default_factory=dict)
    absent: Sequence[str] = ()


@dataclass(frozen=True)
class Profile:
    """Complete configuration for one firm."""

    data_dir: str
    output_dir: str | None = None
    rules: ReconRules = DEFAULT_RULES
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES
    history_since: date = HISTORY_START_DATE
    what_if_tolerance: float = WHAT_IF_TOLERANCE
    csv: Mapping[str, CsvLocation] = field(default_factory=dict)

    @classmethod
    def from_toml(cls, text: str) -> Profile:
        """Parse a profile from TOML. Keys must match field names; unknown keys raise an error."""
        config = tomllib.loads(text)
        rules = ReconRules(**config.pop("rules", {}))
        valuation_rules = ValuationRules(**config.pop("valuation_rules", {}))
        csv = {
            feed: CsvLocation(**location)
            for feed, location in config.pop("csv", {}).items()
        }
        return cls(rules=rules, valuation_rules=valuation_rules, csv=csv, **config)
