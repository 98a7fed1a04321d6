"""Campaign parameters.

Every business constant of the campaign job lives here as a field with the
value the original campaign used.  Jobs take a ``CampaignParams`` so that a
different campaign (another as-of date, another season, another cost) only
changes arguments, never code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class CampaignParams:
    # Reference date of the campaign; recency is measured up to this day.
    as_of: date = date(2018, 6, 25)
    # Years are counted as days / 365, ignoring leap years.
    days_per_year: int = 365
    # Payment type codes after trimming and upper-casing:
    # one-off gift and automatic monthly deduction.
    gift_type: str = "DO"
    recurring_type: str = "PA"
    # Months that make up the summer giving season, any year.
    season_months: tuple[int, ...] = (5, 6, 7, 8)
    # The campaign's own season: May and June of these years.
    window_months: tuple[int, ...] = (5, 6)
    window_years: tuple[int, ...] = (2015, 2016, 2017, 2018)
    # Anniversary flags: (output column, year, month).
    anniversaries: tuple[tuple[str, int, int], ...] = (
        ("donated_june16", 2016, 6),
        ("donated_june17", 2017, 6),
    )
    # Title groups on the contact record (codes trimmed and upper-cased).
    # A NULL title counts as unknown; any other title gets four zeros.
    female_titles: tuple[str, ...] = ("MME", "MLLE")
    male_titles: tuple[str, ...] = ("MR",)
    couple_titles: tuple[str, ...] = ("MMME",)
    unknown_titles: tuple[str, ...] = ("AU", "DR", "NA", "0")
    # Cost of one solicitation, in euros.
    cost: float = 2.00
    # Seed for every random choice (splits, synthetic rows, folds).
    seed: int = 42
    # Training shares of the two exact splits.
    response_train_share: str = "0.8"
    amount_train_share: str = "0.7"
    # Oversampling: synthetic rows per minority row, neighbours to draw from.
    smote_dup_size: int = 1
    smote_k: int = 5
    # Penalty paths and cross-validation.
    response_alpha: float = 1.0
    amount_alpha: float = 0.6
    n_lambda: int = 100
    lambda_min_ratio: float = 1e-4
    n_folds: int = 10
    response_rule: str = "1se"
    amount_rule: str = "min"
    # Cost grid of the profit-by-cost report.
    cost_grid: tuple[float, ...] = (0.50, 1.00, 2.00, 3.00, 5.00, 10.00)

    @property
    def anniversary_columns(self) -> list[str]:
        return [name for name, _, _ in self.anniversaries]


DEFAULT_PARAMS = CampaignParams()
