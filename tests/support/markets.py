"""Synthetic markets with a known correlation structure, and their return profile matrices."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from closebook.specs import load_sql
from tests.support.comparison import run_sql
from tests.support.rows import make_bar, make_history_from_returns, make_history


def make_sector_market(
    sectors: int, members: int, days: int = 130, seed: int = 0
) -> list[dict]:
    """Generate raw bars for tickers with varying sector correlation, plus edge-case rows."""
    rng = np.random.default_rng(seed)
    bars = []
    for sector in range(sectors):
        sector_returns = rng.normal(0, 0.02, days)
        for member in range(members):
            idiosyncratic_returns = rng.normal(0, rng.uniform(0.005, 0.025), days)
            rows = make_history_from_returns(
                f"S{member}.{sector}", sector_returns + idiosyncratic_returns
            )
            bars += [row for row in rows if rng.random() > 0.02]
    edge_cases = [
        make_bar("S0.0", None, 5),
        make_bar("S0.0", "2023-01-07", math.nan),
        make_bar("S1.0", "2023-01-08", 1),
    ]
    return (
        bars
        + edge_cases
        + bars[:50]
        + make_history("FLAT", [5] * days)
        + make_history("SHORT", [1, 2, 3])
    )


def profile_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot the return profiles to one row per ticker and one column per date."""
    profiles_pdf = run_sql(load_sql("return_profiles"), data_dir).to_pandas()
    return profiles_pdf.pivot(
        index="ticker", columns="report_date", values="value"
    ).fillna(0)
