import pytest

from closebook.plans.symbols import onboard_symbols, union_symbol_sources
from closebook.sources.symbol_sources import SymbolSources
from tests.support.rows import (
    make_feed_bar,
    make_df,
    make_history,
    values,
    make_watchlist,
)


def test_source_lookup_by_symbol_is_case_insensitive(spark, warehouse):
    sources = SymbolSources(warehouse)
    tables = [make_history("A", [1]), make_history("a", [2]), make_history("B", [3])]
    sources.store(make_df(spark, bars) for bars in tables)
    assert values(sources.source(" A"), "source_name", "close") == [
        ("raw_a", 1),
        ("raw_a", 2),
    ]


def test_union_includes_each_source_once_and_quarantines_unknown_symbols(
    run, inputs, warehouse
):
    inputs.land(raw_bars=make_history("A", [1]) * 2 + make_history("B", [3]))
    inputs.land(watchlists=make_watchlist("A", "a ", "NOWHERE", None))
    assert values(run(union_symbol_sources), "close") == [1, 1]
    assert values(warehouse.quarantine("symbols_without_source").read(), "symbol") == [
        "NOWHERE"
    ]


def test_retrying_interrupted_onboarding_inserts_each_row_once(
    run, inputs, warehouse, interrupt
):
    inputs.land(
        raw_bars=make_history("OLD", [1]),
        watchlists=make_watchlist("OLD", "new", "NOBARS"),
        vendor_bars=[
            make_feed_bar("OLD", "2024-01-02", 2, 1),
            make_feed_bar("NEW", "2024-01-02", 3, 2),
        ],
    )
    interrupt("raw", 2)
    with pytest.raises(OSError):
        run(onboard_symbols)
    assert values(run(onboard_symbols), "close_price", "is_new") == [
        (1, False),
        (3, True),
    ]
    assert values(warehouse.raw.read(), "close") == [1, 3]
    assert values(warehouse.quarantine("symbols_without_bars").read(), "symbol") == [
        "NOBARS"
    ]
