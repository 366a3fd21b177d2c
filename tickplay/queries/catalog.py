"""Registry of all query functions, keyed by name."""

import inspect

from tickplay.queries import (
    markets,
    models,
    players,
    plays,
    prices,
    report,
    streams,
    ticks,
)

QUERIES = {
    name: function
    for module in (report, plays, players, ticks, markets, prices, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
