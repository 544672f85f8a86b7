"""Job registry. A job is any function in these modules whose first parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlake.learning import matching, propensity, segments
from rosterlake.plans import (
    arrivals,
    build,
    compliance,
    daily,
    extract,
    extract_audit,
    history,
    history_reports,
    identity,
    input_checks,
    live_mart,
    maintenance,
    merges,
    model_checks,
    monitoring,
    publishing,
    reloads,
    reporting,
    resync,
)
from rosterlake.streaming import gold, ingest, loads, players

_MODULES = (
    (extract, extract_audit, resync, ingest, arrivals, reloads)
    + (
        build,
        merges,
        live_mart,
        history,
        history_reports,
        model_checks,
        input_checks,
        daily,
        publishing,
        maintenance,
    )
    + (
        compliance,
        identity,
        reporting,
        monitoring,
        players,
        gold,
        loads,
        propensity,
        segments,
        matching,
    )
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
