"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchlake.plans import analysis, dashboard, feeds, kpis, learning, live, warehouse

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: member
    for module in (feeds, warehouse, kpis, dashboard, analysis, live, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
