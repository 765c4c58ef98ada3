"""Discovery of the jobs that carry reference SQL."""

import importlib
import inspect

MODULES = ["sales", "shoppers", "catalogue", "refunds", "stock", "rates", "org", "web", "ingest", "marts", "changes", "quality", "purchases", "profiles",
           "identity", "loyalty", "search"]


def jobs_with_sql():
    found = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"tillwise.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                found.append((m, name))
    return found
