"""Look-up of a job function by its name across the job modules."""

from ledgerrisk.plans import accounts, daily, events, landing, modeling, offsets, outcomes, refinery, scoring, snapshots
from ledgerrisk.streaming import jobs as streaming

MODULES = [accounts, landing, refinery, snapshots, modeling, scoring, events, daily, offsets, outcomes, streaming]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and fn.__module__ == m.__name__:  # not an operator that the module imports
            return fn
    raise KeyError(name)
