"""Find a job function by its table name across the plan modules."""

from callscope.plans import sales, service, storage, streams

MODULES = (service, sales, storage, streams)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
