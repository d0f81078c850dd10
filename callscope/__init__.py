"""callscope: contact-centre call analytics as Spark DataFrame jobs.

From call detail records, satisfaction surveys and bookings the library
computes call-reason hierarchies, daily and monthly service KPIs, spikes
against monthly and same-hour baselines with the reasons behind them, repeat
callers, call-to-booking conversion and drill-through to the underlying calls.

Layout:

* ``callscope.profile``    – the rules that differ between report variants.
* ``callscope.functions``  – column expressions (parsing, rounding, spikes).
* ``callscope.sources``    – typed readers and writers.
* ``callscope.operators``  – DataFrame -> DataFrame building blocks.
* ``callscope.plans``      – whole jobs over a data folder, one per report table.
* ``callscope.streaming``  – Structured Streaming jobs for the intraday view.
"""

__version__ = "0.1.0"
