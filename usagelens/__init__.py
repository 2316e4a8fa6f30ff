"""usagelens: cleaning, change batches, statistics, dashboards, digests and streams over logs
of who used which AI tool, for what purpose and for how long, as Spark DataFrame jobs.

Packages: ``functions`` (column expressions), ``sources`` (readers and sinks), ``operators``
(DataFrame-to-DataFrame steps), ``plans`` (reports and the runnable jobs) and ``streaming``.
"""

__version__ = "0.1.0"
