"""Spark jobs for auditing learning-platform activity.

``coursetrail.plans.audit.run_audit`` is the main entry point. Each domain package defines its
DataFrame transformations in plain modules, with ready-to-run ``(spark, folder)`` wrappers in its
``queries`` module.
"""

__version__ = "0.1.0"
