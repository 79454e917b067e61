"""creditlens: consumer-lending reports as Spark DataFrame jobs.

The library turns raw lending tables (applications, limits, grants, profiles, manager links,
managers, regions, loan orders, instalments, daily order snapshots and risk-engine decision
logs) into approval funnels, portfolio exposure, delinquency rates, account-manager scorecards,
customer lists, product volumes and multi-lender distributions.

Layout:

- ``sources``: declared schemas, table loading, and the stores reports write to.
- ``functions``: column expressions (segments, month labels, payload tokens, money).
- ``operators``: reusable DataFrame steps (cohorts, repayment and snapshot rollups,
  per-entity measures, manager and region enrichment).
- ``plans``: the reports, data-quality checks and portfolio analytics.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``runs``: one function per report taking ``(spark, source_dir)`` with the pinned
  parameters of a scheduled run; ``python -m creditlens QUERY SOURCE_DIR`` runs one of them.
"""

__all__ = ["policy"]
