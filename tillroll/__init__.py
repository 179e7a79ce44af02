"""tillroll: Spark jobs for the everyday analytics of five small businesses.

The package answers the questions a data team asks of a diner loyalty scheme, a pizza delivery
service, a streaming subscription service, a neo-bank ledger and a weekly retail sales feed.
Every job is a DataFrame plan: it reads Parquet tables with declared schemas, cleans the raw
text once, and lets Catalyst choose joins, pushdown and aggregation strategy.

Layout:

- ``sources``: declared schemas, validated readers and table writers (with quarantine).
- ``functions``: column expressions shared by the jobs (null markers, id lists, exact rounding,
  calendar labels).
- ``operators``: reusable DataFrame building blocks (top-k, as-of matching, scalable running
  sums, state transitions, shares of a total, period gaps, before/after impact).
- ``plans``: one module per business domain; each query is a function of DataFrames plus a job
  function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the jobs that must stay current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
