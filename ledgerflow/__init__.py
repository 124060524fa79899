"""ledgerflow: receivables and collections reporting on Spark.

From customer, agreement, billing and receipt tables the package computes
what each customer should pay in a month (the monthly plan), what has been
collected against it (the collection tracker), how every team stands against
its target (the team scorecard), and merges staff comments from returned
trackers into the customers' note logs.

Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so Catalyst prunes columns,
pushes month filters to the Parquet scan and plans the joins.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators and the reports), ``sources`` (table readers, the report store,
returned files, extracts), ``plans`` (layout, report runs, jobs) and
``streaming`` (live paid totals). ``python -m ledgerflow`` runs one job.
"""

from ledgerflow.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
