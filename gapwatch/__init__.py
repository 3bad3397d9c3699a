"""gapwatch: a Spark-native completeness audit for numbered collections.

A media library holds numbered episodes of numbered seasons; an online catalog
says how many episodes of each season have aired.  gapwatch reconciles the two
at cluster scale and reports every incomplete season with the exact episode
numbers that are missing, plus the diagnostics, catalog maintenance jobs and
streaming variants a data team needs around that audit.

Everything is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scans and plans the joins; Python code only
builds plans.
"""

from gapwatch.plans.audit import AuditResult, audit, audit_from_aggregates
from gapwatch.plans.report import report_rows, write_report_csv

__all__ = [
    "AuditResult",
    "audit",
    "audit_from_aggregates",
    "report_rows",
    "write_report_csv",
]
