"""Sales and finance analytics on Spark.

The package turns folders of hand-kept spreadsheet exports of two business
units (a cash unit with one amount per sale, and an instalment unit whose sales
are paid in monthly instalments) into bronze tables, a silver star schema and
gold marts: monthly and annual profit and loss, instalment schedules and
receivables, seller rankings, target attainment and forecast reports.

Modules:

- ``functions``: Column expressions (money and date parsing, keys, folding).
- ``operators``: reusable DataFrame operators (sheet reshaping, gap-free ids,
  windows, joins, generators, graph components, profiling).
- ``sources``: reading the landed tables and files, writing layer tables.
- ``plans``: the bronze, silver and gold jobs, reports and quality checks.
- ``streaming``: continuous ingest and incremental merges.
"""

from sheetstar.settings import Settings

__all__ = ["Settings"]
