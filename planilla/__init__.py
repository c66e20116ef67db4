"""Spark-native payroll contribution declarations.

The package turns raw payroll tables (payslips, pay items, totals, employment
spells, leaves, structure history and layout rules) into the 114-column
social-security contribution declaration, for any number of declaration
requests in one Spark job. Every step is a plain function from DataFrames to
DataFrames, so the pieces compose into the full report and also serve the
audits and analytics in :mod:`planilla.plans`.

Sub-packages:

* :mod:`planilla.sources` -- reading the input tables, writing the declaration.
* :mod:`planilla.functions` -- column expressions (request parsing, national
  ids, labels) shared by the operators.
* :mod:`planilla.operators` -- the relational steps of the declaration.
* :mod:`planilla.plans` -- whole jobs: the declaration, audits, analytics.
* :mod:`planilla.streaming` -- incremental versions over arriving files.
"""
