"""The jobs: one function per query, each taking ``(spark, data_dir, ...)``.

``reports`` credit and conversion reports; ``ledger`` current versions,
history and draw linkage; ``profiles`` profile dimension, target lists and
subtotals; ``drawdowns`` drawdown summaries and sketches; ``reconciliation``
the two-system comparison; ``quality`` validation and code mapping;
``ingest`` daily loads and the current-state table; ``monitors`` price and
process monitors; ``publishing`` the gate, snapshots, backfill and the daily
batch; ``model`` draw propensity.
"""
