"""reportburst: config-driven report distribution as Spark jobs.

A recipient table says who receives which report with which filter. The jobs here compute every
distinct report slice once, join the results to the recipients, render HTML, CSV and XLSX
documents on the executors, stage the messages in an outbox behind a dry-run gate, and append one
audit row per attempt. Admin operators maintain the recipient table as versioned snapshots and
query the delivery log.

Layout:
    sources    table schemas, namespaced reads, validated loads, snapshot and audit writes
    functions  column expressions: percentages, labels, cell and KPI formatting, run stamps
    operators  DataFrame to DataFrame operators: reports, bursting, ranking, rendering, delivery,
               recipient maintenance and audit queries
    plans      whole jobs over a table namespace, such as the scheduled distribution run
    streaming  live monitoring of the delivery log with Structured Streaming
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python-side stages (XLSX packaging, mail messages, dispatch) are shipped to executors by value,
# so the executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
