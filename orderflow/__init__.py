"""orderflow: Spark DataFrame jobs that turn marketplace extracts into an order fact table.

The package reads raw marketplace data (orders, order items, payments, reviews,
customers, sellers and products, either as typed tables or as raw CSV lines of
landed extract files), rolls up line items, joins the seven inputs into a
25-column order fact, validates it against the table schema and loads it into a
date-partitioned table. Around that core it offers reporting, data-quality,
incremental-merge, streaming, approximate and graph jobs over the same data.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose the physical plan. ``python -m orderflow --help`` lists
the command-line jobs (daily load, reload, export, fact from landed files,
streaming).
"""

__version__ = "0.1.0"
