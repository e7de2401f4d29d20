"""tillroll: a retail analytics warehouse built on Spark DataFrames.

Raw retail tables (stores, products, customers, orders, payments, order
lines, inventory and clickstream) are cleaned into a star schema of four
dimensions and three facts, from which business summaries, KPIs, data
quality reports, customer and basket analytics, streaming views and a few
models are computed.  Every transformation takes DataFrames and returns a
lazy DataFrame, so Catalyst plans the whole job and the same code runs on
a laptop or a cluster.
"""

__version__ = "0.1.0"
