"""ridgeline: a sales data warehouse built on Spark DataFrames.

Raw CRM and ERP extracts of a retailer are loaded into a bronze layer, cleaned
into a silver layer, joined into a gold star schema (two dimensions and a sales
fact) and then reported on: KPIs, rankings, trends, revenue shares, customer and
product segments, and data-quality checks.

Sub-packages:

* ``ridgeline.functions``  Column expressions (code decoding, date parsing,
  amount repair, calendar arithmetic, truncated means).
* ``ridgeline.operators``  generic DataFrame operators that know no column
  names of the warehouse (deduplication, validity ranges, dense surrogate keys,
  top-k, running totals, shares, banding, data-quality checks, sketches).
* ``ridgeline.sources``    declared schemas, CSV ingest, full-refresh tables
  and the load audit.
* ``ridgeline.plans``      the warehouse itself: silver tables, the gold star,
  reports, the quality suite and the batch jobs.
* ``ridgeline.streaming``  incremental versions of the sales load and of two
  running aggregates, on Structured Streaming.
"""

__version__ = "0.1.0"
