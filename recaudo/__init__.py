"""recaudo: Spark jobs for debt-collection and contact-centre analytics.

The package turns raw landing tables of three collection businesses (a contact
centre's calls, a bank card portfolio and a credit-coop loan portfolio) into
typed, deduplicated, historised tables and daily marts: inferred payments, fees
and commissions, payment attribution, conversations, contact lists, KPIs and
data-quality reports.

Layout:

* ``functions``  column-level cleaning rules (money, dates, ids, phones, ...)
* ``operators``  reusable table operators (top-1 per key, upsert, SCD2, checks)
* ``sources``    table loaders, tolerant CSV reading and sinks
* ``plans``      the business jobs, one function per job
* ``streaming``  Structured Streaming versions of the daily loads
"""
