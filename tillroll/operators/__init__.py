"""DataFrame operators.

Modules: ``profiling`` (previews, shape, schema, nulls, duplicates), ``clean``
(listings clean-up steps), ``normalize`` (store export split), ``filters``,
``joins``, ``aggregates``, ``subqueries``, ``ranking`` (sorts, top-k, global
rank), ``windows`` (ranking reports, running totals), ``insights`` (store
summaries), ``constraints`` (rule checks) and ``changes`` (defaults, appends,
stock updates, order batches).
"""
