"""The arithmetic that runs inside a task: fitting one model form to a block of series at once.

Each family has a ``Form``, a function ``forms`` that lists those worth trying for a series, and a function ``fit``.
Spreading the forms over the cluster and choosing between them is done in ``offblock.forecasting.search``.
"""
