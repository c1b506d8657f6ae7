"""carlot: a Spark-native build of a layered car-dealership sales warehouse.

Raw extracts land in bronze, are cleaned and deduplicated into silver, shaped
into a star schema (dimensions and a sales fact), summarised into monthly
marts and audited by distributed data-quality checks and reconciliations.

Every step is a DataFrame function; the layers in :mod:`carlot.plans` compose
the reusable operators in :mod:`carlot.operators` and the column expressions
in :mod:`carlot.functions`.
"""

from carlot.config import RunContext, Settings

__all__ = ["RunContext", "Settings"]
