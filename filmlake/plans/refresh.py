"""Full refresh: build the model from the sources, validate it, and overwrite the stored model."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from filmlake.model.tables import build_model
from filmlake.operators.relational import union_with_labels
from filmlake.quality.checks import check_model, enforce_checks
from filmlake.quality.profiling import compute_content_metrics
from filmlake.sources.model_store import RANGE_KEYS, ModelStore, stage_tables
from filmlake.sources.tables import Sources
from filmlake.workspace import release_staged

log = logging.getLogger(__name__)


def refresh_model(
    sources: Sources,
    store: ModelStore,
    *,
    one_scale: bool = False,
    one_at_a_time: bool = False,
    on_stored: Callable[[str], None] = lambda table: log.info("Stored %s", table),
) -> list[Row]:
    """Overwrite the stored model and return the quality check results.

    Each table is materialized once in staging, so the sources are parsed once, no executor has to cache a
    table, and the rows written are exactly the rows validated. A failed check raises ``QualityError``
    before anything is written to the store. An interrupted refresh can be rerun without cleanup.
    """
    tables = stage_tables(store.spark, **build_model(sources, one_scale=one_scale))
    try:
        check_results = enforce_checks(check_model(tables, sources))
        store.write(tables, one_at_a_time=one_at_a_time, on_stored=on_stored)
    finally:
        release_staged(*tables.values())
    return check_results


def measure_model(store: ModelStore) -> DataFrame:
    """Return the row count, distinct key count, character count and value sum of each stored table."""
    metrics = {
        table: compute_content_metrics(store.read(table), keys[0])
        for table, keys in RANGE_KEYS.items()
    }
    return union_with_labels("table_name", metrics)
