"""Build a clean model from rows that pass the quality rules, and publish it only if its audit passes.

The clean model uses separate layers, so the raw feeds and the unfiltered model are not modified.
"""

from __future__ import annotations

from reelmart.model.star import Tables, rebuild
from reelmart.quality.audit import RESULT_TABLES, run_audit
from reelmart.quality.screening import screen_feeds
from reelmart.sources.feeds import Feeds
from reelmart.storage.warehouse import Warehouse
from reelmart.views.definitions import publish_views

SCREENED = "screened"
CLEAN_MODEL = "clean_model"
CLEAN_QUALITY = "clean_quality"


class AuditFailed(RuntimeError):
    """Raised when a new model fails its audit and is not published."""


def publish_clean_model(warehouse: Warehouse, feeds: Feeds) -> None:
    """Build, audit and publish a model from the valid feed rows. Raise :class:`AuditFailed` if the audit fails."""
    valid_feeds = screen_feeds(warehouse.layer(SCREENED), feeds)
    model_layer = warehouse.layer(CLEAN_MODEL)
    quality_layer = warehouse.layer(CLEAN_QUALITY)

    def validate_model(tables: Tables) -> None:
        failures = (
            run_audit(quality_layer, tables, valid_feeds)
            .summary()
            .filter("NOT passed")
            .collect()
        )
        quality_layer.publish_tables(RESULT_TABLES)
        if failures:
            raise AuditFailed(f"the earlier model stays, because of {failures}")

    rebuild(model_layer, valid_feeds, review=validate_model)
    publish_views(model_layer)
